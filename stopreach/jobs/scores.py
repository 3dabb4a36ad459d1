"""Score how well populated points are served by stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopreach.functions.bands import BANDS
from stopreach.functions.grid import SAME_CELL_GRID, ScoringGrid
from stopreach.jobs import options
from stopreach.operators import images, raster
from stopreach.operators.feed import parse_stops
from stopreach.operators.joins import join_lookup
from stopreach.operators.points import filter_valid_points
from stopreach.operators.scoring import gridless_scores, pooled_scores
from stopreach.operators.sheets import classify_sheets
from stopreach.plans.inputs import Inputs
from stopreach.session import create_session
from stopreach.sources import deliveries, schemas, sinks
from stopreach.sources.scratch import new_folder
from stopreach.sources.tables import read_json_lines

PREVIEW_ROWS = 20

# In the JSON output, count columns are prefixed with the band name, e.g. 0_100_stops.
_STORED_NAMES = {band.column: f"{band.name}_stops" for band in BANDS}


def run(
    raw_points: DataFrame,
    feed: DataFrame,
    areas: DataFrame,
    output: str,
    scoring_grid: ScoringGrid = SAME_CELL_GRID,
    keep_unserved: bool = False,
    compress: bool = True,
) -> DataFrame:
    """Write the ``pooled_scores`` to ``<output>/scores`` as JSON Lines and return the stored rows.

    Invalid points and feed lines are dropped.
    """
    scores = pooled_scores(
        filter_valid_points(raw_points),
        parse_stops(feed),
        areas,
        scoring_grid,
        keep_unserved,
    )
    sinks.write_json_lines(
        scores.withColumnsRenamed(_STORED_NAMES), f"{output}/scores", compress
    )
    return read_scores(areas.sparkSession, f"{output}/scores")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the scores written by ``run``, restoring the internal names of the count columns."""
    stored = read_json_lines(spark, path, schemas.STORED_SCORES)
    return stored.withColumnsRenamed(
        {stored_name: name for name, stored_name in _STORED_NAMES.items()}
    )


def export_single_file(spark: SparkSession, output: str) -> None:
    """Coalesce the stored scores into one file under ``<output>/scores_export``, for tools that need a single file.

    The write runs in a single task, so it suits city-scale data but not continent-scale data.
    """
    spark.read.text(f"{output}/scores").coalesce(1).write.mode("overwrite").text(
        f"{output}/scores_export"
    )


def access_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each point against the stops in its own grid cell and write JSON Lines to ``<output>/scores``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "scores")
    return run(inputs.delivered_points, inputs.feed, inputs.areas, output)


def access_score_ring(
    spark: SparkSession, data_dir: str, output: str | None = None, ring: int = 1
) -> DataFrame:
    """Score each point against the stops in its own and neighbouring cells and write to ``<output>/ring_scores``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "scores")
    scores = pooled_scores(
        inputs.points, inputs.stops, inputs.areas, ScoringGrid(ring=ring)
    )
    return sinks.write_table(scores, f"{output}/ring_scores")


def access_score_gridless(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each point against all stops in its area, ignoring the grid, and write to ``<output>/gridless_scores``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "scores")
    return sinks.write_table(
        gridless_scores(inputs.points, inputs.stops), f"{output}/gridless_scores"
    )


def sheet_access_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score points from scanned sheets for areas with no readable map and write to ``<output>/sheet_scores``.

    A point without a stop in its cell scores 0.
    """
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "scores")
    mapped_areas = (
        images.readable_files(images.validate_files(inputs.map_files))
        .select("area_id")
        .distinct()
    )
    sheets = classify_sheets(
        join_lookup(inputs.readings, mapped_areas, ["area_id"], "anti"), inputs.legend
    )
    points = filter_valid_points(raster.to_points(sheets, inputs.areas))
    scores = pooled_scores(points, inputs.stops, inputs.areas, keep_unserved=True)
    return sinks.write_table(scores, f"{output}/sheet_scores")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``scores`` command."""
    parser = options.area_parser("scores", __doc__)
    parser.add_argument(
        "--points", required=True, help="JSON lines of populated points"
    )
    options.add_scoring_options(parser)
    options.add_compress_option(parser)
    parser.add_argument(
        "--keep-unserved",
        action="store_true",
        help="give points without any stop a score of 0",
    )
    parser.add_argument(
        "--single-file", action="store_true", help="also export the scores as one file"
    )
    parser.add_argument(
        "--preview", action="store_true", help=f"print {PREVIEW_ROWS} of the scores"
    )
    args = parser.parse_args(argv)
    scoring_grid = options.build_scoring_grid(args)
    area_id = options.get_single_area_id(args)
    spark = create_session("scores")
    areas = options.read_areas(spark, args)
    points = deliveries.read_points(spark, args.points, area_id)
    feed = deliveries.read_feed(spark, args.feed, area_id)
    scores = run(
        points,
        feed,
        areas,
        args.output,
        scoring_grid,
        args.keep_unserved,
        args.compress,
    )
    if args.single_file:
        export_single_file(spark, args.output)
    if args.preview:
        scores.show(PREVIEW_ROWS)


if __name__ == "__main__":
    main()
