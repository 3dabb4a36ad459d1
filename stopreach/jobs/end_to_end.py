"""Run the points, scores and maps jobs in order, from map files and the stop feed to map surfaces."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stopreach.functions import grid
from stopreach.functions.colour import STANDARD_LEGEND, Legend
from stopreach.jobs import maps, options, points, scores
from stopreach.operators import images
from stopreach.operators.joins import join_lookup
from stopreach.operators.surfaces import LAYERS
from stopreach.plans.inputs import Inputs
from stopreach.session import create_session
from stopreach.sources import deliveries, files, schemas, sinks
from stopreach.sources.scratch import new_folder
from stopreach.sources.tables import read_json_lines

_log = logging.getLogger(__name__)


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not started."""


def run(
    map_files: DataFrame,
    feed: DataFrame,
    areas: DataFrame,
    output: str,
    legend: Legend = STANDARD_LEGEND,
    scoring_grid: grid.ScoringGrid = grid.SAME_CELL_GRID,
    resume: bool = False,
    compress: bool = True,
) -> DataFrame:
    """Map each area from its latest readable map file. Return the occupied cells with their source ``image_id``."""
    spark = areas.sparkSession

    def run_points_stage() -> None:
        validated = images.validate_files(map_files)
        points.report_unreadable(validated, output)
        latest_maps = sinks.write_table(
            images.latest_editions(images.readable_files(validated)),
            f"{output}/maps_used",
        )
        points.publish_points(
            images.decode_selected_images(map_files, latest_maps, legend),
            areas,
            output,
            compress,
        )

    def run_scores_stage() -> None:
        stored_points = read_json_lines(spark, f"{output}/points", schemas.MAP_POINTS)
        scores.run(stored_points, feed, areas, output, scoring_grid, compress=compress)

    def run_surfaces_stage() -> None:
        maps.run(scores.read_scores(spark, f"{output}/scores"), areas, output)

    run_stages(
        spark,
        {
            "points": run_points_stage,
            "scores": run_scores_stage,
            "surfaces": run_surfaces_stage,
        },
        output,
        resume,
    )
    cells = spark.read.schema(schemas.MAP_CELLS).parquet(f"{output}/cells")
    maps_used = spark.read.schema(schemas.EDITIONS).parquet(f"{output}/maps_used")
    return join_lookup(cells, maps_used.drop("published_at"), ["area_id"])


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], None]],
    output: str,
    resume: bool,
) -> None:
    """Run the stages in order, recording each completed stage in ``<output>/progress``.

    With ``resume``, completed stages are skipped. An interrupted stage is not recorded, so it reruns
    and overwrites its output before anything reads it.
    """
    progress_path = f"{output}/progress"
    completed_stages = files.read_text(spark, progress_path).split() if resume else []
    files.write_text(spark, progress_path, "\n".join(completed_stages))
    for name, run_stage in stages.items():
        if name in completed_stages:
            _log.info("Keeping the finished stage %s.", name)
            continue
        _log.info("Starting the stage %s.", name)
        try:
            run_stage()
        except Exception as error:
            raise StageFailedError(f"Stage {name} failed: {error}") from error
        completed_stages.append(name)
        files.write_text(spark, progress_path, "\n".join(completed_stages))


def accessibility_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Build score and distance surfaces from map files and the raw stop feed, writing each stage's output."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "end-to-end")
    cells = run(
        inputs.map_files,
        inputs.feed,
        inputs.areas,
        output,
        inputs.legend,
        resume=resume,
    )
    return cells.select(*grid.MAP_CELL_KEYS, "image_id", "population", *LAYERS)


def main(argv: Sequence[str] | None = None) -> None:
    """Entry point for the ``all`` command."""
    parser = options.area_parser("all", __doc__, needs_population=True)
    options.add_map_options(parser)
    options.add_scoring_options(parser)
    options.add_compress_option(parser)
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    args = parser.parse_args(argv)
    scoring_grid = options.build_scoring_grid(args)
    area_id = options.get_single_area_id(args)
    spark = create_session("all")
    areas = options.read_areas(spark, args)
    legend = options.read_legend(spark, args)
    map_files = options.read_map_files(spark, args)
    feed = deliveries.read_feed(spark, args.feed, area_id)
    cells = run(
        map_files,
        feed,
        areas,
        args.output,
        legend,
        scoring_grid,
        args.resume,
        args.compress,
    )
    maps.publish_pictures(cells, args.output)
    maps.publish_figures(cells, areas, f"{args.output}/figures")


if __name__ == "__main__":
    main()
