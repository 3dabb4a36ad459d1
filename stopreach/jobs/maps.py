"""Bin stored scores into map surfaces and render them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.analyses.point_statistics import equal_width_counts
from stopreach.functions import figures, grid
from stopreach.jobs import options, scores
from stopreach.operators import surfaces
from stopreach.operators.pictures import render_layers, render_tiles
from stopreach.operators.points import BBOX_COLUMNS, with_area
from stopreach.operators.scoring import score_points
from stopreach.plans.inputs import Inputs
from stopreach.session import create_session
from stopreach.sources import releases, sinks
from stopreach.sources.deliveries import override_area_id
from stopreach.sources.scratch import new_folder, stage

TILE_CELLS = 256

# File name, figure title and colour bar label for each layer.
_FILE_NAMES = {"score": "score", "avg_3_distances": "avg"}
_TITLES = {
    "score": "Access to public transport",
    "avg_3_distances": "Mean distance to the three nearest stops",
}
_BAR_LABELS = {"score": "Score", "avg_3_distances": "Metres"}


def run(
    point_scores: DataFrame, areas: DataFrame, output: str, shared_cell: str = "last"
) -> DataFrame:
    """Write the non-empty cells to ``<output>/cells`` and one surface table per layer, and return the cells."""
    cells = sinks.write_table(
        surfaces.bin_scores(point_scores, areas, shared_cell), f"{output}/cells"
    )
    for layer, name in _FILE_NAMES.items():
        sinks.write_table(
            cells.select(*grid.MAP_CELL_KEYS, layer), f"{output}/{name}_surface"
        )
    return cells


def publish_pictures(cells: DataFrame, output: str) -> DataFrame:
    """Publish ``<area_id>/score.png`` and ``<area_id>/avg.png`` to ``<output>/pictures`` and return the images."""
    images = render_layers(cells)
    releases.publish(
        _to_area_files(images, _lookup_by_layer(_FILE_NAMES), "png"),
        f"{output}/pictures",
    )
    return images


def publish_figures(
    cells: DataFrame,
    areas: DataFrame,
    output_dir: str,
    layers: Sequence[str] = surfaces.LAYERS,
) -> DataFrame:
    """Publish and return ``<area_id>/score.svg`` and ``<area_id>/avg.svg``, with title, axes and colour bar.

    The figures embed no raster data. They link to map tiles, which are published in the same release.
    """
    tiles = render_tiles(cells, TILE_CELLS, layers)
    left, top = (F.col(column) * TILE_CELLS for column in ("tile_col", "tile_row"))
    link = F.struct(
        top.alias("y"), left.alias("x"), "width", "height", _tile_name().alias("name")
    )
    links = tiles.groupBy(*surfaces.LAYER_KEYS, "low", "high").agg(
        F.sort_array(F.collect_list(link)).alias("tiles")
    )
    with_shape = with_area(
        surfaces.with_ticks(links), areas, "area_name", *BBOX_COLUMNS, costly=True
    ).withColumns(grid.map_shape())
    figure_specs = with_shape.withColumns(
        {
            "east": F.col("west") + F.col("width") * grid.MAP_CELL_DEG,
            "south": F.col("north") - F.col("height") * grid.MAP_CELL_DEG,
            "title": _lookup_by_layer(_TITLES),
        }
    )
    svg = figures.render_map_figure(
        F.col("title"), _area_label(), _lookup_by_layer(_BAR_LABELS)
    )
    rendered = stage(
        figure_specs.select(
            *surfaces.LAYER_KEYS, "title", "low", "high", svg.alias("svg")
        )
    )
    tile_files = _to_area_files(tiles, _tile_name(), "png")
    releases.publish(
        tile_files.union(
            _to_area_files(rendered, _lookup_by_layer(_FILE_NAMES), "svg")
        ),
        output_dir,
    )
    return rendered


def publish_snapshot(cells: DataFrame, output: str) -> DataFrame:
    """Write the dense score surfaces to ``<output>/snapshots/score-<UTC time>``, preserving earlier snapshots."""
    spark = cells.sparkSession
    path = releases.new_timestamped_path(spark, f"{output}/snapshots/score-")
    surface = surfaces.densify_surface(cells, "score")
    surface.write.mode("errorifexists").parquet(path)
    return spark.read.schema(surface.schema).parquet(path)


def score_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each point's same-cell score, then bin the results into score and distance surfaces per area."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    stored_scores = scores.run(
        inputs.delivered_points, inputs.feed, inputs.areas, output
    )
    return run(stored_scores, inputs.areas, output).select(
        *grid.MAP_CELL_KEYS, *surfaces.LAYERS
    )


def score_map_images(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Render each area's score and distance surfaces as PNG files on a blue-to-red colour scale."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    return publish_pictures(stage(inputs.score_cells), output)


def score_map_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = TILE_CELLS,
) -> DataFrame:
    """Render the score and distance surfaces as square tiles, for maps too large to open as a single image."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    tiles = render_tiles(stage(inputs.score_cells), size)
    releases.publish(_to_area_files(tiles, _tile_name(), "png"), f"{output}/tiles")
    return tiles


def score_map_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each area's score and distance figures, with title, axes and a labelled colour bar."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    return publish_figures(stage(inputs.score_cells), inputs.areas, f"{output}/figures")


def score_figure_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive each area's score figure in a timestamped directory under ``<output>/score_archive``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    published = publish_figures(
        stage(inputs.score_cells), inputs.areas, f"{output}/score_archive", ["score"]
    )
    release_name = releases.latest_release_path(
        spark, f"{output}/score_archive"
    ).rpartition("/")[2]
    return published.drop("layer").withColumn(
        "file_name", F.format_string(f"{release_name}/%d/score.svg", "area_id")
    )


def score_map_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a timestamped snapshot of the dense score surfaces, with empty cells filled with 0."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    return publish_snapshot(stage(inputs.score_cells), output)


def surface_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None, levels: int = 6
) -> DataFrame:
    """Write a map pyramid to ``<output>/pyramid``, partitioned by zoom level. Each cell aggregates all its points."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    cells = surfaces.build_pyramid(
        score_points(inputs.points, inputs.stops), inputs.areas, levels
    )
    return sinks.write_table(cells, f"{output}/pyramid", "zoom_out")


def population_histogram_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each area's histogram of population per point, on linear and logarithmic scales."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "maps")
    histograms = with_area(
        equal_width_counts(inputs.points), inputs.areas, "area_name", how="left"
    )
    with_scale = histograms.withColumn("scale", F.explode(F.lit(["linear", "log"])))
    svg = figures.render_histogram_figure(
        F.lit("Points by their population"),
        _area_label(),
        "People per point",
        "Points",
        F.col("scale") == "log",
    )
    rendered = stage(with_scale.select("area_id", "scale", svg.alias("svg")))
    releases.publish(
        _to_area_files(rendered, F.expr("'histogram_' || scale"), "svg"),
        f"{output}/histograms",
    )
    return rendered


def _lookup_by_layer(mapping: dict[str, str]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("layer")
    ]


def _area_label() -> Column:
    return F.expr("concat_ws(', ', area_name, 'area ' || area_id)")


def _tile_name() -> Column:
    return F.format_string(
        "%s_tiles/%d/%d", _lookup_by_layer(_FILE_NAMES), "tile_row", "tile_col"
    )


def _to_area_files(rows: DataFrame, name: Column, kind: str) -> DataFrame:
    """Map each row to a file record named ``<area_id>/<name>.<kind>``, with column ``kind`` as its content."""
    path = F.format_string(f"%d/%s.{kind}", "area_id", name)
    return rows.select(path.alias("name"), F.col(kind).cast("binary").alias("content"))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``maps`` command."""
    parser = options.area_parser("maps", __doc__)
    parser.add_argument(
        "--scores", required=True, help="JSON lines written by the scores job"
    )
    parser.add_argument(
        "--shared-cell",
        choices=surfaces.CELL_AGGREGATIONS,
        default="last",
        help="what a cell with several scores shows (default: %(default)s)",
    )
    parser.add_argument(
        "--snapshot",
        action="store_true",
        help="also keep the full score surface, time-stamped",
    )
    args = parser.parse_args(argv)
    spark = create_session("maps")
    areas = options.read_areas(spark, args)
    stored_scores = override_area_id(
        scores.read_scores(spark, args.scores), options.get_single_area_id(args)
    )
    cells = run(stored_scores, areas, args.output, args.shared_cell)
    publish_pictures(cells, args.output)
    publish_figures(cells, areas, f"{args.output}/figures")
    if args.snapshot:
        publish_snapshot(cells, args.output)


if __name__ == "__main__":
    main()
