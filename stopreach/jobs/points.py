"""Convert colour-coded density maps to populated points."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopreach.functions.colour import STANDARD_LEGEND, Legend
from stopreach.jobs import options
from stopreach.operators import images, raster
from stopreach.operators.joins import join_lookup
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.plans.inputs import Inputs
from stopreach.session import create_session, task_count_for_rows
from stopreach.sources import schemas, sinks
from stopreach.sources.scratch import new_folder, row_count, stage
from stopreach.sources.tables import read_json_lines

_RUN_KEYS = ("image_id", "grid_row", "run")
_LIST_COLUMNS = ("place", "lon", "population")
_PARTIAL_RUN_SCHEMA = (
    "image_id bigint, grid_row int, run int, lat double,"
    " place array<tinyint>, lon array<double>, population array<double>"
)


def run(
    map_files: DataFrame,
    areas: DataFrame,
    output: str,
    legend: Legend = STANDARD_LEGEND,
    compress: bool = True,
) -> DataFrame:
    """Write the points from all map files to ``<output>/points`` and report the unreadable files.

    Each map is processed independently; copies are not deduplicated.
    """
    tiles = images.decode_images(map_files, legend)
    report_unreadable(tiles, output)
    return publish_points(tiles, areas, output, compress)


def report_unreadable(tiles: DataFrame, output: str) -> None:
    """List the files that could not be decoded, with the reason, in ``<output>/unreadable``."""
    sinks.write_table(images.unreadable_files(tiles), f"{output}/unreadable")


def publish_points(
    tiles: DataFrame, areas: DataFrame, output: str, compress: bool = True
) -> DataFrame:
    """Write the points from classified maps to ``<output>/points`` as JSON Lines and return the stored rows."""
    sinks.write_json_lines(
        raster.to_points(images.as_rasters(tiles), areas), f"{output}/points", compress
    )
    return read_json_lines(tiles.sparkSession, f"{output}/points", schemas.MAP_POINTS)


def publish_documents(points: DataFrame, output: str) -> DataFrame:
    """Write one JSON array of nested point records per map to ``<output>/documents`` and return the numbered records.

    Points are first grouped into short runs, which are numbered in parallel. Runs are shuffled as numeric arrays
    and serialised to JSON only while streaming to the output file, so no document is ever held in memory.
    """
    n_tasks = task_count_for_rows(points.sparkSession, row_count(points))
    runs = _build_numbered_runs(points, n_tasks)

    end_markers = runs.select("image_id").distinct()
    chunks = runs.unionByName(end_markers, allowMissingColumns=True).repartition(
        n_tasks, "image_id"
    )
    items_expr = "IF(first = 0, '[', ',') || btrim(to_json(arrays_zip(coordinates, population)), '[]')"
    lines = (
        chunks.sortWithinPartitions("image_id", F.asc_nulls_last("first"))
        .withColumn("coordinates", F.arrays_zip("lon", "lat"))
        .selectExpr("image_id", f"IF(first IS NULL, ']', {items_expr}) AS line")
    )
    writer = lines.write.mode("overwrite").options(
        partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.partitionBy("image_id").text(f"{output}/documents")

    exploded = runs.selectExpr(
        "image_id",
        "first",
        "posexplode(arrays_zip(lon, lat, population)) AS (place, point)",
    )
    coordinates_expr = "struct(point.lon, point.lat) AS coordinates"
    return exploded.selectExpr(
        "image_id", "first + place AS point_no", coordinates_expr, "point.population"
    )


def _build_numbered_runs(points: DataFrame, n_tasks: int) -> DataFrame:
    """Return each run's ``lon``, ``lat`` and ``population`` arrays, and the index of its ``first`` point in the map.

    A single shuffle co-locates each band of grid rows, both to merge its partial runs and to compute their offsets
    within the band. Only the per-band counts then need to be ordered across bands.
    """
    band_keys = ["image_id", "band"]
    value_columns = ("lon", "lat", "population")
    n_points = F.size("population")
    running_window = (
        Window.partitionBy(*band_keys)
        .orderBy("grid_row", "run")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    runs = stage(
        _collect_partial_runs(points)
        .repartition(n_tasks, *band_keys)
        .withColumn("lat", F.array_repeat("lat", n_points))
        .groupBy(*band_keys, "grid_row", "run")
        .agg(
            F.sort_array(
                F.flatten(F.collect_list(F.arrays_zip("place", *value_columns)))
            ).alias("points")
        )
        .withColumns({name: F.col(f"points.{name}") for name in value_columns})
        .select(
            *band_keys,
            *value_columns,
            (F.sum(n_points).over(running_window) - n_points).alias("within_band"),
        )
    )
    band_counts = runs.groupBy(*band_keys).agg(F.sum(n_points).alias("n_points"))
    band_offsets = (
        prepare_ordered_rows(band_counts, ["image_id"], ["band"])
        .with_total_before("before_band", F.col("n_points"))
        .frame()
    )
    numbered = join_lookup(runs, band_offsets.drop("n_points"), band_keys)
    return numbered.selectExpr(
        "image_id", "before_band + within_band AS first", *value_columns
    )


def _collect_partial_runs(points: DataFrame) -> DataFrame:
    """Pre-aggregate each Arrow batch to one row per run, without a shuffle. ``place`` holds the offsets in the run.

    Spark's own partial ``collect_list`` would sort all points in a task and spill on large inputs.
    """
    run_expr = f"int(grid_col div {raster.TILE_PIXELS}) AS run"
    offset_expr = f"tinyint(grid_col % {raster.TILE_PIXELS}) AS place"
    value_exprs = (
        "double(longitude) AS lon",
        "double(latitude) AS lat",
        "double(population) AS population",
    )
    projected = points.selectExpr(
        "bigint(image_id) AS image_id",
        "int(grid_row) AS grid_row",
        run_expr,
        offset_expr,
        *value_exprs,
    )
    return projected.mapInArrow(_aggregate_batches, _PARTIAL_RUN_SCHEMA).withColumn(
        "band", F.expr(f"grid_row div {raster.TILE_PIXELS}")
    )


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = [*_RUN_KEYS, "lat"]
    aggregations = [(name, "list") for name in _LIST_COLUMNS]
    for batch in batches:
        partial_runs = (
            pa.table(batch).group_by(keys, use_threads=False).aggregate(aggregations)
        )
        yield from partial_runs.rename_columns([*keys, *_LIST_COLUMNS]).to_batches()


def population_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert every colour-coded density map to populated points, written to ``<output>/points`` as JSON Lines."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "points")
    return run(inputs.map_files, inputs.areas, output, inputs.legend)


def population_points_nested(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each density map's points as one JSON document of nested records."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "points")
    report_unreadable(inputs.map_tiles, output)
    points = raster.to_points(images.as_rasters(inputs.map_tiles), inputs.areas)
    return publish_documents(points, output)


def sheet_population_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert scanned sheets of any size to populated points, written to ``<output>/sheet_points``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "points")
    return sinks.write_table(
        raster.to_points(inputs.sheets, inputs.areas), f"{output}/sheet_points"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``points`` command."""
    parser = options.area_parser("points", __doc__, needs_population=True)
    options.add_map_options(parser)
    options.add_compress_option(parser)
    parser.add_argument(
        "--documents",
        action="store_true",
        help="also write one nested JSON document per map",
    )
    args = parser.parse_args(argv)
    spark = create_session("points")
    areas = options.read_areas(spark, args)
    legend = options.read_legend(spark, args)
    points = run(
        options.read_map_files(spark, args), areas, args.output, legend, args.compress
    )
    if args.documents:
        publish_documents(points, args.output)


if __name__ == "__main__":
    main()
