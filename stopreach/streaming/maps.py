"""Streaming ingestion of published map files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.operators import images, raster
from stopreach.operators.joins import join_lookup
from stopreach.operators.stored_table import StoredTable
from stopreach.plans.inputs import Inputs
from stopreach.sources import schemas, sinks
from stopreach.sources.scratch import new_folder, stage
from stopreach.sources.tables import read_batches, stream_table
from stopreach.streaming.runner import run_stream

_POINT_COLUMNS = (
    "area_id",
    "grid_row",
    "grid_col",
    "image_id",
    "population",
    "longitude",
    "latitude",
)


def stream_image_points(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the points of each area's latest readable map as map files arrive.

    When an area's latest edition arrives, its points are appended to ``<output>/map_points``. The area's row in
    ``<output>/current_maps`` is then upserted, even if the map has no points, so editions never mix within an area
    and late-arriving older editions are ignored. Unreadable files are recorded in ``<output>/unreadable``.
    """
    inputs, output = Inputs(spark, data_dir), output or new_folder(spark, "stream")
    legend = inputs.legend
    areas = inputs.areas
    current_maps = _open_current_maps(spark, output)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = images.validate_files(batch)
        sinks.append_batch(
            images.unreadable_files(validated), f"{output}/unreadable", batch_id
        )
        existing = current_maps.read(matching=validated).drop("batch")
        incoming = images.readable_files(validated).select(*existing.columns)
        # A map that is already current is selected again, so an interrupted batch is fully reprocessed on replay.
        latest_maps = stage(
            images.latest_editions(existing.union(incoming)).join(
                incoming, "image_id", "semi"
            )
        )
        new_maps = images.as_rasters(
            images.decode_selected_images(batch, latest_maps, legend)
        )
        sinks.append_batch(
            raster.to_points(new_maps, areas), f"{output}/map_points", batch_id
        )
        current_maps.upsert(
            latest_maps.withColumn("batch", F.lit(batch_id).cast("bigint"))
        )

    image_stream = stream_table(spark, data_dir, "map_images", spread_by="image_id")
    run_stream(image_stream, process_batch, f"{output}/checkpoints/map_points", every)
    return current_points(spark, output)


def current_points(spark: SparkSession, output: str) -> DataFrame:
    """Read the points of each area's current map, as written to ``output`` by ``stream_image_points``."""
    points = read_batches(
        spark, f"{output}/map_points", f"{schemas.MAP_POINTS}, batch bigint"
    )
    join_keys = ["image_id", "batch"]
    current_maps = _open_current_maps(spark, output).read().select(join_keys)
    return join_lookup(points, current_maps, join_keys, "semi").select(*_POINT_COLUMNS)


def _open_current_maps(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/current_maps",
        f"{schemas.EDITIONS}, batch bigint",
        ["area_id"],
    )
