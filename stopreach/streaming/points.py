"""Streaming jobs that score and aggregate populated points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.bands import BAND_COLUMNS
from stopreach.operators.joins import join_stream_lookup
from stopreach.operators.points import BBOX_COLUMNS, stop_locations, filter_valid_points
from stopreach.operators.scoring import score_against_locations
from stopreach.operators.stored_table import StoredTable
from stopreach.operators.surfaces import with_map_cell
from stopreach.plans.inputs import Inputs
from stopreach.sources import sinks
from stopreach.sources.scratch import new_folder, stage
from stopreach.sources.tables import read_batches, stream_table
from stopreach.streaming.runner import run_stream

_SCORE_COLUMNS = ("point_id", "area_id", *BAND_COLUMNS, "score")
_SURFACE_SCHEMA = (
    "area_id bigint, map_row int, map_col int, n_points bigint, population bigint"
)


def stream_point_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming points against a static stop snapshot and append them to ``<output>/arrived_scores``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "stream")
    locations = stage(stop_locations(inputs.stops))
    path = f"{output}/arrived_scores"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(
            score_against_locations(batch, locations).select(*_SCORE_COLUMNS),
            path,
            batch_id,
        )

    point_stream = filter_valid_points(
        stream_table(spark, data_dir, "populated_points")
    )
    run_stream(
        point_stream, process_batch, f"{output}/checkpoints/arrived_scores", every
    )
    return read_batches(
        spark, path, ", ".join(f"{name} bigint" for name in _SCORE_COLUMNS)
    )


def stream_population_surface(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the running point count and population per map cell into ``<output>/population_surface``."""
    inputs = Inputs(spark, data_dir)
    output = output or new_folder(spark, "stream")
    table = StoredTable(
        spark, f"{output}/population_surface", _SURFACE_SCHEMA, grid.MAP_CELL_KEYS
    )
    point_stream = filter_valid_points(
        stream_table(spark, data_dir, "populated_points")
    )
    cell_totals = (
        with_map_cell(
            join_stream_lookup(
                point_stream, inputs.areas.select("area_id", *BBOX_COLUMNS), ["area_id"]
            )
        )
        .groupBy(*grid.MAP_CELL_KEYS)
        .agg(F.count("*").alias("n_points"), F.sum("population").alias("population"))
    )
    run_stream(
        cell_totals,
        lambda batch, _: table.upsert(batch),
        f"{output}/checkpoints/surface",
        every,
    )
    return table.read()
