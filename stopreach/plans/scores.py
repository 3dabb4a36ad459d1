"""Per-point stop accessibility metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import access
from stopreach.functions.bands import BAND_COLUMNS
from stopreach.functions.geo import register_distance_function
from stopreach.operators import register, scoring
from stopreach.plans.inputs import Inputs


def point_stop_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all point-stop pairs within 2 km, with their distance and distance band, for downstream analysis.

    Also registers the distance function for use in Spark SQL as ``haversine_m(lon1, lat1, lon2, lat2)``.
    """
    register_distance_function(spark)
    inputs = Inputs(spark, data_dir)
    return access.point_stop_pairs(inputs.points, inputs.stops)


def nearest_stops(
    spark: SparkSession, data_dir: str, k: int = scoring.NEAREST_STOPS
) -> DataFrame:
    """Find the exact ``k`` nearest stops (three by default) for each point, regardless of distance or grid cell."""
    inputs = Inputs(spark, data_dir)
    return access.find_nearest_stops(inputs.points, inputs.stops, k)


def access_score_unserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each point against the stops in its grid cell, including points in cells with no stops."""
    inputs = Inputs(spark, data_dir)
    return scoring.cell_scores(inputs.points, inputs.stops, inputs.areas)


def access_score_as_of(
    spark: SparkSession, data_dir: str, day: str = "2025-04-01"
) -> DataFrame:
    """Score each point against the stop snapshot as of 00:00 UTC on ``day``, to reproduce historical results."""
    inputs = Inputs(spark, data_dir)
    stops = register.states_as_of(inputs.stop_states, [date.fromisoformat(day)])
    return scoring.score_points(inputs.points, stops).select(
        "point_id", "area_id", *BAND_COLUMNS, "score"
    )


def floating_catchment_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stops per 1,000 people for each point, accounting for competing demand from nearby points."""
    inputs = Inputs(spark, data_dir)
    return access.floating_catchment_access(inputs.points, inputs.stops)
