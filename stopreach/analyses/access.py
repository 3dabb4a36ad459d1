"""Stop accessibility metrics per point and per grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.bands import MAX_DISTANCE_M, WALK_DISTANCE_M
from stopreach.operators.nearest import nearest
from stopreach.operators.points import LOCATION_KEYS, stop_locations
from stopreach.operators.proximity import (
    aggregate_within,
    distance_band,
    join_within,
    pair_distance_m,
    target_location,
)
from stopreach.operators.surfaces import cell_centres
from stopreach.sources.scratch import stage


def point_stop_pairs(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Return one row per point-stop pair within ``MAX_DISTANCE_M``, with its ``distance_m`` and distance ``band``."""
    pairs = join_within(
        points, stops.select("record_id", *LOCATION_KEYS), MAX_DISTANCE_M
    )
    distance = pair_distance_m().alias("distance_m")
    band = distance_band().alias("band")
    return pairs.select("point_id", "record_id", "area_id", distance, band)


def find_nearest_stops(points: DataFrame, stops: DataFrame, k: int) -> DataFrame:
    """Return each point's ``k`` nearest stops, with no distance limit. Duplicate stops each get their own ``stop_rank``."""
    return format_ranked_stops(
        nearest(points.select("point_id", *LOCATION_KEYS), stops, k)
    )


def format_ranked_stops(nearest_stops: DataFrame) -> DataFrame:
    """Project the output of ``nearest`` for points onto the report schema."""
    return nearest_stops.selectExpr(
        "point_id",
        "nearest_rank AS stop_rank",
        "area_id",
        "nearest_id AS record_id",
        "distance_m",
    )


def floating_catchment_access(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each point's ``n_stops`` within walking distance and its ``stops_per_thousand`` people.

    Uses the two-step floating catchment area (2SFCA) method: compute each stop's supply-to-demand ratio from the
    population within walking distance, then sum the ratios of the stops within walking distance of each point.
    """
    supply_ratios = (
        join_within(points, stop_locations(stops), WALK_DISTANCE_M)
        .groupBy(*target_location(), "n_stops")
        .agg((1000 * F.col("n_stops") / F.sum("population")).alias("share"))
    )
    agg_exprs = {
        "n_stops": F.expr("coalesce(sum(n_stops), 0)"),
        "stops_per_thousand": F.expr("coalesce(sum(share), 0)"),
    }
    return aggregate_within(points, supply_ratios, WALK_DISTANCE_M, **agg_exprs).select(
        "point_id", "area_id", *agg_exprs
    )


def stop_distance_surface(
    areas: DataFrame, stops: DataFrame, cell_size: float
) -> DataFrame:
    """Return the nearest stop and its ``distance_m`` for every cell centre, skipping areas without stops."""
    stops = stage(stops.select("record_id", *LOCATION_KEYS))
    centres = cell_centres(
        areas.join(stops.select("area_id").distinct(), "area_id", "semi"), cell_size
    )
    return nearest(centres, stops).selectExpr(
        *grid.MAP_CELL_KEYS, "nearest_id AS record_id", "distance_m"
    )
