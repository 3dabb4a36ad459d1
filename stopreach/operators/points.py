"""Prepare populated points and stops for analysis and join them to their study areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.functions.bands import WALK_DISTANCE_M
from stopreach.functions.geo import has_valid_coordinates
from stopreach.operators.joins import join_lookup
from stopreach.operators.proximity import (
    POINT_GROUP_KEYS,
    flag_within,
    join_within,
    pairs_per_point,
)
from stopreach.sources.scratch import row_count

BBOX_COLUMNS = ("west", "east", "south", "north")
LOCATION_KEYS = ("area_id", "longitude", "latitude")


def is_valid_point() -> Column:
    """Return true for an input point with a positive population and valid coordinates; never null."""
    return F.expr("population IS NOT NULL AND population > 0") & has_valid_coordinates()


def filter_valid_points(raw_points: DataFrame) -> DataFrame:
    """Return the input points that are valid for scoring."""
    return raw_points.where(is_valid_point())


def with_area(
    df: DataFrame,
    areas: DataFrame,
    *columns: str,
    how: str = "inner",
    costly: bool = False
) -> DataFrame:
    """Add ``columns`` from each row's study area using ``join_lookup``. Unmatched rows are dropped by default."""
    lookup = areas.select("area_id", *columns)
    return join_lookup(
        df, lookup, ["area_id"], how, max_rows=row_count(areas), costly=costly
    )


def stop_locations(stops: DataFrame) -> DataFrame:
    """Deduplicate stops by location, counting them in ``n_stops``, so that duplicates do not fan out joins."""
    return stops.groupBy(*LOCATION_KEYS).agg(F.count("*").alias("n_stops"))


def with_coverage(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``covered``, true if a stop lies within walking distance."""
    return flag_within(points, stop_locations(stops), WALK_DISTANCE_M, "covered")


def uncovered(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the points that have no stop within walking distance."""
    return join_within(points, stop_locations(stops), WALK_DISTANCE_M, "anti")


def population_by_reachable_set(
    points: DataFrame, targets: DataFrame, name: str
) -> DataFrame:
    """Sum ``population`` by area and ``reach``, the sorted ``name`` values of all targets within walking distance."""
    reachable_set = F.sort_array(F.collect_list(name)).alias("reach")
    point_reach = (
        pairs_per_point(points, targets, WALK_DISTANCE_M)
        .groupBy(*POINT_GROUP_KEYS, "population")
        .agg(reachable_set)
    )
    return point_reach.groupBy("area_id", "reach").agg(
        F.sum("population").alias("population")
    )
