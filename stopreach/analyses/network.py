"""Stop-level network metrics: load, importance, spacing and interchanges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopreach.functions import geo
from stopreach.functions.arithmetic import sum_where, weighted_mean
from stopreach.functions.bands import MAX_DISTANCE_M, WALK_DISTANCE_M
from stopreach.operators.components import cluster_stops
from stopreach.operators.cover import greedy_set_cover
from stopreach.operators.joins import join_lookup
from stopreach.operators.nearest import nearest, with_nearest_other_label
from stopreach.operators.points import LOCATION_KEYS, population_by_reachable_set
from stopreach.operators.proximity import POINT_GROUP_KEYS, pairs_per_point
from stopreach.operators.register import STOP_KEYS
from stopreach.sources.scratch import stage


def stop_catchments(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Assign points to their nearest stop in range and return each stop's point count, population and distance stats."""
    stops = stage(stops.select("record_id", *LOCATION_KEYS))
    catchment_stats = (
        nearest(points, stops)
        .where(F.col("distance_m") < MAX_DISTANCE_M)
        .groupBy(F.col("nearest_id").alias("record_id"))
        .agg(
            F.count("*").alias("n_points"),
            F.sum("population").alias("population"),
            weighted_mean("distance_m").alias("mean_distance_m"),
            F.max("distance_m").alias("max_distance_m"),
        )
    )
    return (
        stops.select("record_id", "area_id")
        .join(catchment_stats, "record_id", "left")
        .fillna(0, ["n_points", "population"])
    )


def stop_closure_impact(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the population within walking distance of each stop code, and the subset served by no other code."""
    locations = stage(
        _filter_stops_with_code(stops).select(*LOCATION_KEYS, "stop_code").distinct()
    )
    code_window = Window.partitionBy(*POINT_GROUP_KEYS).orderBy("stop_code")
    unbounded_window = code_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    population_by_code = (
        pairs_per_point(points, locations, WALK_DISTANCE_M)
        .withColumns(
            {
                "previous": F.lag("stop_code").over(code_window),
                "last": F.last("stop_code").over(unbounded_window),
            }
        )
        # Deduplicate so a stop code with several locations counts once per point.
        .where("previous IS DISTINCT FROM stop_code")
        .groupBy(*STOP_KEYS)
        .agg(
            F.sum("population").alias("served_population"),
            sum_where(
                F.expr("previous IS NULL AND last = stop_code"), "population"
            ).alias("stranded_population"),
        )
    )
    codes = locations.select(*STOP_KEYS).distinct()
    return codes.join(population_by_code, list(STOP_KEYS), "left").fillna(
        0, ["served_population", "stranded_population"]
    )


def stop_consolidation(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Flag the stops selected by ``greedy_set_cover`` as ``kept``, with the ``sole_population`` that each alone covers.

    Among stops at the same location, only the one with the lowest id is a candidate.
    """
    stops = stage(stops.select("record_id", *LOCATION_KEYS))
    locations = stops.groupBy(*LOCATION_KEYS).agg(F.min("record_id").alias("record_id"))
    selected_stops = greedy_set_cover(
        population_by_reachable_set(points, locations, "record_id")
    ).withColumnRenamed("member", "record_id")
    return stops.join(selected_stops, "record_id", "left").selectExpr(
        "record_id",
        "area_id",
        "sole_population IS NOT NULL AS kept",
        "coalesce(sole_population, 0) AS sole_population",
    )


def stop_spacing(stops: DataFrame) -> DataFrame:
    """For each stop with a code, return the nearest stop with a different code and the distance to it."""
    neighbours = with_nearest_other_label(
        stage(_filter_stops_with_code(stops)), "stop_code"
    )
    return neighbours.selectExpr(
        "record_id", "area_id", "nearest_id AS neighbour_record_id", "distance_m"
    )


def stop_interchanges(stops: DataFrame, walk_distance_m: float) -> DataFrame:
    """Label each stop with its connected component's lowest id and size, linking stops closer than ``walk_distance_m``."""
    clustered_stops = cluster_stops(
        stops.select("record_id", *LOCATION_KEYS), walk_distance_m
    )
    component_keys = ["area_id", "component"]
    interchanges = clustered_stops.groupBy(*component_keys).agg(
        F.min("record_id").alias("interchange_id"), F.count("*").alias("n_stops")
    )
    return join_lookup(clustered_stops, interchanges, component_keys).select(
        "record_id", "area_id", "interchange_id", "n_stops"
    )


def stop_listing_conflicts(stops: DataFrame) -> DataFrame:
    """Find stop codes listed at multiple locations.

    Reports the latest record, which takes precedence, and its maximum distance from the other locations.
    """
    listings = _filter_stops_with_code(stops).groupBy(*STOP_KEYS, *geo.LON_LAT)
    locations = stage(
        listings.agg(
            F.count("*").alias("n_lines"), F.max("record_id").alias("last_line")
        )
    )
    code_stats = locations.groupBy(*STOP_KEYS).agg(
        F.count("*").alias("n_positions"),
        F.max("last_line").alias("record_id"),
        *[F.max_by(axis, "last_line").alias(f"last_{axis}") for axis in geo.LON_LAT],
    )
    offset_m = geo.haversine_m(*geo.LON_LAT, "last_longitude", "last_latitude")
    return (
        join_lookup(locations, code_stats.where("n_positions > 1"), STOP_KEYS)
        .groupBy(*STOP_KEYS, "record_id", "n_positions")
        .agg(F.sum("n_lines").alias("n_lines"), F.max(offset_m).alias("max_offset_m"))
    )


def _filter_stops_with_code(stops: DataFrame) -> DataFrame:
    return stops.where("stop_code IS NOT NULL")
