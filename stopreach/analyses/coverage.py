"""Population coverage metrics. A point is covered if a stop lies within walking distance of it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopreach.functions import grid
from stopreach.functions.arithmetic import sum_where
from stopreach.functions.bands import MAX_DISTANCE_M, WALK_DISTANCE_M
from stopreach.operators import register
from stopreach.operators.components import grid_regions
from stopreach.operators.joins import join_lookup
from stopreach.operators.nearest import nearest
from stopreach.operators.ordered import top_n_per_group
from stopreach.operators.points import (
    LOCATION_KEYS,
    stop_locations,
    uncovered,
    with_coverage,
)
from stopreach.operators.proximity import SQUARED_CHORD, aggregate_within, distance_band
from stopreach.operators.wavefront import steps_to_sources
from stopreach.sources.scratch import stage


def coverage_by_band(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Aggregate point count, population and population share by area and nearest-stop ``band`` (or ``unserved``)."""
    return (
        aggregate_within(
            points, stop_locations(stops), MAX_DISTANCE_M, gap=F.min(SQUARED_CHORD)
        )
        .groupBy(
            "area_id", F.coalesce(distance_band(), F.lit("unserved")).alias("band")
        )
        .agg(F.count("*").alias("n_points"), F.sum("population").alias("population"))
        .withColumn(
            "population_share",
            F.col("population")
            / F.sum("population").over(Window.partitionBy("area_id")),
        )
    )


def coverage_estimate(
    points: DataFrame, stops: DataFrame, sample_size: int
) -> DataFrame:
    """Estimate each area's ``covered_share`` from a deterministic random sample of up to ``sample_size`` points.

    The sample consists of the points with the lowest id hashes in each area. Hashes far above the expected
    cutoff are filtered out map-side, so only about twice the sample size is ever sorted.
    """
    counts = points.groupBy("area_id").agg(F.count("*").alias("n_points"))
    hashed_points = join_lookup(points, counts, ["area_id"]).withColumn(
        "lot", F.xxhash64("point_id") / 2.0**64 + 0.5
    )
    # For any sample size, the probability that this filter leaves too few rows is below 1e-80.
    candidates = hashed_points.where(
        F.col("lot") * F.col("n_points") <= 2 * sample_size + 400
    )
    sample = stage(
        top_n_per_group(
            candidates, ["area_id"], ["lot", "point_id"], sample_size, "draw"
        )
    )
    return (
        with_coverage(sample, stops)
        .groupBy("area_id", "n_points")
        .agg(
            F.count("*").alias("n_sampled"),
            F.expr("count_if(covered) / count(*) AS covered_share"),
        )
    )


def coverage_over_time(
    points: DataFrame, stop_states: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each area's stop count, population and covered population at the start of each date in ``as_of_dates``.

    Each location has a bitmask of the dates on which it has an active stop, so a single join handles all dates.
    """
    active_flags = [
        F.getbit("days", F.lit(date_index)) == 1
        for date_index in range(len(as_of_dates))
    ]
    active_stops = stage(register.states_as_of(stop_states, as_of_dates))
    locations = active_stops.groupBy(*LOCATION_KEYS).agg(F.bit_or("days").alias("days"))
    covered_by_date = F.array(
        *[sum_where(has_stop, "population") for has_stop in active_flags]
    )
    population_totals = (
        aggregate_within(points, locations, WALK_DISTANCE_M, days=F.bit_or("days"))
        .groupBy("area_id")
        .agg(F.sum("population").alias("people"), covered_by_date.alias("covered"))
    )
    stop_counts = active_stops.groupBy("area_id").agg(
        F.array(*map(F.count_if, active_flags)).alias("stops")
    )
    return (
        population_totals.join(stop_counts, "area_id", "left")
        .select("*", F.posexplode(F.lit(list(as_of_dates))).alias("day", "as_of"))
        .selectExpr(
            "area_id",
            "as_of",
            "coalesce(stops[day], 0) AS n_stops",
            "people AS population",
            "covered[day] AS covered_population",
        )
    )


def distance_quantiles(
    points: DataFrame, stops: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return approximate nearest-stop distance percentiles per area and ``pct``, with a rank error of at most 0.1%."""
    quantiles = F.percentile_approx(
        "distance_m", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        nearest(points.select("point_id", *LOCATION_KEYS), stops)
        .groupBy("area_id")
        .agg(
            F.count("*").alias("n_points"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "area_id", "n_points", F.explode("quantiles").alias("pct", "distance_m")
        )
        .select("area_id", "pct", "n_points", "distance_m")
    )


def worst_served_cells(points: DataFrame, stops: DataFrame, top_n: int) -> DataFrame:
    """Return each area's ``top_n`` neighbourhood cells by ``uncovered_population``.

    Ties are broken by the westernmost cell, then the southernmost.
    """
    uncovered_population = sum_where(~F.col("covered"), "population").alias(
        "uncovered_population"
    )
    cells = (
        with_coverage(points, stops)
        .withColumns(grid.neighbourhood_cell())
        .groupBy(*grid.CELL_KEYS)
        .agg(F.sum("population").alias("people"), uncovered_population)
        .where("uncovered_population > 0")
    )
    worst_cells = top_n_per_group(
        cells,
        ["area_id"],
        [F.desc("uncovered_population"), "cell_x", "cell_y"],
        top_n,
        "cell_rank",
    )
    return worst_cells.selectExpr(
        "area_id",
        "cell_rank",
        "cell_x",
        "cell_y",
        "people AS population",
        "uncovered_population",
    )


def underserved_zones(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Return cell, point and population totals per connected component of neighbourhood cells with uncovered points."""
    cells = (
        uncovered(points, stops)
        .withColumns(grid.neighbourhood_cell())
        .groupBy(*grid.CELL_KEYS)
        .agg(F.count("*").alias("n_points"), F.sum("population").alias("population"))
    )
    return grid_regions(cells, ["n_points", "population"], corners=True)


def steps_to_stop(points: DataFrame, stops: DataFrame) -> DataFrame:
    """Return the shortest path length ``n_steps`` from each inhabited neighbourhood cell to a stop.

    Paths may only traverse cells that contain a point or a stop.
    """
    cells = (
        points.select(*LOCATION_KEYS, "population")
        .unionByName(
            stops.select(*LOCATION_KEYS, "record_id"), allowMissingColumns=True
        )
        .withColumns(grid.neighbourhood_cell())
        .groupBy(*grid.CELL_KEYS)
        .agg(
            F.sum("population").alias("population"), F.min("record_id").alias("source")
        )
    )
    inhabited_cells = steps_to_sources(cells).where("population IS NOT NULL")
    return inhabited_cells.selectExpr(
        *grid.CELL_KEYS, "population", "n_steps", "source AS record_id"
    )
