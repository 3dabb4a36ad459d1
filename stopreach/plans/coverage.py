"""Reports on population coverage by distance to the nearest stop."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import coverage
from stopreach.plans.inputs import Inputs


def coverage_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's population within 100, 1000 and 2000 metres of the nearest stop."""
    inputs = Inputs(spark, data_dir)
    return coverage.coverage_by_band(inputs.points, inputs.stops)


def coverage_estimate(
    spark: SparkSession, data_dir: str, sample_size: int = 1000
) -> DataFrame:
    """Estimate the share within a kilometre of a stop from a sample of each area's points."""
    inputs = Inputs(spark, data_dir)
    return coverage.coverage_estimate(inputs.points, inputs.stops, sample_size)


def coverage_monthly(
    spark: SparkSession, data_dir: str, first_month: str = "2025-01", n_months: int = 7
) -> DataFrame:
    """Compute the population within a kilometre of a stop, using the network as of the first of each month."""
    start_date = date.fromisoformat(f"{first_month}-01")
    months = range(start_date.month - 1, start_date.month - 1 + n_months)
    snapshot_dates = [
        date(start_date.year + month // 12, month % 12 + 1, 1) for month in months
    ]
    inputs = Inputs(spark, data_dir)
    return coverage.coverage_over_time(
        inputs.points, inputs.stop_states, snapshot_dates
    )


def distance_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the distance to the nearest stop in each area."""
    inputs = Inputs(spark, data_dir)
    return coverage.distance_quantiles(inputs.points, inputs.stops, percents)


def worst_served_cells(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Find the grid cells in each area with the most people who have no stop within a kilometre."""
    inputs = Inputs(spark, data_dir)
    return coverage.worst_served_cells(inputs.points, inputs.stops, top)


def underserved_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent locations with no stop within a kilometre into zones that a new line could serve."""
    inputs = Inputs(spark, data_dir)
    return coverage.underserved_zones(inputs.points, inputs.stops)


def steps_to_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length from each populated cell to a stop, treating empty cells as barriers."""
    inputs = Inputs(spark, data_dir)
    return coverage.steps_to_stop(inputs.points, inputs.stops)
