"""Sanity checks on the input points."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import point_statistics, validation
from stopreach.plans.inputs import Inputs


def point_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the land area represented by one populated point in each study area."""
    inputs = Inputs(spark, data_dir)
    return point_statistics.point_area(inputs.points, inputs.areas)


def population_bins(spark: SparkSession, data_dir: str, unit: int = 5) -> DataFrame:
    """Count each area's points in ten fixed population bins, one per map density class."""
    return point_statistics.population_bins(Inputs(spark, data_dir).points, unit)


def population_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's histogram of population per point, using ten equal-width bins."""
    return point_statistics.population_histogram(Inputs(spark, data_dir).points)


def population_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct point populations in each area, to verify its population per density unit."""
    return point_statistics.population_values(Inputs(spark, data_dir).points)


def point_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for raw points whose coordinates are in micro-degrees or swapped."""
    inputs = Inputs(spark, data_dir)
    return validation.point_repairs(inputs.delivered_points, inputs.areas)
