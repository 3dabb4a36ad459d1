"""Reports on equity of access to stops, between and within areas."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import equity
from stopreach.plans.inputs import Inputs


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all areas by the share of their population within a kilometre of a stop."""
    inputs = Inputs(spark, data_dir)
    return equity.area_ranking(inputs.points, inputs.stops)


def access_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient of access to nearby stops across each area's population."""
    inputs = Inputs(spark, data_dir)
    return equity.access_inequality(inputs.points, inputs.stops)


def stop_supply_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of nearby stop supply on point population for each area."""
    inputs = Inputs(spark, data_dir)
    return equity.stop_supply_regression(inputs.points, inputs.stops)


def score_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Moran's I per area to measure spatial clustering of well and poorly served neighbourhoods."""
    inputs = Inputs(spark, data_dir)
    return equity.score_autocorrelation(inputs.points, inputs.stops)
