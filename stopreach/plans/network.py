"""Stop-level reports on the network."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import network
from stopreach.plans.inputs import Inputs


def stop_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stop's catchment: the population within two kilometres for which it is the nearest stop."""
    inputs = Inputs(spark, data_dir)
    return network.stop_catchments(inputs.points, inputs.stops)


def stop_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each stop, compute the population left with no stop within a kilometre if only that stop closed."""
    inputs = Inputs(spark, data_dir)
    return network.stop_closure_impact(inputs.points, inputs.stops)


def stop_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of stops that preserves existing one-kilometre coverage if all other stops close."""
    inputs = Inputs(spark, data_dir)
    return network.stop_consolidation(inputs.points, inputs.stops)


def stop_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stop's nearest neighbour with a different code, to detect duplicate listings and isolated stops."""
    return network.stop_spacing(Inputs(spark, data_dir).stops)


def stop_interchanges(
    spark: SparkSession, data_dir: str, walk_m: float = 100
) -> DataFrame:
    """Group stops into interchanges: connected components of stops linked by short walks."""
    return network.stop_interchanges(Inputs(spark, data_dir).stops, walk_m)


def stop_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops that are overcounted because the feed lists them at multiple locations, and how far apart those are."""
    return network.stop_listing_conflicts(Inputs(spark, data_dir).stops)
