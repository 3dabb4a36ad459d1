"""Site selection for new stops and hubs."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import siting
from stopreach.plans.inputs import Inputs


def planned_stop_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate sites by the additional population each would bring within 1 km of a stop."""
    inputs = Inputs(spark, data_dir)
    return siting.planned_stop_gain(inputs.points, inputs.stops, inputs.sites)


def greedy_stop_siting(
    spark: SparkSession, data_dir: str, n_sites: int = 5
) -> DataFrame:
    """Greedily select up to ``n_sites`` candidate sites per area, maximising newly covered population at each step."""
    inputs = Inputs(spark, data_dir)
    return siting.greedy_stop_siting(inputs.points, inputs.stops, inputs.sites, n_sites)


def hub_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each area's population into four service districts and propose a hub for each."""
    inputs = Inputs(spark, data_dir)
    return siting.hub_sites(inputs.points, inputs.areas)


def population_median_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's population-weighted geometric median as the site for its main interchange."""
    inputs = Inputs(spark, data_dir)
    return siting.population_median_centre(inputs.points, inputs.areas)
