"""Views of the raw stop feed."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.analyses import feed, validation
from stopreach.plans.inputs import Inputs


def stops_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed records that have a location into stops with a code and numeric coordinates."""
    return Inputs(spark, data_dir).stops


def stops_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the feed to one row per coordinate entry, preserving the raw text for debugging malformed records."""
    return feed.explode_coordinate_entries(Inputs(spark, data_dir).feed)


def stops_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the feed's key/value lists into a wide table of stop attributes."""
    return feed.pivot_feed_entries(Inputs(spark, data_dir).feed)


def stop_feed_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's keys and their completeness to detect schema drift."""
    return feed.profile_keys(Inputs(spark, data_dir).feed)


def stops_positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the feed's coordinates in read order to show where a positional parser would mix two records."""
    return feed.pair_coordinates_by_position(Inputs(spark, data_dir).feed)


def stop_feed_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest coordinates for records with incorrect casing, decimal commas, micro-degrees or swapped coordinates."""
    inputs = Inputs(spark, data_dir)
    return validation.stop_feed_repairs(inputs.feed, inputs.areas)
