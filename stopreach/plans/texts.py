"""Word statistics for the documents table."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.operators.words import find_heavy_hitters
from stopreach.plans.inputs import Inputs


def frequent_words(spark: SparkSession, data_dir: str, one_in: int = 1000) -> DataFrame:
    """Find words with a relative frequency of at least ``1 / one_in`` without counting the full vocabulary."""
    return find_heavy_hitters(Inputs(spark, data_dir).documents, one_in)
