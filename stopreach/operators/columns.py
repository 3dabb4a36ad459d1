"""Add columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from re-evaluating them.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions. Spark cannot
    do that with the output of a generator.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline_outer(F.array(values)))
