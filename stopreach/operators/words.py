"""Count words."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Only space, tab, line feed, carriage return and form feed separate words.
_SEPARATORS = "[ \t\n\r\f]+"
# Sketches are merged in this many groups first, so that no task has to merge all of them.
_MERGE_GROUPS = 64


def explode_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Return one row per ``word`` occurrence, preserving case and punctuation."""
    return texts.select(F.explode(F.split(column, _SEPARATORS)).alias("word")).where(
        "word <> ''"
    )


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count the ``occurrences`` of each word in a batch or streaming DataFrame."""
    return (
        explode_words(texts, column)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def find_heavy_hitters(texts: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return every word that makes up at least ``1 / inverse_support`` of ``total_words``, with an approximate count.

    Fixed-size frequent-items sketches are built in one pass, so the vocabulary is never shuffled. They
    never underestimate, and overestimate by less than 30% of the threshold.
    """
    max_items_tracked = 10 * inverse_support
    top_k = 2 * inverse_support
    sketches = (
        explode_words(texts)
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n_words"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n_words").alias("total_words"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {top_k})) AS (word, occurrences)"
    return merged.selectExpr(top_k_sql, "total_words").where(
        f"occurrences * {inverse_support} >= total_words"
    )
