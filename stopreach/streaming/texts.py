"""Streaming jobs for documents."""

from pyspark.sql import DataFrame, SparkSession

from stopreach.operators.stored_table import StoredTable
from stopreach.operators.words import count_words
from stopreach.sources.scratch import new_folder
from stopreach.sources.tables import stream_table
from stopreach.streaming.runner import run_stream


def stream_word_count(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert running word counts into ``<output>/running_word_counts`` as documents arrive."""
    output = output or new_folder(spark, "stream")
    table = StoredTable(
        spark,
        f"{output}/running_word_counts",
        "word string, occurrences bigint",
        ["word"],
    )
    counts = count_words(stream_table(spark, data_dir, "documents", spread_by="doc_id"))
    run_stream(
        counts,
        lambda batch, _: table.upsert(batch),
        f"{output}/checkpoints/word_counts",
        every,
    )
    return table.read()
