"""Limit Arrow batch sizes to bound Python worker memory when individual rows are large."""

from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from stopreach.session import setting

BATCH_BYTES = 1 << 20


def limit_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at about ``BATCH_BYTES`` for jobs run in this context. Larger rows are sent individually."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES)
    )
