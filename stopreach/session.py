"""SparkSession helpers. Only the CLI creates a session; library code uses the one passed in."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Approximate maximum number of rows a task should sort or group in memory.
ROWS_PER_TASK = 500_000

_LOCAL_TASKS_PER_CORE = 2


def create_session(job_name: str) -> SparkSession:
    """Master, sizes and ``spark.checkpoint.dir`` come from ``spark-submit`` or the cluster's defaults."""
    return (
        SparkSession.builder.appName(f"stopreach {job_name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def task_count(spark: SparkSession) -> int:
    """Return the parallelism to use when Spark's size-based partitioning is a poor proxy for the workload.

    This is the session's shuffle partition count, capped at a few tasks per core in local mode.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        return min(
            shuffle_partitions,
            _LOCAL_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return shuffle_partitions


def task_count_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return ``task_count``, increased if needed to keep each task within ``ROWS_PER_TASK`` rows."""
    return max(task_count(spark), math.ceil(n_rows / ROWS_PER_TASK))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
