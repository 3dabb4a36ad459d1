"""Scratch space in the shared folder that ``spark.checkpoint.dir`` names.

Results that are read more than once, and the state of iterative jobs, are written there as Parquet.
That cuts their lineage, survives the loss of any executor and makes their size cheap to check.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from stopreach.session import is_local, setting
from stopreach.sources import files

# Cache the staging paths and row counts of live DataFrames to avoid writing or counting them twice.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
# Paths staged in the active ``short_lived_stages`` context, or None outside one.
_scoped_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_folder().name


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="stopreach-", ignore_cleanup_errors=True)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/stopreach/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` once as a Parquet staging table and read it back.

    The table persists until it is dropped or the application exits; upstream shuffle files are cleaned up
    immediately. ``reader`` is the session used to read it back and defaults to ``df.sparkSession``.
    """
    if df in _paths:
        return df
    spark = reader or df.sparkSession
    path = new_folder(spark, "stage")
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df.write.parquet(path)
    _schedule_cleanup(spark, path)
    staged = spark.read.schema(df.schema).parquet(path)
    _paths[staged] = path
    return staged


def extend(table: DataFrame | None, df: DataFrame, partition_by: str) -> DataFrame:
    """Append ``df`` to a partitioned ``table`` from a previous call, creating it if None, and return the full table."""
    spark = df.sparkSession
    path = new_folder(spark, "stage") if table is None else _paths.pop(table)
    df.hint("rebalance", partition_by).write.mode("append").partitionBy(
        partition_by
    ).parquet(path)
    if table is None:
        _schedule_cleanup(spark, path)
    updated_table = spark.read.schema(df.schema).parquet(path)
    _paths[updated_table] = path
    return updated_table


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables returned by ``stage`` or ``extend``. They must not be read afterwards."""
    for table in tables:
        _remove(table.sparkSession, _paths.pop(table))


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit so that they do not accumulate across batches."""
    staged_paths = []
    token = _scoped_paths.set(staged_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in staged_paths:
            _remove(spark, path)


def stage_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the DataFrame returned by ``build_result`` and delete any intermediate tables it staged."""
    with short_lived_stages(spark):
        result = stage(build_result())
        staged_paths = _scoped_paths.get()
        if _paths[result] not in staged_paths:
            return result
        staged_paths.remove(_paths[result])
    _schedule_cleanup(spark, _paths[result])
    return result


def _schedule_cleanup(spark: SparkSession, path: str) -> None:
    staged_paths = _scoped_paths.get()
    if staged_paths is None:
        file_system, hadoop_path = files.locate(spark, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        staged_paths.append(path)


def _remove(spark: SparkSession, staged_path: str) -> None:
    file_system, hadoop_path = files.locate(spark, staged_path)
    file_system.delete(hadoop_path, True)


def row_count(df: DataFrame) -> int:
    """Return the row count, cached per DataFrame. For a Parquet table this reads only the file footers."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]
