"""Apply NumPy functions to text inside Spark tasks, in chunks of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate bytes of text per chunk, which bounds task memory usage.
CHUNK_BYTES = 1 << 20

Value = TypeVar("Value")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``n_bytes`` (default ``CHUNK_BYTES``) of string data."""
    for batch in batches:
        string_columns = [
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        ]
        row_bytes = sum(
            pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
            for column in string_columns
        )
        chunk_starts = np.flatnonzero(
            np.diff(np.cumsum(row_bytes + 1) // (n_bytes or CHUNK_BYTES), prepend=-1)
        )
        for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def map_chunks(
    rows: DataFrame, step: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Transform each chunk of ``rows`` with ``step``, which returns a dictionary of output columns."""
    return rows.mapInArrow(
        lambda batches: (
            pa.record_batch(step(chunk)) for chunk in iter_chunks(batches)
        ),
        schema,
    )


def apply_chunked_udf(
    step: Callable[[pa.RecordBatch], dict], schema: str, *columns: Column | str
) -> Column:
    """Apply ``step`` as a chunked Arrow UDF returning one struct per row. Only ``columns`` are sent to Python."""

    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(map(pa.RecordBatch.from_struct_array, structs)):
            yield pa.record_batch(step(chunk)).to_struct_array()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return F.arrow_udf(apply, f"struct<{schema}>").asNondeterministic()(
        F.struct(*columns)
    )


class WorkerBroadcast(Generic[Value]):
    """A broadcast object of bounded size that each Python worker receives once and caches across tasks.

    Unlike a plain broadcast, it also serializes the object's class, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Value:
        """The worker-local copy, deserialized on first access."""
        cache = self._broadcast.value
        if "pickled" in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    def destroy(self) -> None:
        """Release all copies. Call only once no query plan depends on the broadcast."""
        self._broadcast.destroy()
