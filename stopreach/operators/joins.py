"""Lookup joins that broadcast the lookup table if its measured size allows, and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from stopreach.functions.grid import explode_indices
from stopreach.operators.skew import SALT, salt_hot_keys
from stopreach.session import task_count
from stopreach.sources.scratch import row_count, stage
from stopreach.sources.tables import STREAM_BATCH_BYTES

# Broadcast threshold. Size is estimated as eight bytes per value plus the length of each variable-width value.
BROADCAST_BYTES = 40_000_000

# Target partition size for stream joins. Caps the salt count at what is needed to split a full batch to this size.
_STREAM_PARTITION_BYTES = 32 * 1024**2
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


def fits_broadcast(lookup: DataFrame, max_rows: int) -> bool:
    """Check whether a lookup of at most ``max_rows`` can be broadcast. Variable-width columns require a scan."""
    remaining_bytes = BROADCAST_BYTES - 8 * max_rows * len(lookup.columns)
    lengths = [
        F.sum(F.octet_length(F.col(name).cast("string")))
        for name in _variable_width_columns(lookup)
    ]
    if lengths and remaining_bytes >= 0:
        remaining_bytes -= sum(length or 0 for length in lookup.agg(*lengths).first())
    return remaining_bytes >= 0


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast or sort-merge hint based on the ``max_rows`` bound. Intended for joins without hot keys."""
    return (
        F.broadcast(lookup)
        if fits_broadcast(lookup, max_rows)
        else lookup.hint("merge")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup``. Supports inner, left, semi and anti joins.

    ``max_rows`` is a known upper bound on the lookup's row count, which can avoid staging and counting it. The
    salted join scans ``rows`` twice, so set ``costly`` to stage them first if they are expensive to compute.
    """
    if (
        max_rows is None
        or _variable_width_columns(lookup)
        or not fits_broadcast(lookup, max_rows)
    ):
        lookup = stage(lookup)
        max_rows = row_count(lookup)
    if fits_broadcast(lookup, max_rows):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    salted, replicated_lookup = salt_hot_keys(
        stage(rows) if costly else rows, lookup, join_keys
    )
    return salted.join(replicated_lookup.hint("merge"), [*join_keys, SALT], how).drop(
        SALT
    )


def join_stream_lookup(
    stream: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join a stream to a stored, static lookup table.

    A stream's hot keys are not known in advance, so every key is salted if the lookup cannot be broadcast.
    """
    if fits_broadcast(lookup, row_count(lookup)):
        return stream.join(F.broadcast(lookup), list(join_keys))
    n_salts = min(
        task_count(lookup.sparkSession), STREAM_BATCH_BYTES // _STREAM_PARTITION_BYTES
    )
    salted = stream.withColumn(SALT, F.pmod(F.hash(*stream.columns), F.lit(n_salts)))
    replicated_lookup = lookup.withColumn(SALT, explode_indices(n_salts))
    return salted.join(replicated_lookup.hint("merge"), [*join_keys, SALT]).drop(SALT)


def _variable_width_columns(lookup: DataFrame) -> list[str]:
    return [
        field.name
        for field in lookup.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
