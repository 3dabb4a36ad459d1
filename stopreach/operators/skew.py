"""Detect skewed keys and split them across tasks by salting."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.functions.grid import explode_indices
from stopreach.session import task_count
from stopreach.sources.scratch import row_count

SALT = "_salt"
# Minimum target load, in rows, for each split of a hot key.
MIN_PIECE_ROWS = 20_000

# Target number of hot-key splits per task, so that the load balances evenly.
_SPLITS_PER_TASK = 4
# Loads are estimated from a sample with about this many rows per minimum-size split.
_SAMPLES_PER_SPLIT = 400

_log = logging.getLogger(__name__)


def has_oversized_group(rows: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Return whether any group in the staged ``rows`` has more than ``limit`` rows."""
    return (
        row_count(rows) > limit
        and rows.groupBy(*keys).count().agg(F.max("count")).first()[0] > limit
    )


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    pair_cost: float = 0.1,
    n_tasks: int | None = None,
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both sides so they can be joined on ``keys`` and the salt without overloading any task.

    A hot key's rows are distributed over a number of salts proportional to its load, and its lookup rows are
    replicated for each salt. Other keys get salt 0. A key's load is its row count plus ``pair_cost`` for each pair
    of a row and a lookup row. Salts are hashed rather than random, so task retries assign the same salts.
    ``n_tasks`` is the parallelism of the join and defaults to ``task_count``. Rows of a key with equal values in
    the ``salt_by`` columns get the same salt.
    """
    hot_keys = _find_hot_keys(
        rows, lookup, keys, pair_cost, n_tasks or task_count(rows.sparkSession)
    )
    if hot_keys is None:
        return rows.withColumn(SALT, F.lit(0)), lookup.withColumn(SALT, F.lit(0))
    n_salts = F.coalesce("n_salts", F.lit(1))
    # Include the partition ID in the hash to spread exact duplicates across salts.
    salt = F.pmod(
        F.hash(*(salt_by or (F.spark_partition_id(), *rows.columns))), n_salts
    )
    return (
        rows.join(F.broadcast(hot_keys), list(keys), "left").select(
            *rows.columns, salt.alias(SALT)
        ),
        lookup.join(F.broadcast(hot_keys), list(keys), "left").select(
            *lookup.columns, explode_indices(n_salts).alias(SALT)
        ),
    )


def estimate_total_load(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], pair_cost: float
) -> float:
    """Estimate the total load across all keys. See ``salt_hot_keys``.

    Only ``rows`` is sampled, since sampling the lookup could miss the few rows that match a hot key.
    """
    fraction = _sample_fraction()
    load = (
        F.count_if(~F.col("in_lookup"))
        / fraction
        * (1 + pair_cost * F.count_if("in_lookup"))
    )
    loads = (
        _union_join_keys(rows.sample(fraction, seed=0), lookup, keys)
        .groupBy(*keys)
        .agg(load.alias("load"))
    )
    return loads.agg(F.sum("load")).first()[0] or 0.0


def _sample_fraction() -> float:
    return min(1.0, _SAMPLES_PER_SPLIT / MIN_PIECE_ROWS)


def _union_join_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return rows.select(*keys, F.lit(False).alias("in_lookup")).union(
        lookup.select(*keys, F.lit(True))
    )


def _find_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    pair_cost: float,
    n_tasks: int,
) -> DataFrame | None:
    """Return the highest-load keys with their ``n_salts``, limited to a few per task regardless of data size.

    Every other key has a lower load than these, so it accounts for less than one split of the total load.
    """
    spark = rows.sparkSession
    n_splits = _SPLITS_PER_TASK * n_tasks
    fraction = _sample_fraction()
    all_keys = _union_join_keys(rows, lookup, keys)
    n_rows = F.count_if(~F.col("in_lookup")) / fraction
    n_lookup_rows = F.count_if("in_lookup") / fraction
    loads = (
        all_keys.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((n_rows * (1 + pair_cost * n_lookup_rows)).alias("load"))
    )
    hot_keys = (
        loads.where(F.col("load") > MIN_PIECE_ROWS)
        .orderBy(F.desc("load"))
        .limit(n_splits)
        .toArrow()
    )
    if not len(hot_keys):
        return None
    load = hot_keys["load"].to_numpy()
    n_salts = np.ceil(load / max(MIN_PIECE_ROWS, load.sum() / n_splits)).astype(
        np.int32
    )
    _log.info(
        "Splitting %d hot values of %s into %d pieces.",
        len(n_salts),
        keys,
        n_salts.sum(),
    )
    return spark.createDataFrame(
        hot_keys.select(list(keys)).append_column("n_salts", [n_salts])
    )
