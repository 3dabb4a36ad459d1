"""Partition documents into size-limited shards by extendible hashing, using only DataFrame functions.

A bucket holds the documents whose first ``depth`` hash bits equal its ``prefix``. All documents start in one bucket,
and a bucket is split on the next bit if and only if it is oversized (Fagin, Nievergelt, Pippenger and Strong, 1979).
Shard assignment is therefore independent of input partitioning, and adding documents only reassigns those in the
same buckets.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    DOC_KEY,
    join_staged,
    wrap_documents,
    unwrap_documents,
)
from stopreach.operators.joins import broadcast_if_small
from stopreach.operators.ordered import prepare_ordered_rows
from stopreach.sources.scratch import drop_staged, row_count, stage

SHARD_BYTES = 64 << 20

_HASH_BITS = 63
# SQL expressions for the bounds of a bucket's hash range.
_MIN_HASH_SQL = f"shiftleft(prefix, {_HASH_BITS} - depth)"
_MAX_HASH_SQL = f"({_MIN_HASH_SQL} | shiftright({2**_HASH_BITS - 1}, depth))"
# Extra prefix bits examined per pass, beyond those a bucket's size requires on average.
_SPARE_BITS = 2


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add a ``shard`` column such that each shard holds at most ``max_bytes`` of UTF-8 text.

    A shard name is ``h`` followed by its prefix bits, e.g. ``h0110``. Duplicate rows of a document share a hash, so
    if they alone exceed the limit they go to overflow pages, e.g. ``h0110-2``. Only a single text larger than
    ``max_bytes`` can exceed the limit, and it gets its own shard. See ``documents`` for edge-case row handling.
    """
    rows, _ = _compute_shard_assignments(docs, max_bytes, seed)
    return unwrap_documents(rows, shard=F.col("shard"))


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write each shard as one Parquet file under ``<output_dir>/shard=<name>`` and return the written rows.

    ``output_dir`` must not exist yet. Each hash directory slot has one task, which writes the shard starting there.
    """
    rows, global_depth = _compute_shard_assignments(docs, max_bytes, seed)
    partition_id = (_hash_prefix(_MIN_HASH_SQL, global_depth) + F.col("page")).cast(
        "int"
    )
    sharded = unwrap_documents(
        rows.repartitionById(2**global_depth, partition_id), shard=F.col("shard")
    )
    sharded.write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def _compute_shard_assignments(
    docs: DataFrame, max_bytes: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the keyed documents with their bucket, ``page`` and ``shard``, and the directory's global depth."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    rows = wrap_documents(docs).select(
        "row",
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY), 64 - _HASH_BITS).alias(
            "hash"
        ),
        F.coalesce(F.octet_length("row.text"), F.lit(0))
        .cast("bigint")
        .alias("n_bytes"),
    )
    buckets = _split_oversized_buckets(stage(rows.select("hash", "n_bytes")), max_bytes)
    global_depth = row_count(buckets).bit_length()
    shard_name = F.expr("'h' || lpad(bin(prefix), depth, '0')")
    rows = _with_bucket(rows, buckets, global_depth).withColumns(
        {"shard": shard_name, "page": F.lit(0)}
    )
    if not buckets.where("overflows").isEmpty():
        rows = rows.where("NOT overflows").union(
            _assign_overflow_pages(rows.where("overflows"), max_bytes).select(
                rows.columns
            )
        )
    return rows, global_depth


def _split_oversized_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized buckets and return the non-empty leaves with ``depth``, ``prefix`` and an ``overflows`` flag.

    Each pass aggregates document sizes in the remaining oversized buckets at several depths at once.
    """
    leaf_buckets, min_depth = [], 0
    largest_bucket_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while True:
        max_depth = min(
            min_depth + (largest_bucket_bytes // max_bytes).bit_length() + _SPARE_BITS,
            _HASH_BITS,
        )
        tree = _aggregate_by_prefix(sizes, min_depth, max_depth)
        tree = stage(
            tree.withColumn(
                "splits",
                (F.col("n_bytes") > max_bytes) & (F.col("least") < F.col("greatest")),
            )
        )
        children = tree.where("splits").selectExpr(
            "depth + 1 AS depth", "stack(2, 2 * prefix, 2 * prefix + 1) AS prefix"
        )
        reachable = tree.where(F.col("depth") == min_depth).union(
            tree.join(children, ["depth", "prefix"], "semi")
        )
        leaf_buckets.append(
            reachable.where("NOT splits").selectExpr(
                "depth", "prefix", f"n_bytes > {max_bytes} AS overflows"
            )
        )

        oversized = tree.where(F.col("splits") & (F.col("depth") == max_depth))
        largest_bucket_bytes = oversized.agg(F.max("n_bytes")).first()[0]
        if largest_bucket_bytes is None:
            drop_staged(sizes)
            return stage(reduce(DataFrame.union, leaf_buckets))
        prefixed = sizes.withColumn("prefix", _hash_prefix("hash", max_depth))
        remaining = stage(
            join_staged(prefixed, oversized.select("prefix"), ["prefix"], "semi").drop(
                "prefix"
            )
        )
        drop_staged(sizes)
        sizes, min_depth = remaining, max_depth + 1


def _aggregate_by_prefix(sizes: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Compute total bytes and the minimum and maximum hash per prefix, from ``min_depth`` through ``max_depth``."""
    agg_exprs = [
        F.sum("n_bytes").alias("n_bytes"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    ]
    documents = sizes.selectExpr("n_bytes", "hash AS least", "hash AS greatest")
    max_depth_totals = documents.groupBy(_hash_prefix("least", max_depth)).agg(
        *agg_exprs
    )
    ancestors = max_depth_totals.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    return ancestors.groupBy(
        "depth", _hash_prefix("least", "depth").alias("prefix")
    ).agg(*agg_exprs)


def _with_bucket(rows: DataFrame, buckets: DataFrame, global_depth: int) -> DataFrame:
    """Join each row to its bucket through a directory indexed by the first ``global_depth`` hash bits.

    A shallower bucket spans several slots. The few deeper buckets share a slot instead of doubling the directory,
    which limits its size to three times the bucket count.
    """
    slots = F.sequence(
        _hash_prefix(_MIN_HASH_SQL, global_depth),
        _hash_prefix(_MAX_HASH_SQL, global_depth),
    )
    directory = buckets.withColumn("slot", F.explode(slots))
    directory = broadcast_if_small(directory, max_rows=3 * row_count(buckets))
    joined = rows.withColumn("slot", _hash_prefix("hash", global_depth)).join(
        directory, "slot"
    )
    return joined.where(_hash_prefix("hash", "depth") == F.col("prefix"))


def _assign_overflow_pages(overflow_rows: DataFrame, max_bytes: int) -> DataFrame:
    """Append a page number to each overflow row's ``shard``. Duplicate rows of a document all have the same size."""
    ordered = prepare_ordered_rows(
        overflow_rows.withColumn("listing", F.monotonically_increasing_id()),
        ["hash"],
        ["listing"],
    )
    page = F.expr(f"position div greatest({max_bytes} div greatest(n_bytes, 1), 1)")
    numbered = ordered.with_position("position").frame()
    return numbered.withColumns(
        {"page": page, "shard": F.concat_ws("-", "shard", page)}
    )


def _hash_prefix(hash_sql: str, depth: int | str) -> Column:
    return F.expr(f"shiftright({hash_sql}, {_HASH_BITS} - {depth})")
