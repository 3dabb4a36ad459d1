"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

Sizes are measured in UTF-8 bytes, plus one end-of-document byte. A source's sampling rate is its target size divided
by its input size, and each document's copy count is drawn from a Poisson distribution with that mean.
All randomness is derived from document hashes, so the output is deterministic across reruns and task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    DOC_KEY,
    join_staged,
    wrap_documents,
    unwrap_documents,
)
from stopreach.session import task_count
from stopreach.sources.scratch import stage

# By default, a source's weight is its size raised to this power, which upsamples small sources.
SIZE_EXPONENT = 0.5

# Approximate limit on output rows per input row in a task. Higher rates explode in steps, with a shuffle after each.
MAX_FAN_OUT = 64

_UNIFORM_BITS = 53
# The Poisson CDF table extends this many standard deviations, plus this many counts, on each side of the mean.
# The truncated tail probability is below the resolution of the uniform samples.
_POISSON_TAIL_WIDTH = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = SIZE_EXPONENT,
    epochs: float = 1.0,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Resample documents so that each source's expected share matches its weight, and shuffle the result.

    Weights need not sum to 1, and sources missing from ``weights`` are dropped. By default, a source's weight is
    its size raised to ``exponent``. The expected output size is ``epochs`` times the input size.
    The output keeps the input columns and is globally sorted by a hash of each copy.

    A null source is treated as a regular source. If no non-empty source has a positive weight, the output is empty.
    See ``documents`` for other edge cases.
    """
    return unwrap_documents(
        _resample_and_shuffle(docs, weights, exponent, epochs, source, seed)
    )


def mix_sources_with_metadata(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = SIZE_EXPONENT,
    epochs: float = 1.0,
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Like ``mix_sources``, but add ``rate``, ``n_copies``, ``copy`` (1-based) and the sort key ``shuffle_key``."""
    copies = _resample_and_shuffle(docs, weights, exponent, epochs, source, seed)
    return unwrap_documents(
        copies,
        **{name: F.col(name) for name in ("rate", "n_copies", "copy", "shuffle_key")},
    )


def with_shuffle_key(mixed_docs: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute ``shuffle_key`` for a stored mix, whose rows may be read back in any order.

    Duplicate rows are aggregated before the shuffle and then exploded in steps, so no task gets all copies of a row.
    """
    max_copies = (
        mixed_docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    )
    copy_counts = (
        wrap_documents(mixed_docs)
        .groupBy(*DOC_KEY, "row")
        .agg(F.count("*").cast("int").alias("n_copies"))
    )
    return unwrap_documents(
        _explode_copies(copy_counts, max_copies), shuffle_key=_shuffle_key(seed)
    )


def _resample_and_shuffle(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
    source: str,
    seed: int,
) -> DataFrame:
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative.")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    rows = wrap_documents(docs, source=_source_key(F.col(source)), size=size)
    source_cdfs = stage(
        _with_poisson_cdf(_compute_sampling_rates(rows, weights, exponent, epochs))
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DOC_KEY), 64 - _UNIFORM_BITS)
        / 2.0**_UNIFORM_BITS
    )
    rows_with_cdf = join_staged(
        rows.withColumn("uniform", uniform), source_cdfs, ["source"]
    )
    n_copies = F.col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= F.col("uniform"))
    )
    copy_counts = rows_with_cdf.select(
        "row", *DOC_KEY, "rate", n_copies.alias("n_copies")
    ).where("n_copies > 0")
    copies = _explode_copies(
        copy_counts, source_cdfs.agg(F.max("rate")).first()[0] or 0
    )
    # Duplicate input rows of a document share their shuffle keys, so break ties by partition ID.
    sort_columns = {"shuffle_key": _shuffle_key(seed), "origin": F.spark_partition_id()}
    return copies.withColumns(sort_columns).orderBy(*sort_columns)


def _explode_copies(copy_counts: DataFrame, max_rate: float) -> DataFrame:
    """Explode each row into ``n_copies`` rows, numbered from 1 in ``copy``."""
    rows = copy_counts.withColumns({"copy": F.lit(1), "last": F.col("n_copies")})
    for power in range(int(math.log(max(max_rate, 1), MAX_FAN_OUT)), 0, -1):
        rows = rows.withColumn(
            "copy", F.explode(F.sequence("copy", "last", F.lit(MAX_FAN_OUT**power)))
        )
        rows = rows.withColumn(
            "last", F.least("last", F.col("copy") + MAX_FAN_OUT**power - 1)
        )
        rows = rows.repartition(task_count(rows.sparkSession), *DOC_KEY, "copy")
    return rows.withColumn("copy", F.explode(F.sequence("copy", "last")))


def _compute_sampling_rates(
    rows: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    """Return the sampling ``rate`` of each ``source`` included in the mix."""
    if weights is None:
        weight = F.pow("size", exponent)
    else:
        keys = F.array(*[_source_key(F.lit(name)) for name in weights]).cast(
            "array<bigint>"
        )
        weight = F.try_element_at(
            F.map_from_arrays(keys, F.lit([*map(float, weights.values())])),
            F.col("source"),
        )
    sources = stage(
        rows.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .withColumn("weight", weight.cast("double"))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    # Round to single precision to remove floating-point noise caused by summation order.
    rate = (
        (F.col("weight") * size_per_weight / F.col("size")).cast("float").cast("double")
    )
    return sources.select("source", rate.alias("rate")).where("rate > 0")


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add the Poisson CDF as the array ``cumulative``, starting at the count ``fewest``.

    Uses the recurrence ``P(k) = P(k - 1) * rate / k``. Accumulating in log space and normalising
    afterwards works for any rate, whereas ``exp(-rate)`` underflows to 0 at a rate of about 750.
    """
    margin = _POISSON_TAIL_WIDTH * (F.sqrt("rate") + 1)
    min_count = F.greatest(F.floor(F.col("rate") - margin), F.lit(0))
    max_count = F.ceil(F.col("rate") + margin)
    counts = rates.withColumn(
        "count", F.explode(F.sequence(min_count.cast("int"), max_count.cast("int")))
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    unnormalised_pmf = F.exp(
        F.sum(F.log(F.col("rate") / F.greatest("count", F.lit(1)))).over(running_window)
    )
    cdf = F.sum("odds").over(running_window) / F.sum("odds").over(source_window)
    cdf_rows = counts.withColumn("odds", unnormalised_pmf).withColumn("cumulative", cdf)
    aggregations = [
        F.min("count").alias("fewest"),
        F.sort_array(F.collect_list("cumulative")).alias("cumulative"),
    ]
    return cdf_rows.groupBy("source").agg(F.first("rate").alias("rate"), *aggregations)


def _source_key(name: Column) -> Column:
    return F.xxhash64(name.cast("string"))


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *DOC_KEY, "copy")
