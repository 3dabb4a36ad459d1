"""Tests for source mixing: proportions, copy counts and shuffle order."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopreach.llm.mixing import (
    mix_sources,
    mix_sources_with_metadata,
    with_shuffle_key,
)
from tests.llm.corpora import documents


def _make_mixed_source_docs(spark, n_docs: int = 9000):
    """Build a corpus where two thirds are short web texts and the rest are long texts from books or a null source."""
    source_expr = (
        "CASE id % 6 WHEN 0 THEN 'books' WHEN 1 THEN NULL ELSE 'web' END AS source"
    )
    return spark.range(n_docs).selectExpr(
        "id AS doc_id", "repeat('x', IF(id % 6 < 2, 19, 4)) AS text", source_expr
    )


def _poisson_inverse_cdf(uniform: float, rate: float) -> int:
    count, cdf = -1, 0.0
    while cdf <= uniform:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_source_byte_shares_match_weights(spark):
    mixed = mix_sources(
        _make_mixed_source_docs(spark),
        {"web": 1, "books": 6, None: 3, "absent": 5},
        epochs=2,
    )
    sizes = dict(
        mixed.selectExpr("source", "length(text) + 1 AS size")
        .groupBy("source")
        .sum()
        .collect()
    )
    assert sizes == pytest.approx(
        {"web": 18_000, "books": 108_000, None: 54_000}, rel=0.05
    )


def test_small_sources_are_upsampled_by_default(spark):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "'' AS text", "IF(id < 100, 'small', 'large') AS source"
    )
    rates = dict(
        mix_sources_with_metadata(docs).select("source", "rate").distinct().collect()
    )
    assert rates == pytest.approx({"small": 250 / 100, "large": 750 / 900})


@pytest.mark.parametrize(("rate", "n_docs"), [(0.25, 2000), (3, 2000), (5000, 12)])
def test_copy_counts_match_poisson_inverse_cdf_of_hash(spark, rate, n_docs):
    docs = _make_mixed_source_docs(spark, n_docs)
    uniforms = docs.selectExpr(
        "doc_id",
        "shiftrightunsigned(xxhash64(9, doc_id, xxhash64(text)), 11) / pow(2, 53)",
    )
    expected = {
        doc_id: _poisson_inverse_cdf(uniform, rate)
        for doc_id, uniform in uniforms.collect()
    }
    copies = (
        mix_sources_with_metadata(docs, exponent=1, epochs=rate, seed=9)
        .select("doc_id", "copy")
        .collect()
    )
    assert sorted(copies) == [
        (doc_id, 1 + copy)
        for doc_id in range(n_docs)
        for copy in range(expected[doc_id])
    ]


def test_order_is_shuffled_deterministic_and_restorable(spark):
    docs = _make_mixed_source_docs(spark)
    order = [row.doc_id for row in mix_sources(docs, epochs=2).collect()]
    assert (
        abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.03
        and np.mean(np.diff(order) == 0) < 0.01
    )
    assert [
        row.doc_id for row in mix_sources(docs.repartition(7), epochs=2).collect()
    ] == order
    restored = with_shuffle_key(mix_sources(docs, epochs=2).repartition(5)).orderBy(
        "shuffle_key"
    )
    assert [row.doc_id for row in restored.collect()] == order


def test_sources_with_zero_or_missing_weight_are_excluded(spark):
    assert {
        row.source
        for row in mix_sources(
            _make_mixed_source_docs(spark), {"books": 1, "web": 0}
        ).collect()
    } == {"books"}
    assert mix_sources(_make_mixed_source_docs(spark), {}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(_make_mixed_source_docs(spark), {"web": -1})


def test_shuffle_keys_are_restored_without_partition_skew(spark):
    docs = documents(
        spark, [f"text {n}" for n in range(1000)], ["rare"] + ["web"] * 999
    )
    mixed = mix_sources_with_metadata(docs, {"rare": 9, "web": 1}, epochs=5)
    rekeyed_rows = (
        with_shuffle_key(mixed.select(docs.columns))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = [(row.shuffle_key, row.doc_id) for row in mixed.collect()]
    assert sorted((row.shuffle_key, row.doc_id) for row in rekeyed_rows) == expected
    copies_per_task = Counter(row.task for row in rekeyed_rows if row.doc_id == 0)
    assert max(copies_per_task.values()) < copies_per_task.total() / 2
