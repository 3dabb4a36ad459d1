"""Check sharding against a reference implementation of extendible hashing that splits one bucket at a time."""

import random
from collections import Counter

import pytest

from stopreach.llm.queries import shard_report
from stopreach.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, read_texts
from tests.support.compare import assert_rows_equal


def _assign_shards(
    bucket: list[tuple[int, str, int]], limit: int, prefix: str = ""
) -> list[tuple[int, str]]:
    """Return ``(doc_id, shard)`` for each ``(doc_id, hash_bits, size)`` entry in the bucket."""
    if sum(size for *_, size in bucket) <= limit:
        return [(doc_id, f"h{prefix}") for doc_id, *_ in bucket]
    if len(bucket) == 1:
        return [(bucket[0][0], f"h{prefix}-0")]
    children = {
        bit: [doc for doc in bucket if doc[1][len(prefix)] == bit] for bit in "01"
    }
    return [
        assignment
        for bit, child in children.items()
        for assignment in _assign_shards(child, limit, prefix + bit)
    ]


@pytest.mark.parametrize("limit", [900, 20_000, 10**9])
def test_only_oversized_buckets_are_split(spark, limit):
    rng = random.Random(1)
    docs = documents(
        spark, ["é" * rng.choice([0, 5, 20, 300, 500]) for _ in range(400)]
    )
    hash_bits_expr = "lpad(bin(xxhash64(0, doc_id, xxhash64(text))), 64, '0')"
    expected = _assign_shards(
        docs.selectExpr("doc_id", hash_bits_expr, "octet_length(text)").collect(), limit
    )
    assert_rows_equal(assign_shards(docs, limit).select("doc_id", "shard"), expected)


def test_duplicate_rows_fill_overflow_shards(spark, at_any_size):
    docs = spark.range(300).selectExpr(
        "IF(id < 100, 0, id) AS doc_id", "repeat('x', 30) AS text"
    )
    sizes = Counter(row.shard for row in assign_shards(docs, 200).collect())
    assert sizes.total() == 300 and max(sizes.values()) == 6
    assert sum("-" in shard for shard in sizes) == 17


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, [f"text number {n}" for n in range(200)])
    result = write_shards(docs, str(tmp_path / "shards"), 500)
    assert_rows_equal(result.drop("shard"), docs.collect())
    files_per_shard = Counter(
        file.parent.name for file in tmp_path.glob("shards/shard=h*/*.parquet")
    )
    assert len(files_per_shard) >= 6 and set(files_per_shard.values()) == {1}


def test_report_lists_every_document_with_its_size(spark, corpus_dir):
    expected = [
        (doc_id, "h", len(text.encode()))
        for doc_id, text in read_texts(corpus_dir).items()
    ]
    assert_rows_equal(shard_report(spark, corpus_dir), expected)
