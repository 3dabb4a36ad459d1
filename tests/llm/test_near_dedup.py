"""Check similarities, signatures and clusters against the reference formula and brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopreach.llm import near_dedup
from stopreach.llm.near_dedup import drop_near_duplicates, find_near_copies
from stopreach.llm.probminhash import Shingles, compute_signatures, similarity_bounds
from stopreach.llm.queries import near_copy_report
from stopreach.llm.words import HASH_STEP, mix64
from tests.llm.corpora import (
    collect_sorted_by_id,
    documents,
    make_unique_text,
    read_texts,
)

_TEXTS = st.lists(st.sampled_from("abcA"), max_size=25).map(" ".join)


def _shingle_counts(text: str, size: int = 5) -> Counter:
    words = text.encode().lower().split()
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def _similarity(x: Counter, y: Counter) -> float:
    weight_pairs = (
        Counter((x[shingle], y[shingle]) for shingle in x | y)
        if x.keys() & y.keys()
        else {}
    )
    denominators = {
        (a, b): sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for a, b in weight_pairs
        if a and b
    }
    return sum(
        weight_pairs[pair] / denominator for pair, denominator in denominators.items()
    )


def _cluster_labels(texts: dict[int, str]) -> dict[int, int]:
    weights, labels = {
        doc_id: _shingle_counts(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if labels[a] != labels[b] and _similarity(weights[a], weights[b]) >= 0.8 - 1e-9:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels


def _apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = make_unique_text(rng.random(), 1)
    return " ".join(words)


@settings(deadline=None)
@given(_TEXTS, _TEXTS)
def test_similarity_matches_reference_and_respects_upper_bound(text_a, text_b):
    shingles = Shingles.of(pa.array([text_a, text_b]), 2)
    similarity = shingles.similarity(0, 1)
    assert similarity == pytest.approx(
        _similarity(_shingle_counts(text_a, 2), _shingle_counts(text_b, 2))
    )
    assert similarity <= similarity_bounds(shingles[0:1], shingles[1:2]).item() + 1e-6


def test_signature_match_rate_approximates_weighted_similarity():
    shingles = Shingles.of(pa.array(["a a a a a a a a b c", "a b b b c c c c d"]), 1)
    signature_a, signature_b = compute_signatures(shingles, 20_000)
    assert (signature_a == signature_b).mean() == pytest.approx(
        shingles.similarity(0, 1), abs=0.015
    )


def test_early_stopping_matches_exhaustive_signature():
    shingles = Shingles.of(pa.array([make_unique_text(1, 60) + " a b" * 9]), 2)
    n_registers = 16
    random_bits = mix64(
        shingles.hashes + HASH_STEP * np.arange(400, dtype=np.uint64)[:, None]
    )
    arrival_times = (
        np.cumsum(-np.log(((random_bits >> 24) + 0.5) / 2**40), axis=0)
        / shingles.weights
    )
    registers = (random_bits & 0xFFFFFF) * n_registers >> 24
    earliest_indices = [
        np.where(registers == register, arrival_times, np.inf).min(axis=0).argmin()
        for register in range(n_registers)
    ]
    assert (
        compute_signatures(shingles, n_registers)[0].tolist()
        == shingles.hashes[earliest_indices].tolist()
    )


def test_sample_clusters_match_brute_force(spark, corpus_dir):
    expected = _cluster_labels(read_texts(corpus_dir))
    sizes = Counter(expected.values())
    report = near_copy_report(spark, corpus_dir).collect()
    assert {row.doc_id: row.class_id for row in report} == expected and len(
        sizes
    ) < len(expected) - 20
    assert all(
        (row.class_size, row.kept) == (sizes[row.class_id], row.doc_id == row.class_id)
        for row in report
    )


def test_oversized_buckets_miss_no_near_duplicates(spark, monkeypatch, at_any_size):
    """Cover many variants near the threshold, a long chain of small edits, and many texts that share a passage."""
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 20_000)
    rng = random.Random(2)
    original = make_unique_text("original", 100)
    passage = make_unique_text("passage", 60)
    texts = [
        _apply_random_edits(original, rng, rng.randint(1, 3)) for _ in range(150)
    ] + [make_unique_text("chain", 100)]
    for _ in range(40):
        texts.append(_apply_random_edits(texts[-1], rng, 2))
    texts += [
        f"{passage} {make_unique_text(n, rng.randint(5, 30))}" for n in range(100)
    ]
    rng.shuffle(texts)
    expected = _cluster_labels(dict(enumerate(texts)))
    assert [
        row.class_id
        for row in collect_sorted_by_id(find_near_copies(documents(spark, texts)))
    ] == list(expected.values())
    assert 50 < len(set(expected.values())) < 200


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    """The pages have a similarity of 0.77. The last text has fewer unique words and matches only the shorter pages."""
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 10_000)
    template = make_unique_text("template", 104)
    texts = [
        f"{template} {make_unique_text(n, 14 if n % 50 == 7 else 15)}"
        for n in range(300)
    ] + [f"{template} {make_unique_text('', 11)}"]
    n_page_only_tiles = spark.sparkContext.accumulator(0)
    link_blocks = near_dedup._link_blocks

    def link_blocks_spy(tile, similarity_config):
        n_page_only_tiles.add(texts[-1] not in tile["text"].to_pylist())
        return link_blocks(tile, similarity_config)

    monkeypatch.setattr(near_dedup, "_link_blocks", link_blocks_spy)
    expected = _cluster_labels(dict(enumerate(texts)))
    assert [
        row.class_id
        for row in collect_sorted_by_id(find_near_copies(documents(spark, texts)))
    ] == list(expected.values())
    assert (len(set(expected.values())), n_page_only_tiles.value) == (295, 0)


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    words = make_unique_text("edge", 104).split()
    repetitive_text = make_unique_text("verse", 80) + " la la la la la"
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        repetitive_text,
        repetitive_text + " la" * 99,
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(drop_near_duplicates(documents(spark, texts)))
    ] == [0, 2, 3, 4]
