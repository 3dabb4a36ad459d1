"""Tests for recompression anchors and substring deduplication, including a brute-force comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stopreach.llm import recent_keys, substring_dedup
from stopreach.llm.recompression import (
    Symbols,
    compress_pairs,
    compress_runs,
    compute_window_anchors,
)
from stopreach.llm.substring_dedup import remove_repeated_passages
from stopreach.llm.words import Words, change_mask, mix64
from tests.llm.corpora import collect_sorted_by_id, documents, make_unique_text

_SMALL_VOCAB_SEQUENCES = st.lists(st.integers(1, 3), max_size=30)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=2, max_size=60),
    _SMALL_VOCAB_SEQUENCES,
    _SMALL_VOCAB_SEQUENCES,
    st.integers(0, 1000),
)
def test_window_anchor_is_independent_of_context(window, prefix, suffix, vocab_seed):
    def compute_anchors(words):
        return compute_window_anchors(
            mix64(np.array(words, np.uint64) + 4 * vocab_seed), len(window)
        )

    assert (
        compute_anchors(prefix + window + suffix)[len(prefix)]
        == compute_anchors(window).item()
        < 2**64 - 1
    )


def test_run_and_pair_compression_converges_to_one_symbol():
    words = Words.of(pa.array(["a a a b a a a c " + "d e " * 50])).hashes()
    positions = np.arange(len(words))
    symbols = compress_runs(Symbols(words, positions, positions, positions), words)
    assert (
        symbols.start[:4].tolist() == [0, 3, 4, 7]
        and symbols.name[0] == symbols.name[2] != words[0]
    )
    for round_number in range(60):
        symbols = compress_runs(
            compress_pairs(symbols, round_number, len(words)), words
        )
    assert len(symbols.name) == 1


def test_most_adjacent_windows_share_an_anchor():
    assert (
        change_mask(
            compute_window_anchors(
                Words.of(pa.array([make_unique_text(1, 5000)])).hashes(), 13
            )
        ).mean()
        < 1 / 3
    )


@pytest.mark.parametrize("n_slots", [61, recent_keys.N_SLOTS])
@pytest.mark.parametrize(
    ("window", "letters"),
    [(2, "abcdefghijklmnopqrstuvwxyzäö"), (13, "ab"), (50, "a" * 30 + "b")],
)
def test_dedup_matches_brute_force_on_runs_and_random_repeats(
    spark, small_chunks, monkeypatch, window, letters, n_slots
):
    monkeypatch.setattr(recent_keys, "N_SLOTS", n_slots)
    rng = random.Random(window)
    texts = [rng.choices(letters, k=rng.randrange(150)) for _ in range(120)]
    result = collect_sorted_by_id(
        remove_repeated_passages(
            documents(spark, [" ".join(words) for words in texts]), window
        )
    )
    seen = set()
    for words, row in zip(texts, result, strict=True):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        assert row.text.split() == [
            word for index, word in enumerate(words) if index not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
    assert sum(0 < row.n_removed < row.n_words for row in result) > 10


def test_common_passage_is_salted_after_first_occurrences_in_a_task(small_chunks):
    ids = np.arange(500)
    columns = {
        "id": ids,
        "variant": ids,
        "salt": ids + 1,
        "text": [make_unique_text("common", 13)] * 500,
        "suspects": [[1]] * 500,
    }
    for emit, n_unsalted in (
        (substring_dedup._emit_anchors, 2),
        (substring_dedup._emit_fingerprints, 1),
    ):
        batches = list(emit([pa.record_batch(columns)], 13))
        rows_per_salt = np.bincount(pa.Table.from_batches(batches)["salt"])
        assert len(batches) > 50 and rows_per_salt.sum() == 500
        assert (rows_per_salt[0], rows_per_salt[1:].max()) == (n_unsalted, 1)


def test_salts_are_independent_of_row_order_within_a_partition(spark):
    ascending, descending = (
        spark.range(*range_args, 1).selectExpr("id", "0 AS variant")
        for range_args in ((0, 9, 1), (8, -1, -1))
    )
    assert (
        substring_dedup._with_salt(ascending).collect()
        == substring_dedup._with_salt(descending).collect()
    )


def test_removes_only_duplicate_passage_and_reports_original_offsets(spark):
    passage = make_unique_text("shared", 60)
    multiline_passage = passage.replace(" ", "\n", 5)
    texts = [
        f"{passage} and once more {passage}",
        f"Año 😀\t{multiline_passage}\r\nthe end",
    ]
    first, second = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts))
    )
    assert (first.text, first.removed_spans) == (texts[0], [])
    assert (second.text, second.n_chars) == ("Año 😀\t\r\nthe end", 15)
    assert [texts[1][start:stop] for start, stop in second.removed_spans] == [
        multiline_passage
    ]
