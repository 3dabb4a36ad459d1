"""Deduplicate substrings by removing passages that also occur in an earlier document.

1. Find candidates. Recompression assigns each word window an anchor, a high-level symbol shared by all its
   occurrences. The anchors are shuffled, and windows with a unique anchor are ruled out as duplicates.
2. Verify candidates. The remaining windows are shuffled by a 96-bit fingerprint of their words to find the
   earliest document containing each one.
3. Remove duplicates. Windows that occur in an earlier document are merged into spans and removed.

To avoid skew from common passages, each task resolves its own duplicates locally and sends only the first few
occurrences for comparison across tasks. The rest are salted per row so that they are distributed evenly.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    DOC_KEY,
    MAX_ID,
    join_without_broadcast,
    wrap_documents,
    unwrap_documents,
)
from stopreach.llm.recent_keys import RecentKeyCache
from stopreach.llm.recompression import compute_window_anchors
from stopreach.llm.tasks import iter_chunks, apply_chunked_udf
from stopreach.llm.words import (
    SPANS,
    Words,
    change_mask,
    covered,
    hash_pairs,
    hash_windows,
    lengths_to_offsets,
    mix64,
)
from stopreach.sources.scratch import drop_staged, stage

WINDOW_WORDS = 13
MAX_WINDOW_WORDS = 1000


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, and duplicates within one ``doc_id`` are kept. Whitespace around a removed span is preserved, and no
    document is dropped. Also adds ``n_words``, ``n_removed`` and ``removed_spans`` (code point offsets into the
    original text). See ``documents`` for edge-case row handling.
    """
    if not 2 <= window <= MAX_WINDOW_WORDS:
        raise ValueError(f"A window has 2 to {MAX_WINDOW_WORDS} words.")
    rows = wrap_documents(docs)
    candidates = stage(_find_candidate_windows(rows, window))
    duplicates = stage(
        _verify_duplicate_windows(
            join_without_broadcast(
                rows.select(*DOC_KEY, "row.text"), candidates, ["id"]
            ),
            window,
        )
    )
    drop_staged(candidates)

    schema = f"text: binary, n_words: bigint, n_removed: bigint, removed_spans: {SPANS}"
    dedup_result = apply_chunked_udf(
        partial(_remove_duplicate_spans, size=window), schema, "row.text", "repeats"
    )
    rows = join_without_broadcast(rows, duplicates, DOC_KEY, "left").select(
        "row", dedup_result.alias("cut")
    )
    stats_columns = {
        name: F.col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return unwrap_documents(
        rows,
        text=F.coalesce(F.col("cut.text").cast("string"), "row.text"),
        **stats_columns,
    )


def _find_candidate_windows(rows: DataFrame, size: int) -> DataFrame:
    """Return the candidate window ranges (``suspects``) per ``id``, each encoded as ``start * size + length``."""
    texts = _with_salt(rows.select(*DOC_KEY, "row.text"))
    anchors = texts.mapInArrow(
        partial(_emit_anchors, size=size),
        "name bigint, salt int, id bigint, windows bigint",
    )
    is_shared = (F.col("salt") != 0) | (
        F.count("*").over(Window.partitionBy("name", "salt")) > 1
    )
    candidates = anchors.withColumn("shared", is_shared).where("shared")
    return candidates.groupBy("id").agg(F.collect_set("windows").alias("suspects"))


def _verify_duplicate_windows(candidates: DataFrame, size: int) -> DataFrame:
    """Return ``repeats`` per ``DOC_KEY``: one start offset for each distinct window found in an earlier document."""
    schema = "high bigint, low int, salt int, id bigint, variant bigint, start int"
    windows = _with_salt(candidates).mapInArrow(
        partial(_emit_fingerprints, size=size), schema
    )
    is_duplicate = (F.col("salt") != 0) | (
        F.col("id") > F.min("id").over(Window.partitionBy("high", "low", "salt"))
    )
    return (
        windows.withColumn("later", is_duplicate)
        .where("later")
        .groupBy(DOC_KEY)
        .agg(F.collect_set("start").alias("repeats"))
    )


def _with_salt(texts: DataFrame) -> DataFrame:
    """Add a nonzero ``salt`` to each row.

    Which rows a task salts depends on their order. Sorting makes this deterministic, so a task retried after
    executor loss sends every row to the same shuffle partition.
    """
    return texts.sortWithinPartitions(DOC_KEY).withColumn(
        "salt", F.hash(F.monotonically_increasing_id()).bitwiseOR(1)
    )


def _emit_anchors(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    anchor_counts = RecentKeyCache(1, missing=0)
    return (
        pa.record_batch(_compute_chunk_anchors(chunk, size, anchor_counts))
        for chunk in iter_chunks(batches)
    )


def _emit_fingerprints(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    min_id_cache = RecentKeyCache(2, missing=MAX_ID)
    return (
        pa.record_batch(_compute_chunk_fingerprints(chunk, size, min_id_cache))
        for chunk in iter_chunks(batches)
    )


def _compute_chunk_anchors(
    chunk: pa.RecordBatch, size: int, anchor_counts: RecentKeyCache
) -> dict:
    """Return one row per anchor and range of fewer than ``size`` windows.

    A nonzero salt means the task has already seen the anchor at least twice.
    """
    words = Words.of(chunk["text"])
    starts = words.window_starts(size)
    anchors = (
        compute_window_anchors(words.hashes(), size)[starts]
        if len(starts)
        else np.zeros(0, np.uint64)
    )
    text_indices = words.text_of[starts]
    range_starts = np.flatnonzero(
        _offsets_within_runs(change_mask(anchors, text_indices)) % (size - 1) == 0
    )
    lengths = np.diff(range_starts, append=len(starts))
    anchors = anchors[range_starts].view(np.int64)
    text_indices = text_indices[range_starts]

    order = np.argsort(anchors)
    prior_counts = np.zeros(len(anchors), np.int64)
    keys = anchors[order, None]
    is_run_start = change_mask(anchors[order])
    prior_counts[order] = anchor_counts.get(keys) + _offsets_within_runs(is_run_start)
    is_run_end = np.roll(is_run_start, -1)
    anchor_counts.put(keys[is_run_end], prior_counts[order[is_run_end]] + 1)
    return {
        "name": anchors,
        "salt": chunk["salt"].to_numpy()[text_indices] * (prior_counts >= 2),
        "id": chunk["id"].take(text_indices),
        "windows": (starts[range_starts] - words.firsts[text_indices]) * size + lengths,
    }


def _compute_chunk_fingerprints(
    chunk: pa.RecordBatch, size: int, min_id_cache: RecentKeyCache
) -> dict:
    """Return one row per document and distinct candidate window.

    A nonzero salt means the task has already seen the window in an earlier document.
    """
    words = Words.of(chunk["text"])
    text_indices, packed = _flatten_lists(chunk["suspects"])
    # Documents with the same id share candidates, so a range may extend past a text's last window.
    bounds = np.minimum(
        [packed // size, packed // size + packed % size],
        np.maximum(words.counts[text_indices] - size + 1, 0),
    )
    starts = np.flatnonzero(covered(len(words), *(words.firsts[text_indices] + bounds)))
    high, low = _fingerprint_windows(words, starts, size)
    ids, variants = (chunk[name].to_numpy()[words.text_of[starts]] for name in DOC_KEY)

    order = np.argsort(high, kind="stable")
    order = order[change_mask(high[order], low[order], ids[order], variants[order])]
    is_run_start = change_mask(high[order], low[order])
    first_indices = order[is_run_start]
    keys = np.column_stack([high[first_indices].view(np.int64), low[first_indices]])
    min_ids = np.minimum(ids[first_indices], min_id_cache.get(keys))
    min_id_cache.put(keys, min_ids)
    salt = chunk["salt"].to_numpy()[words.text_of[starts]]
    salt[order] *= ids[order] > min_ids[np.cumsum(is_run_start) - 1]
    # Restore text order so that adjacent rows share a document key, which improves shuffle compression.
    output_indices = np.sort(order)
    return {
        "high": high[output_indices].view(np.int64),
        "low": low[output_indices].view(np.int32),
        "salt": salt[output_indices],
        "id": ids[output_indices],
        "variant": variants[output_indices],
        "start": (starts - words.firsts[words.text_of[starts]])[output_indices].astype(
            np.int32
        ),
    }


def _remove_duplicate_spans(chunk: pa.RecordBatch, size: int) -> dict:
    """Return each deduplicated text (null if unchanged) with its word counts and removed spans."""
    words = Words.of(chunk["text"])
    is_duplicate = _mark_duplicate_words(words, *_flatten_lists(chunk["repeats"]), size)
    first_words, last_words = words.stretches(is_duplicate)
    span_offsets = np.searchsorted(first_words, words.firsts)
    deduped_texts = [None] * len(chunk)
    for text_index in np.flatnonzero(np.diff(span_offsets)):
        span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
        starts = [words.text_starts[text_index], *words.stops[last_words[span_slice]]]
        stops = [
            *words.starts[first_words[span_slice]],
            words.text_starts[text_index + 1] - 1,
        ]
        deduped_texts[text_index] = b"".join(
            words.data[start:stop] for start, stop in zip(starts, stops)
        )
    return {
        "text": pa.array(deduped_texts, pa.binary()),
        "n_words": words.counts,
        "n_removed": words.count_marked(is_duplicate),
        "removed_spans": words.spans(is_duplicate),
    }


def _mark_duplicate_words(
    words: Words, text_indices: np.ndarray, word_offsets: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of the words in the given windows and in any identical windows of the same text."""
    starts = words.window_starts(size)
    starts = starts[np.isin(words.text_of[starts], text_indices)]
    high, low = _fingerprint_windows(words, starts, size)
    order = np.argsort(hash_pairs(words.text_of[starts].view(np.uint64), high))
    starts = starts[order]
    group_ids = np.cumsum(change_mask(words.text_of[starts], high[order], low[order]))
    starts = starts[
        np.isin(
            group_ids,
            group_ids[np.isin(starts, words.firsts[text_indices] + word_offsets)],
        )
    ]
    return covered(len(words), starts, starts + size)


def _fingerprint_windows(
    words: Words, starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an order-sensitive 64-bit hash and an independent 32-bit checksum of each window's words."""
    hashes = words.hashes()
    prefix_sums = lengths_to_offsets(mix64(hashes).view(np.int64))
    return hash_windows(hashes, starts, size), (
        prefix_sums[starts + size] - prefix_sums[starts]
    ).astype(np.uint32)


def _offsets_within_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's offset from the start of its run."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(index * is_run_start)


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each list element."""
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices, lists.flatten().to_numpy()
