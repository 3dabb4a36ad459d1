"""Detect benchmark contamination in documents by matching word n-grams with an Aho-Corasick automaton.

Benchmark items and documents use the same normalisation: A-Z is lower-cased, and a word is a run of ASCII letters,
digits and non-ASCII characters. The automaton consumes one symbol per word (a few bits of its hash), which makes it
several times smaller than a character-level automaton. Each match is then verified against the actual words.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property, reduce
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    DOC_KEY,
    join_staged,
    wrap_documents,
    unwrap_documents,
)
from stopreach.llm.tasks import WorkerBroadcast, map_chunks, apply_chunked_udf
from stopreach.llm.words import ALPHANUMERIC, LOWER_CASE, SPANS, Words
from stopreach.sources.scratch import stage

WINDOW_WORDS = 10
# Maximum bytes of n-grams per automaton. A Python worker needs about twelve times this much memory.
AUTOMATON_BYTES = 32 << 20

_SYMBOL_BITS = 6
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "hit_spans")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its matches of ``window`` consecutive words from a benchmark item.

    ``benchmark`` must have an ``item_id`` and the text columns in ``fields``, such as a question and an answer. A text
    shorter than the window must match in full, and one with no words never matches. Adds ``n_words``, ``n_hit``
    (the number of words covered by any match), ``item_ids`` (sorted, distinct, non-null strings) and ``hit_spans``
    (runs of matched words, as code point offsets into the original text).

    Documents are scanned once, without a shuffle. A benchmark larger than ``automaton_bytes`` is split into shards of
    that size, each requiring its own scan. See ``documents`` for how edge cases are handled.
    """
    rows = _scan_documents(
        docs, benchmark_windows(benchmark, fields, window), automaton_bytes
    )
    return unwrap_documents(
        rows, **{name: F.col("found")[name] for name in _RESULT_COLUMNS}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match and return the rest unchanged."""
    rows = _scan_documents(
        docs, benchmark_windows(benchmark, fields, window), automaton_bytes
    )
    return unwrap_documents(rows.where("found.n_hit = 0"))


def benchmark_windows(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Return one row per ``item_id`` and distinct n-gram, as a ``phrase`` of space-separated normalised words."""
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    lower_case = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(
        lower_case, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window), " ")
    )
    items = texts.select("item_id", words.alias("words")).where(F.size("words") > 0)
    return items.select("item_id", F.explode(phrases).alias("phrase")).distinct()


def _scan_documents(
    docs: DataFrame, windows: DataFrame, automaton_bytes: int
) -> DataFrame:
    """Return the wrapped documents with their match results in a ``found`` struct column."""
    windows = stage(windows)
    n_bytes = (
        windows.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "phrase", "item_id")))
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / automaton_bytes)

    def broadcast_matcher(shard_id: int) -> WorkerBroadcast:
        shard = windows.where(
            F.pmod(F.xxhash64("phrase", "item_id"), F.lit(n_shards)) == shard_id
        )
        return WorkerBroadcast(docs.sparkSession, _Matcher(shard.toArrow()))

    rows = wrap_documents(docs)
    if n_shards > 1:
        hits = reduce(
            DataFrame.union,
            [_materialise_hits(rows, broadcast_matcher(i)) for i in range(1, n_shards)],
        )
        prior_hits = F.struct(
            F.collect_set("word").alias("words"),
            F.collect_set("item_id").alias("item_ids"),
        )
        rows = join_staged(
            rows,
            hits.groupBy(DOC_KEY).agg(prior_hits.alias("earlier")),
            DOC_KEY,
            "left",
        )
    matcher = broadcast_matcher(0)
    schema = (
        f"n_words: bigint, n_hit: bigint, item_ids: array<string>, hit_spans: {SPANS}"
    )
    columns = ["row.text", "earlier"] if n_shards > 1 else ["row.text"]
    return rows.withColumn(
        "found",
        apply_chunked_udf(
            lambda chunk: _match_chunk(chunk, matcher.value), schema, *columns
        ),
    )


def _materialise_hits(rows: DataFrame, matcher: WorkerBroadcast) -> DataFrame:
    """Stage each document's matched word indices and item IDs, zipped into rows, then destroy the matcher broadcast."""

    def find_hits(chunk: pa.RecordBatch) -> dict:
        words = Words.of(chunk["text"], ALPHANUMERIC)
        hit_mask, item_ids = matcher.value.scan(words)
        hit_indices = [
            np.flatnonzero(doc_mask)
            for doc_mask in np.split(hit_mask, words.firsts[1:-1])
        ]
        return {
            **{name: chunk[name] for name in DOC_KEY},
            "word": pa.array(hit_indices, pa.list_(pa.int64())),
            "item_id": pa.array(item_ids, pa.list_(pa.string())),
        }

    schema = "id bigint, variant bigint, word array<bigint>, item_id array<string>"
    hits = map_chunks(rows.select(*DOC_KEY, "row.text"), find_hits, schema)
    hits = stage(hits.select(*DOC_KEY, F.inline(F.arrays_zip("word", "item_id"))))
    matcher.destroy()
    return hits


def _match_chunk(chunk: pa.RecordBatch, matcher: "_Matcher") -> dict:
    words = Words.of(chunk["text"], ALPHANUMERIC)
    hit_mask, item_ids = matcher.scan(words)
    for doc_idx, prior_hits in enumerate(
        chunk["earlier"].to_pylist() if "earlier" in chunk.column_names else []
    ):
        if prior_hits:
            hit_mask[words.firsts[doc_idx] + np.array(prior_hits["words"])] = True
            item_ids[doc_idx].update(prior_hits["item_ids"])
    return {
        "n_words": words.counts,
        "n_hit": words.count_marked(hit_mask),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        "hit_spans": words.spans(hit_mask),
    }


def _encode_words(words: Words) -> str:
    """Encode each word as a single character derived from its hash."""
    return (
        ((words.hashes(LOWER_CASE) >> (64 - _SYMBOL_BITS)) + ord("0"))
        .astype(np.uint8)
        .tobytes()
        .decode()
    )


class _Matcher:
    """Aho-Corasick matcher for benchmark n-grams. The automaton is built lazily, once per Python worker."""

    def __init__(self, windows: pa.Table):
        self.windows = windows

    @cached_property
    def items_of(self) -> dict[bytes, list[str | None]]:
        ids_by_phrase = defaultdict(list)
        for phrase, item_id in zip(
            self.windows["phrase"].to_pylist(), self.windows["item_id"].to_pylist()
        ):
            ids_by_phrase[phrase.encode()].append(item_id)
        return ids_by_phrase

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        words = Words.of(self.windows["phrase"].combine_chunks(), ALPHANUMERIC)
        symbols = _encode_words(words)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, stop in zip(words.firsts, words.firsts[1:]):
            automaton.add_word(symbols[start:stop])
        automaton.make_automaton()
        return automaton

    def scan(self, words: Words) -> tuple[np.ndarray, list[set]]:
        """Return a mask of the words covered by an n-gram match, and the matched item IDs for each document."""
        hit_mask = np.zeros(len(words), bool)
        item_ids = [set() for _ in words.counts]
        for last, length in (
            self.automaton.iter(_encode_words(words)) if len(self.windows) else []
        ):
            match, doc_idx = slice(last + 1 - length, last + 1), words.text_of[last]
            phrase = b" ".join(
                words.data[start:stop]
                for start, stop in zip(words.starts[match], words.stops[match])
            )
            if match.start >= words.firsts[doc_idx] and (
                matched_ids := self.items_of.get(phrase.lower())
            ):
                hit_mask[match] = True
                item_ids[doc_idx].update(matched_ids)
        return hit_mask, item_ids
