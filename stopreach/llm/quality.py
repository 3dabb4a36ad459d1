"""Quality filtering: strip boilerplate lines repeated across a host, and reject documents with too little content.

Words are split on ASCII whitespace. Lines are compared by their words, with A-Z lower-cased and all digits normalised
to 0, so footers that differ only by date still match. Blank lines are never removed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    DOC_KEY,
    join_without_broadcast,
    join_staged,
    wrap_documents,
    unwrap_documents,
)
from stopreach.llm.tasks import map_chunks
from stopreach.llm.words import (
    LOWER_CASE,
    Words,
    change_mask,
    covered,
    hash_pairs,
    hash_slices,
    hash_windows,
    concat_ranges,
)
from stopreach.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))
_LINE_NORMALISATION_TABLE = LOWER_CASE.translate(
    bytes.maketrans(b"123456789", b"000000000")
)
_DOCUMENT_COLUMNS = [*DOC_KEY, "host"]
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_REPEAT_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering."""

    # A document fails the base checks if it has fewer words, or a higher percentage of words in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if it appears in more than this many of a host's documents, regardless of host size.
    max_line_documents: int = 10
    # If set, the line must also appear in more than this fraction of the host's documents.
    max_line_share: float | None = None
    # A document is ``depleted`` if boilerplate exceeds this percentage of its words and under ``min_words`` remain.
    max_boilerplate_percent: int = 50


def judge_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and filter flags for each row of ``docs``.

    * ``n_words``, ``word_chars``, ``n_symbols``: counts of words, code points in words and ``SYMBOLS`` characters.
    * ``n_dup_lines``: the number of non-blank lines that exactly duplicate an earlier line of the text.
    * ``n_repeat_words``: the number of words in trigrams that occur more than once in the text.
    * ``boilerplate_lines``, ``n_boilerplate_words``: the 0-based boilerplate line numbers and their word count.
    * ``base_failed``, ``depleted``: see ``QualityRules``. ``kept`` is true if neither flag is set.

    Exact duplicates count as one document, so they are not all stripped as boilerplate before deduplication keeps one.
    Nulls in the ``host`` column are treated as a separate host. See ``documents`` for other edge cases.
    """
    return _evaluate_rules(_with_host(docs, host), rules).drop(*_DOCUMENT_COLUMNS)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the documents that pass ``judge_quality``, with their input columns and boilerplate lines removed."""
    rows = _with_host(docs, host)
    flagged = _evaluate_rules(rows, rules).where("NOT kept OR n_boilerplate_words > 0")
    rows = join_without_broadcast(
        rows,
        flagged.select(*_DOCUMENT_COLUMNS, "kept", "boilerplate_lines").distinct(),
        _DOCUMENT_COLUMNS,
        "left",
    )
    rows = rows.where("kept IS NOT FALSE").withColumn(
        "lines", F.when(F.col("kept"), F.split("row.text", "\n"))
    )
    content_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "boilerplate_lines"
    )
    cleaned_text = F.array_join(
        F.transform(content_line_numbers, lambda i: F.col("lines")[i]), "\n"
    )
    return unwrap_documents(
        rows.withColumn("text", F.coalesce(cleaned_text, "row.text")),
        text=F.col("text"),
    )


def _with_host(docs: DataFrame, host: str) -> DataFrame:
    return wrap_documents(docs, host=F.xxhash64(host))


def _evaluate_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute quality metrics and filter flags. Texts are scanned once; only metrics and line hashes are shuffled."""
    texts = rows.select(
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        *_DOCUMENT_COLUMNS,
        "row.text",
    )
    schema = ", ".join(
        f"{name} bigint" for name in ["doc_id", *_DOCUMENT_COLUMNS, *_METRIC_COLUMNS]
    )
    profiles = stage(
        map_chunks(
            texts,
            _profile_chunk,
            f"{schema}, lines array<struct<line: bigint, n: int, words: int>>",
        )
    )

    lines = profiles.select(*_DOCUMENT_COLUMNS, F.inline("lines"))
    boilerplate = join_staged(
        lines, _find_boilerplate_lines(profiles, lines, rules), ["host", "line"], "semi"
    )
    removals = boilerplate.groupBy(_DOCUMENT_COLUMNS).agg(
        F.sort_array(F.collect_set(F.struct("n", "words"))).alias("gone")
    )
    metrics = join_staged(
        profiles.drop("lines"), removals, _DOCUMENT_COLUMNS, "left"
    ).selectExpr(
        *_DOCUMENT_COLUMNS,
        "doc_id",
        *_METRIC_COLUMNS,
        "coalesce(gone.n, array()) AS boilerplate_lines",
        "coalesce(aggregate(gone.words, 0L, (total, words) -> total + words), 0L) AS n_boilerplate_words",
    )
    n_words = F.col("n_words")
    n_removed = F.col("n_boilerplate_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (100 * n_removed > rules.max_boilerplate_percent * n_words) & (
        n_words - n_removed < rules.min_words
    )
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        }
    )


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return each host's boilerplate lines. Distinct counts partition by document first, avoiding host or line skew."""
    doc_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("variant").alias("n_documents")
    )
    frequent_lines = doc_counts.where(F.col("n_documents") > rules.max_line_documents)
    if rules.max_line_share:
        limits = profiles.groupBy("host").agg(
            (rules.max_line_share * F.count_distinct("variant")).alias("allowed")
        )
        frequent_lines = join_staged(frequent_lines, limits, ["host"]).where(
            "n_documents > allowed"
        )
    return frequent_lines.select("host", "line")


def _profile_chunk(chunk: pa.RecordBatch) -> dict:
    """Compute each text's quality metrics and profile its non-blank lines."""
    words = Words.of(chunk["text"])
    data = np.frombuffer(words.data, np.int8)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_starts))

    word_bytes = np.bincount(
        words.text_of, words.stops - words.starts, len(chunk)
    ).astype(np.int64)
    lines, n_dup_lines = _profile_lines(words, np.flatnonzero(data == ord("\n")))
    return {
        **{name: chunk[name] for name in ["doc_id", *_DOCUMENT_COLUMNS]},
        "n_words": words.counts,
        "word_chars": word_bytes - count_per_text(data < -64),
        "n_symbols": count_per_text(
            np.frombuffer(words.data.translate(_IS_SYMBOL), bool)
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeat_words(words),
        "lines": lines,
    }


def _profile_lines(
    words: Words, line_ends: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each text's non-blank lines as (hash, line number, word count), and its number of duplicate lines."""
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    word_offsets = np.searchsorted(words.starts, line_starts)
    n_words = np.diff(word_offsets, append=len(words))
    non_blank = np.flatnonzero(n_words)
    word_offsets = word_offsets[non_blank]
    n_words = n_words[non_blank]
    text_idx = words.text_of[word_offsets]

    positional_hashes = hash_pairs(
        concat_ranges(0, n_words).view(np.uint64),
        words.hashes(_LINE_NORMALISATION_TABLE),
    )
    line_numbers = non_blank - np.searchsorted(line_starts, words.text_starts)[text_idx]
    fields = [
        np.add.reduceat(positional_hashes, word_offsets).view(np.int64),
        line_numbers.astype("i4"),
        n_words.astype("i4"),
    ]
    offsets = np.searchsorted(word_offsets, words.firsts).astype(np.int32)
    lines = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["line", "n", "words"])
    )

    exact_hashes = hash_pairs(
        text_idx.view(np.uint64),
        hash_slices(words.data, line_starts[non_blank], line_ends[non_blank]),
    )
    order = np.argsort(exact_hashes)
    return lines, np.bincount(
        text_idx[order[~change_mask(exact_hashes[order])]], minlength=len(lines)
    )


def _count_repeat_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WORDS)
    hashes = hash_pairs(
        words.text_of[starts].view(np.uint64),
        hash_windows(words.hashes(), starts, _REPEAT_WORDS),
    )
    order = np.argsort(hashes)
    is_run_start = change_mask(hashes[order])
    repeat_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
    return words.count_marked(
        covered(len(words), repeat_starts, repeat_starts + _REPEAT_WORDS)
    )
