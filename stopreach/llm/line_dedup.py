"""Deduplicate windows of three consecutive lines, keeping the first occurrence. Uses only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopreach.llm.documents import (
    DOC_KEY,
    join_without_broadcast,
    join_staged,
    wrap_documents,
    unwrap_documents,
)
from stopreach.sources.scratch import drop_staged, stage

WINDOW_LINES = 3

# Key each window by two hashes, since a single hash would have collisions across a trillion windows.
_HASH_COLUMNS = ["hash_a", "hash_b"]
_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Remove from each ``text`` the lines in any sliding window that duplicates an earlier window.

    Lines are compared with surrounding whitespace trimmed. Blank lines are excluded from windows and are always
    kept. Occurrences are ordered by ``doc_id``, text hash and line number, so duplicates within a document are
    also removed. A text with fewer than ``window`` lines is unchanged, and no document is dropped.
    Adds ``n_lines`` (the original line count) and ``removed_lines`` (zero-based indices of the removed lines).
    See ``documents`` for how edge cases are handled.
    """
    rows = wrap_documents(docs)
    windows = stage(_hash_line_windows(rows, window))
    position = F.struct(*DOC_KEY, F.col("numbers")[0].alias("line"))
    duplicate_hashes = (
        windows.groupBy(_HASH_COLUMNS).count().where("count > 1").drop("count")
    )
    duplicates = stage(join_staged(windows, duplicate_hashes, _HASH_COLUMNS, "semi"))
    first_occurrences = duplicates.groupBy(_HASH_COLUMNS).agg(
        F.min(position).alias("first")
    )
    later_occurrences = join_staged(duplicates, first_occurrences, _HASH_COLUMNS).where(
        position != F.col("first")
    )
    lines_to_remove = later_occurrences.select(
        *DOC_KEY, F.explode("numbers").alias("line")
    )
    removals = stage(
        lines_to_remove.groupBy(DOC_KEY).agg(
            F.sort_array(F.collect_set("line")).alias("removed")
        )
    )
    drop_staged(windows, duplicates)

    rows = join_without_broadcast(rows, removals, DOC_KEY, "left").select(
        "row", "removed", _split_lines().alias("lines")
    )
    retained_lines = F.transform(
        F.array_except(_array_indices("lines"), "removed"), lambda i: F.col("lines")[i]
    )
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    rows = rows.select(
        "row", "removed", text.alias("text"), F.array_size("lines").alias("n_lines")
    )
    return unwrap_documents(
        rows,
        text=F.col("text"),
        n_lines=F.coalesce("n_lines", F.lit(0)),
        removed_lines=F.coalesce("removed", F.array().cast("array<int>")),
    )


def _hash_line_windows(rows: DataFrame, size: int) -> DataFrame:
    """Return one row per sliding window, with its hashes and its line indices in ``numbers``."""
    numbered = F.transform(
        _split_lines(),
        lambda line, n: F.struct(
            n.alias("n"), F.btrim(line, F.lit(_WHITESPACE)).alias("text")
        ),
    )
    non_blank = rows.select(
        *DOC_KEY, F.filter(numbered, lambda line: line["text"] != "").alias("lines")
    )
    slices = F.transform("lines", lambda _, start: F.slice("lines", start + 1, size))
    windows = non_blank.select(*DOC_KEY, F.explode(slices).alias("lines")).where(
        F.size("lines") == size
    )
    hashes = [
        F.xxhash64(F.lit(name), "lines.text").alias(name) for name in _HASH_COLUMNS
    ]
    return windows.select(*hashes, *DOC_KEY, F.col("lines.n").alias("numbers"))


def _split_lines() -> Column:
    return F.split("row.text", "\n")


def _array_indices(column_name: str) -> Column:
    return F.sequence(F.lit(0), F.size(column_name) - 1)
