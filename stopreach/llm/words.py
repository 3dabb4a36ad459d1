"""Split a chunk of texts into words and hash them, using NumPy directly on the UTF-8 bytes."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tables for ``bytes.translate``: two that flag word bytes, and one that lowercases A-Z.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))
LOWER_CASE = bytes(range(256)).lower()

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(first * HASH_STEP + second)


def hash_windows(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` consecutive hashes at each start index."""
    result = hashes[starts]
    for offset in range(1, size):
        result = hash_pairs(result, hashes[offset:][starts])
    return result


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def covered(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``n`` that is true at positions inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
        )[:n]
        > 0
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``, which needs seven bytes of padding after the last slice."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    lengths = stops - starts
    hashes = mix64(blocks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    long_slices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_slices] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    remaining = np.repeat(lengths[long_slices], n_tail_blocks) - offsets
    tail_blocks = (
        blocks[np.repeat(starts[long_slices], n_tail_blocks) + offsets]
        & _PREFIX_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_slices] += np.add.reduceat(
        hash_pairs(offsets.view(np.uint64), mix64(tail_blocks)),
        lengths_to_offsets(n_tail_blocks)[:-1],
    )
    return hash_pairs(lengths.view(np.uint64), hashes)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` holds the texts, each followed by a newline. Text ``t`` starts at byte ``text_starts[t]`` and contains
    the words in the range ``firsts[t]:firsts[t + 1]``. Word ``w`` is ``data[starts[w]:stops[w]]``.
    """

    data: bytes
    text_starts: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into words, defined as maximal runs of ``word_bytes``. A null text has no words."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        data = b"\n".join([*texts.to_pylist(), b" " * 8])
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        stops = boundaries[1::2].copy()
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data, text_starts, np.searchsorted(starts, text_starts), starts, stops
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts)

    def hashes(self, translation_table: bytes | None = None) -> np.ndarray:
        """Hash each word after applying the optional ``translation_table`` to its bytes."""
        return hash_slices(
            self.data.translate(translation_table), self.starts, self.stops
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of ``size`` consecutive words within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - size + 1, 0))

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.firsts))

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each maximal run selected by ``mask`` within a text."""
        indices = np.flatnonzero(mask)
        is_run_start = change_mask(
            indices - np.arange(len(indices)), self.text_of[indices]
        )
        return indices[is_run_start], indices[np.roll(is_run_start, -1)]

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's ``stretches`` as zero-based code point offsets ``start`` and ``stop`` (exclusive)."""
        first, last = self.stretches(mask)
        continuation_bytes = np.flatnonzero(np.frombuffer(self.data, np.int8) < -64)
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_of[first]],
                self.starts[first],
                self.stops[last],
            ]
        )
        text_start, start, stop = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [start - text_start, stop - text_start], ["start", "stop"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(first, self.firsts).astype(np.int32), spans
        )


# The Spark type of ``Words.spans``.
SPANS = "array<struct<start: int, stop: int>>"
