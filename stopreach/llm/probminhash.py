"""Weighted shingles, probability Jaccard similarity and ProbMinHash signatures (Ertl, 2020).

For weight vectors ``x`` and ``y``, the similarity is the sum over all common shingles ``i`` of
``1 / sum_j max(x_j / x_i, y_j / y_i)`` (Moulton and Jiang, 2018). If no shingle repeats, it equals the Jaccard index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stopreach.llm.words import (
    LOWER_CASE,
    HASH_STEP,
    Words,
    change_mask,
    hash_pairs,
    hash_windows,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Approximate limit on the number of Poisson arrivals, registers or matrix cells held in memory at once.
_MAX_BUFFERED_VALUES = 1 << 21


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles for a batch of texts. Those of text ``t`` start at offset ``firsts[t]``, sorted by hash."""

    hashes: np.ndarray
    weights: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build shingles of ``size`` consecutive words, with A-Z lower-cased, weighted by occurrence count.

        A shorter text, including an empty one, is padded to produce a single shingle.
        """
        words = Words.of(texts)
        lengths = np.maximum(words.counts, size)
        word_offsets = lengths_to_offsets(lengths)
        padded = np.zeros(word_offsets[-1], np.uint64)
        padded[concat_ranges(word_offsets[:-1], words.counts)] = words.hashes(
            LOWER_CASE
        )
        hashes = hash_windows(
            padded, concat_ranges(word_offsets[:-1], lengths - size + 1), size
        )
        offsets = lengths_to_offsets(lengths - size + 1)
        for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:stop].sort()
        is_run_start = change_mask(hashes)
        is_run_start[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return cls(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)).astype(np.float64),
            np.searchsorted(run_starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.firsts) - 1

    def __getitem__(self, text_slice: slice) -> "Shingles":
        offsets = self.firsts[text_slice.start : text_slice.stop + 1]
        return Shingles(
            self.hashes[offsets[0] : offsets[-1]],
            self.weights[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.firsts))

    @property
    def shares(self) -> np.ndarray:
        """Shingle weights, normalised to sum to 1 within each text."""
        return (
            self.weights / np.add.reduceat(self.weights, self.firsts[:-1])[self.text_of]
        )

    def similarity(self, a: int, b: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at indices ``a`` and ``b``.

        With the common shingles sorted by ``x / y``, the maximum is the ``y`` term before ``i`` and the ``x`` term
        from ``i`` onwards, so cumulative sums give all the denominators.
        """
        slice_a, slice_b = (
            slice(self.firsts[text_idx], self.firsts[text_idx + 1])
            for text_idx in (a, b)
        )
        positions = np.searchsorted(self.hashes[slice_b][:-1], self.hashes[slice_a])
        is_common = self.hashes[slice_b][positions] == self.hashes[slice_a]
        x = self.weights[slice_a][is_common]
        y = self.weights[slice_b][positions[is_common]]
        order = np.argsort(x / y, kind="stable")
        x, y = x[order], y[order]
        x_suffix_sums = self.weights[slice_a].sum() - np.cumsum(x) + x
        y_prefix_sums = self.weights[slice_b].sum() - y.sum() + np.cumsum(y) - y
        return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())


def similarity_bounds(left: Shingles, right: Shingles) -> np.ndarray:
    """Return an upper bound on the similarity of each left/right text pair. It is exact if no shingle repeats.

    If the common shingles make up fractions ``a`` and ``b`` of the two texts' weights, the bound is
    ``1 / (1 / a + 1 / b - 1)``. The fractions are computed with two matrix products.
    """
    common_hashes = np.intersect1d(left.hashes, right.hashes)
    a, b = np.zeros((2, len(left), len(right)), np.float32)
    width = max(1, _MAX_BUFFERED_VALUES // max(len(left), len(right)))
    for x, y in zip(
        _iter_dense_blocks(left, common_hashes, width),
        _iter_dense_blocks(right, common_hashes, width),
    ):
        a += x @ np.sign(y).T
        b += np.sign(x) @ y.T
    return a * b / np.maximum(a + b - a * b, np.finfo(np.float32).tiny)


def _iter_dense_blocks(
    shingles: Shingles, vocabulary: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield each text's normalised weights over the sorted ``vocabulary``, in blocks of up to ``width`` columns."""
    order = np.flatnonzero(np.isin(shingles.hashes, vocabulary))
    order = order[np.argsort(shingles.hashes[order])]
    row_idx = shingles.text_of[order]
    weights = shingles.shares[order]
    col_idx = np.searchsorted(vocabulary, shingles.hashes[order])
    for start in range(0, len(vocabulary), width):
        block_slice = slice(*np.searchsorted(col_idx, [start, start + width]))
        block = np.zeros(
            (len(shingles), min(width, len(vocabulary) - start)), np.float32
        )
        block[row_idx[block_slice], col_idx[block_slice] - start] = weights[block_slice]
        yield block


def compute_band_keys(shingles: Shingles, n_bands: int, band_size: int) -> np.ndarray:
    """Return each text's LSH keys: one hash per band of ``band_size`` signature registers."""
    n_registers = n_bands * band_size
    batch_size = max(1, _MAX_BUFFERED_VALUES // (8 * n_registers))
    keys = []
    for start in range(0, len(shingles), batch_size):
        registers = compute_signatures(
            shingles[start : start + batch_size], n_registers
        ).ravel()
        keys.append(
            hash_windows(registers, np.arange(0, len(registers), band_size), band_size)
        )
    return hash_pairs(
        np.arange(n_bands, dtype=np.uint64), np.concatenate(keys).reshape(-1, n_bands)
    )


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return each text's ProbMinHash signature: the hash of the earliest-arriving shingle in each register.

    Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate. Each arrival is assigned
    to a random register, so the probability that two texts match in a register equals their similarity. A shingle
    stops early once its arrival time exceeds the maximum over its text's registers, so a text needs about
    ``n + m log m`` arrivals instead of ``n * m``. The remaining shingles draw arrivals in increasingly large batches.
    """
    min_times = np.full(len(shingles) * n_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes = shingles.hashes
    weights = shingles.weights
    text_idx = shingles.text_of
    elapsed, n_drawn = np.zeros(len(hashes)), 0
    while len(hashes):
        n_draws = 1 + n_drawn // 2
        random_bits = mix64(
            hashes
            + HASH_STEP
            * np.arange(n_drawn, n_drawn + n_draws, dtype=np.uint64)[:, None]
        )
        wait_times = -np.log(((random_bits >> 24) + 0.5) * 2.0**-40)
        wait_times[0] += elapsed
        arrivals = np.cumsum(wait_times, axis=0) if n_draws > 1 else wait_times
        times = (arrivals / weights).ravel()
        slots = (
            text_idx * n_registers
            + ((random_bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        ).ravel()
        np.minimum.at(min_times, slots, times)
        min_idx = np.flatnonzero(min_times[slots] == times)
        signatures[slots[min_idx]] = hashes[min_idx % len(hashes)]

        active = np.flatnonzero(
            times[-len(hashes) :]
            < min_times.reshape(-1, n_registers).max(axis=1)[text_idx]
        )
        hashes = hashes[active]
        weights = weights[active]
        text_idx = text_idx[active]
        elapsed = arrivals[-1, active]
        n_drawn += n_draws
    return signatures.reshape(-1, n_registers)
