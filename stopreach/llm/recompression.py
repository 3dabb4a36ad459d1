"""Recompression (Jeż, 2015): iteratively compress runs and pairs of symbols in a word sequence.

Each round first replaces every maximal run of a symbol with one new symbol. It then partitions the alphabet into left
and right sets and merges each left symbol with the right symbol that follows it, if any. Symbol IDs and set membership
are derived from content hashes, so they are consistent across the corpus without shuffling a dictionary.

Identical passages are therefore parsed identically, except near their boundaries. To bound that effect, each symbol
tracks its context: the range of words that determined it. A symbol is interior to a window if its context lies within
the window, and is then produced in every occurrence of that window. Each window selects one pair of adjacent interior
symbols as its anchor, based on those symbols alone. Identical windows thus always have the same anchor, and
neighbouring windows usually share one.
"""

import math
from typing import NamedTuple

import numpy as np

from stopreach.llm.words import change_mask, hash_pairs, mix64

# Target anchor length as a fraction of the window. Longer anchors would be more numerous but barely more selective.
_ANCHOR_SHARE = 1 / 3
# Approximate fraction of symbols remaining after pair compression.
_SHRINKAGE = 3 / 4
_NO_ANCHOR = np.iinfo(np.uint64).max


class Symbols(NamedTuple):
    """One parse level: each symbol's ID (``name``), start word index and inclusive context bounds."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def compute_window_anchors(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the anchor ID of each sliding window of ``size`` words.

    Candidates are ranked by shortfall from the target length, then context width (narrow contexts fit the most
    windows), then hash. All three are packed into the returned ID. Texts can be concatenated safely, since an anchor
    depends only on the words inside its window.
    """
    target_length = math.ceil(size * _ANCHOR_SHARE)
    field_bits = size.bit_length()
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions, positions)
    candidates = [
        _anchor_candidates(symbols, len(word_hashes), size, target_length, field_bits)
    ]
    for round_number in range(
        math.ceil(math.log(max(target_length / 2, 2), 1 / _SHRINKAGE))
    ):
        symbols = compress_pairs(
            compress_runs(symbols, word_hashes), round_number, len(word_hashes)
        )
        candidates.append(
            _anchor_candidates(
                symbols, len(word_hashes), size, target_length, field_bits
            )
        )
    return _min_rank_per_window(
        *map(np.concatenate, zip(*candidates)), len(word_hashes), size
    )


def compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Replace each run of two or more equal symbols with a hash of the symbol ID and run length."""
    ids, start, low, high = symbols
    first_word = word_hashes[start]
    last_word = word_hashes[np.append(start[1:], len(word_hashes)) - 1]
    # One word usually distinguishes a neighbouring symbol. Its full context is needed only when that word matches.
    low_after = np.where(
        last_word[1:] == last_word[:-1], low[:-1], np.minimum(low[1:], start[1:] - 1)
    )
    high_before = np.where(
        first_word[1:] == first_word[:-1], high[1:], np.maximum(high[:-1], start[1:])
    )
    low = np.append(np.int32(-1), low_after)
    high = np.append(high_before, np.int32(len(word_hashes)))

    run_starts = np.flatnonzero(change_mask(ids))
    run_lengths = np.diff(run_starts, append=len(ids))
    ids = ids[run_starts]
    runs = np.flatnonzero(run_lengths > 1)
    ids[runs] = hash_pairs(ids[runs], run_lengths[runs].view(np.uint64))
    return Symbols(
        ids, start[run_starts], low[run_starts], high[run_starts + run_lengths - 1]
    )


def compress_pairs(symbols: Symbols, round_number: int, n_words: int) -> Symbols:
    """Merge each adjacent left-right pair into one symbol. The left and right sets change every round."""
    ids, start, low, high = symbols
    is_left = mix64(ids + np.uint64(round_number)).view(np.int64) < 0
    # Extend the contexts: merging depends on the next symbol for a left symbol, and on the previous for a right one.
    low = np.where(is_left, low, np.append(np.int32(-1), low[:-1]))
    high = np.where(is_left, np.append(high[1:], np.int32(n_words)), high)

    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    output_indices = np.flatnonzero(~np.roll(is_pair_start, 1))
    merged_ids = ids.copy()
    merged_ids[is_pair_start] = hash_pairs(
        ids[is_pair_start], ids[1:][is_pair_start[:-1]]
    )
    return Symbols(
        merged_ids[output_indices],
        start[output_indices],
        low[output_indices],
        high[output_indices],
    )


def _anchor_candidates(
    symbols: Symbols, n_words: int, size: int, target_length: int, field_bits: int
) -> tuple[np.ndarray, ...]:
    """Return the rank, context start and context width of each adjacent pair whose context fits in a window."""
    ids, start, low, high = symbols
    low, high = low[:-1], high[1:]
    indices = np.flatnonzero((high - low < size) & (low >= 0) & (high < n_words))
    width = high[indices] - low[indices] + 1
    shortfall = np.maximum(
        target_length
        - (np.append(start, np.int32(n_words))[indices + 2] - start[indices]),
        0,
    )
    priority = (shortfall << field_bits | width).astype(np.uint64)
    rank = priority << (64 - 2 * field_bits) | hash_pairs(
        ids[indices], ids[indices + 1]
    ) >> (2 * field_bits)
    return rank, low[indices], width.astype(np.min_scalar_type(size))


def _min_rank_per_window(
    rank: np.ndarray, low: np.ndarray, width: np.ndarray, n_words: int, size: int
) -> np.ndarray:
    """Return the minimum candidate rank in each window, computed by widening all windows one word at a time."""
    by_width = np.split(
        np.argsort(width, kind="stable"),
        np.cumsum(np.bincount(width, minlength=size + 1))[:-1],
    )
    min_rank = np.full(n_words, _NO_ANCHOR, np.uint64)
    for candidates in by_width[2:]:
        min_rank = np.minimum(min_rank[:-1], min_rank[1:])
        np.minimum.at(min_rank, low[candidates], rank[candidates])
    return min_rank
