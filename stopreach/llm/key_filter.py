"""A Bloom filter for pre-shuffle pruning of keys that are definitely absent from a table."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopreach.sources.scratch import row_count

# The filter allocates one 64-bit word per _KEYS_PER_WORD keys, capped at this many words (32 MiB).
MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 8
# Offsets of the six-bit fields in a key that select which bits to set in its word.
_SHIFTS = (40, 50)


def build_filter(table: DataFrame) -> np.ndarray:
    """Build a Bloom filter, as 64-bit words, from a staged table's ``key`` column, which must contain hashes."""
    words = np.zeros(min(row_count(table) // _KEYS_PER_WORD + 1, MAX_WORDS), np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
        )
    )
    indices, word_masks = (
        table.groupBy(F.pmod("key", F.lit(len(words))))
        .agg(F.bit_or(bitmask))
        .toArrow()
        .columns
    )
    words[indices.to_numpy()] = word_masks.to_numpy()
    return words


def might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. There are no false negatives, but false positives increase as the filter fills."""
    selected_words = words[keys % len(words)]
    return np.all(
        [selected_words >> (keys >> shift & 63) & 1 for shift in _SHIFTS], axis=0
    )
