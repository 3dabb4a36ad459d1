"""Compute keys for the token sequences (n-grams) ending at each position, vectorized over a chunk of texts.

A sequence's 64-bit key combines the key of its ``context`` (all but the last token) with its last ``token``.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from stopreach.llm.key_filter import might_contain
from stopreach.llm.words import LOWER_CASE, Words

# The key of the empty sequence, and the SQL expression for the key of a non-empty one.
ROOT = 0
SEQUENCE_KEY = "xxhash64(context) ^ token"

_END_TOKEN = 0
# The XXH64 primes and the seed Spark uses.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SEED = 42


class FrequentSequences:
    """The part of a suffix tree held in task memory: the ``key``, ``base`` and ``weight`` of its frequent sequences.

    Every sequence in the tree, frequent or not, has at most ``max_length`` tokens.
    """

    def __init__(self, sequences: pd.DataFrame, max_length: int):
        self._index = pd.Index(sequences.key)
        self._max_length = max_length
        # A lookup miss returns index -1, which selects the appended zero.
        self._base = np.append(sequences.base, 0)
        self._weight = np.append(sequences.weight, 0)

    def partial_scores(self, texts: pa.Array) -> dict:
        """Return each text's total and frequent token counts, and its base and weight sums over frequent sequences."""
        tokens, offsets = _flatten_tokens(texts)
        indices_by_depth = [indices for _, indices in self._look_up(tokens)]
        terms = {
            "n_frequent": indices_by_depth[0] >= 0,
            "frequent_base": self._base[indices_by_depth[0]],
            "frequent_weight": sum(
                self._weight[indices] for indices in indices_by_depth
            ),
        }
        sums = {
            name: np.add.reduceat(term, offsets[:-1], dtype=np.int64)
            for name, term in terms.items()
        }
        return {"n_tokens": np.diff(offsets), **sums}

    def open_questions(
        self, texts: pa.Array, key_filter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and key for each occurrence of an infrequent sequence that passes ``key_filter``."""
        tokens, offsets = _flatten_tokens(texts)
        shape = len(tokens), self._max_length
        lookup_keys = np.zeros(shape, np.int64)
        needs_lookup = np.zeros(shape, bool)
        positions = np.arange(len(tokens))
        for depth, (keys, indices) in enumerate(self._look_up(tokens)):
            candidates = positions[indices[positions] < 0]
            candidates = candidates[might_contain(key_filter, keys[candidates])]
            lookup_keys[candidates, depth], needs_lookup[candidates, depth] = (
                keys[candidates],
                True,
            )
            # A sequence has a weight only if its suffix (all but the first token) also has one.
            positions = positions[
                (indices[positions] >= 0) | needs_lookup[positions, depth]
            ]
            positions = positions[tokens[positions - depth - 1] != _END_TOKEN]
        flat_indices = np.flatnonzero(needs_lookup)
        lookups_per_text = np.diff(
            np.searchsorted(flat_indices, offsets * self._max_length)
        )
        return (
            np.repeat(np.arange(len(texts)), lookups_per_text),
            lookup_keys.ravel()[flat_indices],
        )

    def _look_up(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, yield the key and index (-1 if infrequent) of the sequence ending at each position."""
        positions = np.arange(len(tokens))
        for keys in _sequence_keys(tokens, self._max_length):
            indices = np.full(len(tokens), -1)
            indices[positions] = self._index.get_indexer(keys[positions])
            yield keys, indices
            positions = np.flatnonzero((indices[:-1] >= 0) & (indices[1:] >= 0)) + 1


def find_continuations(
    texts: pa.Array, depth: int, key_filter: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context key and next token for each candidate continuation of a context of ``depth`` tokens.

    ``key_filter`` contains the sequences of that length that meet the minimum count. A longer sequence cannot occur
    more often than its prefix or its suffix, so both must pass the filter. Every occurrence is returned.
    """
    tokens, _ = _flatten_tokens(texts)
    if not depth:
        return np.full(len(tokens), ROOT, np.int64), tokens
    *_, keys = _sequence_keys(tokens, depth)
    passes_filter = might_contain(key_filter, keys)
    positions = np.flatnonzero(passes_filter[:-1] & passes_filter[1:])
    for lag in range(depth):
        positions = positions[tokens[positions - lag] != _END_TOKEN]
    return keys[positions], tokens[positions + 1]


def sequence_key(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Compute the key for each context and token, matching the SQL expression ``SEQUENCE_KEY``."""
    return _xxhash64(contexts) ^ tokens


def _sequence_keys(tokens: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """For each length, yield the sequence keys by end position. Sequences spanning two texts are never in a tree."""
    contexts = np.array([ROOT], np.int64)
    for _ in range(max_length):
        keys = sequence_key(contexts, tokens)
        yield keys
        contexts = np.roll(keys, 1)


def _xxhash64(values: np.ndarray) -> np.ndarray:
    """Hash each bigint, matching Spark's ``xxhash64``."""
    prime1, prime2, prime3, prime4, prime5 = map(np.uint64, _PRIMES)
    hashes = values.view(np.uint64) * prime2
    hashes = (hashes << 31 | hashes >> 33) * prime1 ^ (prime5 + _SEED + values.itemsize)
    hashes = (hashes << 27 | hashes >> 37) * prime1 + prime4
    hashes = (hashes ^ hashes >> 33) * prime2
    hashes = (hashes ^ hashes >> 29) * prime3
    return (hashes ^ hashes >> 32).view(np.int64)


def _flatten_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated tokens and text offsets. Each text gets an end token, which no sequence extends past."""
    words = Words.of(texts)
    tokens = np.insert(
        words.hashes(LOWER_CASE).view(np.int64), words.firsts[1:], _END_TOKEN
    )
    return tokens, words.firsts + np.arange(len(words.firsts))
