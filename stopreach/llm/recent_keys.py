"""A fixed-size cache for map-side combining of frequent keys across a task's chunks."""

import numpy as np

N_SLOTS = 1 << 20


class RecentKeyCache:
    """A direct-mapped cache of recently inserted keys. A key is a row of ``width`` integers, starting with a hash.

    Each key maps to a single slot, so a collision may evict it, but a lookup never returns another key's value.
    """

    def __init__(self, width: int, missing: int):
        self._missing = missing
        self._entries = np.full((N_SLOTS, width + 1), missing, np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the cached value for each key, or ``missing`` on a cache miss."""
        entries = self._entries.take(self._slots(keys), axis=0)
        return np.where(
            (entries[:, :-1] == keys).all(axis=1), entries[:, -1], self._missing
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Upsert distinct keys. Already cached keys take priority in collisions within the batch, so hot keys stay."""
        is_cached = self.get(keys) != self._missing
        slots = self._slots(keys)
        entries = np.column_stack([keys, values])
        self._entries[slots] = entries
        self._entries[slots[is_cached]] = entries[is_cached]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys[:, 0] % len(self._entries)
