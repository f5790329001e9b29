"""Hash table backed by two flat arrays, with vectorized batch inserts and lookups."""

from __future__ import annotations

import numpy as np

ABSENT = -1


class HashTable:
    """Open-addressing map from 64-bit hashes to non-negative integers, sized for `capacity` entries."""

    def __init__(self, capacity: int, value_type: type[np.signedinteger]):
        num_slots = 2 << (capacity - 1).bit_length()
        self._hashes = np.zeros(num_slots, np.uint64)
        self._values = np.full(num_slots, ABSENT, value_type)

    def insert(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert hashes, which must not already be in the table. Slot collisions are resolved by linear probing."""
        slots = self._home_slots(hashes)
        while len(slots):
            is_free = self._values[slots] == ABSENT
            self._hashes[slots[is_free]] = hashes[is_free]
            inserted = is_free & (self._hashes[slots] == hashes)
            self._values[slots[inserted]] = values[inserted]
            hashes = hashes[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._hashes)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or `ABSENT` if it is not found."""
        values = np.full(len(hashes), ABSENT)
        pending = np.arange(len(hashes))
        slots = self._home_slots(hashes)
        while len(pending):
            is_hit = self._hashes[slots] == hashes[pending]
            values[pending[is_hit]] = self._values[slots[is_hit]]
            keep_probing = ~is_hit & (self._values[slots] != ABSENT)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self._hashes)
        return values

    def clear(self) -> None:
        self._values.fill(ABSENT)

    def _home_slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._hashes) - 1)
