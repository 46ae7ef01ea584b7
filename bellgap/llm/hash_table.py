"""An integer-to-integer hash table with vectorized lookups and inserts."""

import numpy as np

MISSING = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_KEY = 3


class HashTable:
    """Open addressing with linear probing. Keys and values are non-negative 64-bit integers."""

    def __init__(self) -> None:
        self._allocate(bits=8)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `MISSING` if the key is absent."""
        slots = self._home_slots(keys)
        slot_keys, values = self._entries.take(slots, axis=0).T
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != MISSING))
        while len(pending):
            slots[pending] += 1
            slot_keys, values[pending] = self._entries.take(
                slots[pending], axis=0, mode="wrap"
            ).T
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != MISSING)]
        return values

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs. Keys must be unique and not already in the table."""
        entries = np.column_stack([keys, values])
        min_capacity = (self._size + len(entries)) * _SLOTS_PER_KEY
        if min_capacity > len(self._entries):
            entries = np.concatenate(
                [self._entries[self._entries[:, 0] != MISSING], entries]
            )
            self._allocate(bits=min_capacity.bit_length())
        self._size += len(entries)
        slots = self._home_slots(entries[:, 0])
        while len(entries):
            is_empty = self._entries[slots, 0] == MISSING
            # When keys collide on a slot, the last write wins and the rest probe the next slot.
            self._entries[slots[is_empty], 0] = entries[is_empty, 0]
            inserted = self._entries[slots, 0] == entries[:, 0]
            self._entries[slots[inserted], 1] = entries[inserted, 1]
            entries = entries[~inserted]
            slots = (slots[~inserted] + 1) % len(self._entries)

    def _allocate(self, bits: int) -> None:
        self._entries = np.full((1 << bits, 2), MISSING, np.int64)
        self._shift = np.uint64(64 - bits)
        self._size = 0

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _HASH_MULTIPLIER) >> self._shift).view(np.int64)
