"""A cuckoo filter: set membership in two bytes a key, with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MIX = 0x9E3779B97F4A7C15


class CuckooFilter:
    """Holds a short print of each 16-byte key in one of two buckets.

    Never denies a key that it holds; wrongly accepts about one in ten thousand others.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: list[bytes]) -> CuckooFilter:
        """A filter of distinct keys, doubled until all of them fit."""
        size = 1 << max(2, (len(keys) // 3).bit_length())
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint16))
            if all(map(made.insert, keys)):
                return made
            size *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
        prints = (halves[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (halves[:, 0] % np.uint64(len(self.table))).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The second bucket; applied to that, the first one again."""
        hashed = prints.astype(np.uint64) * np.uint64(MIX) >> np.uint64(32)
        return bucket ^ (hashed % np.uint64(len(self.table))).astype(np.int64)

    def insert(self, key: bytes) -> bool:
        """Store a key; False if no room is found, and then some key is lost."""
        prints, first, second = self._places([key])
        for bucket in (int(first[0]), int(second[0])):
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = prints[0]
                return True
        bucket = second
        for turn in range(500):
            slot = turn % SLOTS
            prints, self.table[bucket, slot] = self.table[bucket, slot].copy(), prints
            bucket = self._other(bucket, prints)
            free = np.flatnonzero(self.table[bucket[0]] == 0)
            if len(free):
                self.table[bucket[0], free[0]] = prints[0]
                return True
        return False

    def delete(self, key: bytes) -> None:
        """Remove a key that was inserted."""
        prints, first, second = self._places([key])
        for bucket in (int(first[0]), int(second[0])):
            held = np.flatnonzero(self.table[bucket] == prints[0])
            if len(held):
                self.table[bucket, held[0]] = 0
                return

    def contains(self, keys: list[bytes]) -> np.ndarray:
        if not keys:
            return np.zeros(0, bool)
        prints, first, second = self._places(keys)
        wanted = prints[:, None]
        return (self.table[first] == wanted).any(1) | (self.table[second] == wanted).any(1)
