"""Wavelet matrix of token ids: one bit-plane for each binary digit of the ids."""

from __future__ import annotations

import numpy as np

BITS = 16


def build(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Packed bit-planes, highest digit first, and the zeros in each plane.

    After each digit the ids are parted, those with a zero first, in unchanged order.
    """
    planes, zeros, rest = [], [], ids.astype(np.uint16)
    for level in range(BITS):
        ones = (rest & np.uint16(1 << (BITS - 1 - level))).astype(bool)
        planes.append(np.packbits(ones).tobytes())
        low = rest[~ones]
        zeros.append(len(low))
        rest = np.concatenate((low, rest[ones]))
    return planes, zeros


class WaveletMatrix:
    """Token access, counting and occurrence lookup on stored planes."""

    def __init__(self, planes: list[bytes], zeros: list[int], length: int):
        self.length, self._zeros = length, zeros
        self._packed = [np.frombuffer(p, np.uint8) for p in planes]
        self._sums: list[np.ndarray] | None = None

    def tokens(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest digit up."""
        ids = np.zeros(self.length, np.uint16)
        for level in reversed(range(BITS)):
            ones = np.unpackbits(self._packed[level], count=self.length).view(bool)
            above = np.empty_like(ids)
            above[~ones] = ids[: self._zeros[level]]
            above[ones] = ids[self._zeros[level] :] | np.uint16(1 << (BITS - 1 - level))
            ids = above
        return ids

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones before each position of a plane: whole bytes from the directory, then the rest."""
        if self._sums is None:
            self._sums = [np.concatenate(([0], np.cumsum(np.bitwise_count(p), dtype=np.int64))) for p in self._packed]
        byte, bit = at >> 3, at & 7
        part = np.append(self._packed[level], np.uint8(0))[byte].astype(np.int64) >> (8 - bit)
        return self._sums[level][byte] + np.bitwise_count(part)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at ``positions``."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for level, zeros in enumerate(self._zeros):
            ones = self._rank(level, at)
            one = self._rank(level, at + 1) > ones
            ids = ids * 2 + one
            at = np.where(one, zeros + ones, at - ones)
        return ids

    def _range(self, token: int, start: int, end: int) -> np.ndarray:
        at = np.array([start, end], np.int64)
        for level, zeros in enumerate(self._zeros):
            ones = self._rank(level, at)
            at = zeros + ones if token >> (BITS - 1 - level) & 1 else at - ones
        return at

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in positions ``start`` to ``end``, without reading them."""
        low, high = self._range(token, start, self.length if end is None else end)
        return int(high - low)

    def positions(self, token: int) -> np.ndarray:
        """Where ``token`` occurs, by selecting upwards from the lowest plane."""
        low, high = self._range(token, 0, self.length)
        at = np.arange(low, high)
        for level in reversed(range(BITS)):
            ones = np.unpackbits(self._packed[level], count=self.length).view(bool)
            if token >> (BITS - 1 - level) & 1:
                at = np.flatnonzero(ones)[at - self._zeros[level]]
            else:
                at = np.flatnonzero(~ones)[at]
        return at
