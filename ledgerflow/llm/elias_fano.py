"""Elias-Fano coding of a non-decreasing integer sequence, with lookups for whole arrays of positions."""

from __future__ import annotations

import numpy as np


class EliasFano:
    """Low bits of every value side by side, high bits in unary, and a running count of ones to find them.

    The parts are plain arrays, so that they can be written to a file and
    mapped into memory.
    """

    def __init__(self, low_width: int, low: np.ndarray, high: np.ndarray, ones_before: np.ndarray):
        self.low_width, self.low, self.high, self.ones_before = low_width, low, high, ones_before

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, dtype=np.uint64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (largest // max(n, 1)).bit_length() - 1)
        width = next(w for w in (0, 8, 16, 32, 64) if w >= width) if width else 0
        kind = {0: np.uint8, 8: np.uint8, 16: np.uint16, 32: np.uint32, 64: np.uint64}[width]
        low = (values & np.uint64((1 << width) - 1)).astype(kind) if width else np.zeros(0, dtype=kind)
        positions = (values >> np.uint64(width) if width < 64 else np.zeros(n, dtype=np.uint64)) + np.arange(n, dtype=np.uint64)
        words = int(positions[-1] // 64 + 1 if n else 0)
        bits = np.zeros(words * 64, dtype=np.uint8)
        bits[positions.astype(np.int64)] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(high).astype(np.uint32)
        return cls(width, low, high, np.concatenate(([0], np.cumsum(counts)))[:-1].astype(np.uint32))

    def get(self, at: np.ndarray) -> np.ndarray:
        """Values at the given positions."""
        word = np.searchsorted(self.ones_before, at, side="right") - 1
        left = (at - self.ones_before[word]).astype(np.uint64)
        bits = self.high[word]
        place = np.zeros(len(at), dtype=np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.uint64)
            beyond = left >= count
            left -= np.where(beyond, count, np.uint64(0))
            step = np.where(beyond, np.uint64(half), np.uint64(0))
            bits = bits >> step
            place += step
        high = word.astype(np.uint64) * np.uint64(64) + place - at.astype(np.uint64)
        if not self.low_width:
            return high
        return (high << np.uint64(self.low_width) if self.low_width < 64 else np.uint64(0)) | self.low[at].astype(np.uint64)
