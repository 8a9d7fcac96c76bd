"""Vectorised hashes of substrings, for whole batches of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20_240).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all of their bits count."""
    x = (x ^ (x >> np.uint64(32)) ^ np.uint64(seed)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Prefixes:
    """Hashes of any substring of ``text`` in constant time, after one pass."""

    def __init__(self, text: np.ndarray):
        size = 1 << max(12, int(len(text)).bit_length())
        self.back = _powers(size, pow(BASE, -1, 2**64))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTES[text] * _powers(size, BASE)[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def windows(self, length: int) -> np.ndarray:
        """The hash of the substring of this length at every place."""
        return (self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length]
