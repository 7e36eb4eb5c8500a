"""Vectorised hashing of symbol runs: bytes of a text, or hashed words.

All functions take and return numpy arrays and are called inside Spark tasks
on one block of texts at a time. Hashes are unsigned 64-bit, wrap around, and
are equal on every machine and in every session.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    0, 1 << 64, 256, dtype=np.uint64
)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1); the longest table so far is kept."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(steps)
    return known[:n]


class RunHashes:
    """Hash of any run of symbols in constant time, from running sums."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self._sums[1:])
        self._inverse = _power(_INVERSE, len(codes) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the runs [start, end)."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, by doubling."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    if done < width:
        values = np.minimum(values[: len(values) - (width - done)], values[width - done :])
    return values
