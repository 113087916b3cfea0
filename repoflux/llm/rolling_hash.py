"""Hashes of many substrings of one byte string at once.

A polynomial hash over 64-bit integers: with the running sums kept, the hash of any
substring takes one subtraction and one multiplication, so numpy hashes all words or all
windows of a text in a few passes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=None)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class SubstringHasher:
    """Hashes of substrings of ``data``; equal substrings hash alike wherever they stand."""

    def __init__(self, data: bytes | np.ndarray) -> None:
        octets = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        room = 1 << max(12, len(octets).bit_length())  # few different sizes, so powers are reused
        self._back = _powers(pow(_BASE, -1, _MASK + 1), room)
        self._sums = np.zeros(len(octets) + 1, np.uint64)
        np.cumsum(
            (octets.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, room)[: len(octets)],
            out=self._sums[1:],
        )

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each ``data[start:end]``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hash of every window of ``size`` bytes, by start."""
        count = max(0, len(self._sums) - size)
        return mix((self._sums[size:] - self._sums[:count]) * self._back[:count])
