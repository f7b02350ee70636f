"""Vectorised 64-bit hashes of words and of any range of a sequence.

A sequence's prefix sums of ``unit * BASE ** position`` (modulo 2**64) give the
hash of every range from two look-ups, so hashing all windows of a text costs a
few passes over it whatever their length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class RangeHash:
    """Hashes of ranges of ``units`` (unsigned 64-bit numbers)."""

    def __init__(self, units: np.ndarray):
        n = len(units)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(units * _power(_BASE, n), out=self._sums[1:])
        self._inverse = _power(_INVERSE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        content = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(content + (ends - starts).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))

    def grams(self, n: int) -> np.ndarray:
        """The hash of every range of ``n`` units, in order."""
        content = (self._sums[n:] - self._sums[:-n]) * self._inverse[: len(self._sums) - n]
        return mix(content + np.uint64(n * 0xA24BAED4963EE407 & (1 << 64) - 1))


def byte_units(text: bytes) -> np.ndarray:
    """One random 64-bit number per byte value."""
    return _BYTES[np.frombuffer(text, np.uint8)]


def word_units(text: bytes) -> np.ndarray:
    """The hash of each word, words being runs of bytes other than ASCII white space."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    if not len(edges):
        return np.zeros(0, np.uint64)
    return RangeHash(byte_units(text))(edges[::2], edges[1::2])
