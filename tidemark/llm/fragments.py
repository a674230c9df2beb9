"""Fragments: runs of windows that meet wherever a passage is repeated.

A text is a sequence of units (words or bytes), and a window is ``length`` of them in a
row.  Among the shorter sequences inside a window, the one with the smallest hash is its
anchor.  Equal windows have equal anchors, and neighbouring windows mostly share theirs, so
a text falls into fragments: the windows of one anchor.  Comparing fragments instead of
windows moves one row for many windows and still misses no repeated one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """The values with their bits spread, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _all_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.append(first, np.full(size, b % 2**64, np.uint64))) for b in (_BASE, pow(_BASE, -1, 2**64)))


class Hashes:
    """Hashes of any stretch of a text, from sums over its units."""

    def __init__(self, units: np.ndarray):
        size = 1 << max(16, len(units).bit_length())
        self.powers, inverse = _all_powers(size)
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * inverse[:len(units)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.powers[starts] + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` units."""
        count = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:count]) * self.powers[:count] + np.uint64(length))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.reshape(-1)[:len(values)] = values
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(blocks, 1).reshape(-1)
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


def fragments(hashes: Hashes, short: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per fragment of a text: first window, end of its windows, anchor hash, fragment hash.

    Windows are ``length`` units and anchors ``short``.  A text shorter than a window has
    none.  Equal fragment hashes mean equal contents.
    """
    grams = hashes.windows(short)
    if len(hashes.sums) - 1 < length:
        none = np.zeros(0, np.int64)
        return none, none, grams[:0], grams[:0]
    places = np.arange(len(grams), dtype=np.uint64) & _PLACE
    anchors = _smallest((grams & ~_PLACE) | places, length - short + 1) & _PLACE
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    ends = np.r_[starts[1:], len(anchors)]
    return starts, ends, grams[anchors[starts].astype(np.int64)], hashes.between(starts, ends - 1 + length)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window that begins at one of ``starts`` (a mask)."""
    change, at = np.zeros(size + 1, np.int64), np.flatnonzero(starts)
    change[at] += 1
    change[at + length] -= 1
    return np.cumsum(change[:-1]) > 0
