"""Token ids of texts from the ids of their words, each word being encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes of text that are encoded together.
BATCH_BYTES = 4 << 20


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``BATCH_BYTES`` together, one row at least."""
    sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts]) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def gather(values: np.ndarray, ends: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` lists of a table of lists joined, and where each of them ends, from 0."""
    first, sizes = ends[chosen], ends[chosen + 1] - ends[chosen]
    after = np.append(0, np.cumsum(sizes))
    return values[np.repeat(first - after[:-1], sizes) + np.arange(after[-1])], after


class WordIds:
    """Remembers the ids of up to about ``remember`` words; ``encode`` gives those of new words."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], remember: int = 1_000_000):
        self.encode, self.remember = encode, remember
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def of(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (lists of words) joined, and where each text's ids end, from 0."""
        if len(self.places) > self.remember:
            self.clear()
        new = list(set().union(*texts) - self.places.keys())
        found = self.encode(new)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        counts = np.append(0, np.cumsum([len(t) for t in texts], dtype=np.int64))
        ids, after = gather(self.ids, self.ends, np.fromiter(map(self.places.__getitem__, chain.from_iterable(texts)), np.int64, counts[-1]))
        return ids, after[counts]
