"""Compressing vectors to codes: each part of a vector becomes the index of its nearest entry.

Every part position has a codebook, improved by Lloyd's rounds: assign all parts to their
nearest entry, then move each entry to the mean of its parts.  A part keeps the distance to its
entry.  Where that entry didn't move, the distance still holds and no other unmoved entry can
have come closer, so only the moved entries are compared.  Parts whose entry moved are compared
with all.  All arithmetic is on integers, so the codes depend neither on the order of the rows
nor on how they are dealt to tasks.

A round is one narrow pass over the rows as the last round left them, on the disks of the
executors: what a lost executor held is computed again from the stored vectors.  The driver
sees codebooks and their sums only, whose size the number of entries fixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import stored
from .vectors import matrix


def nearest_entries(vectors: np.ndarray, book: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector the nearest of the entries ``which`` (ascending) and its squared distance."""
    away = np.stack([((vectors - book[e]) ** 2).sum(1) for e in which], 1)
    at = away.argmin(1)
    return which[at], away[np.arange(len(at)), at]


def reassign(vectors: np.ndarray, codes: np.ndarray, away: np.ndarray, book: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and distances after the entries ``moved`` (a mask) have moved."""
    codes, away = codes.copy(), away.copy()
    lost = moved[codes]
    if lost.any():
        codes[lost], away[lost] = nearest_entries(vectors[lost], book, np.arange(len(book)))
    if moved.any() and not lost.all():
        kept = np.flatnonzero(~lost)
        entry, near = nearest_entries(vectors[kept], book, np.flatnonzero(moved))
        closer = (near < away[kept]) | (near == away[kept]) & (entry < codes[kept])
        codes[kept[closer]], away[kept[closer]] = entry[closer], near[closer]
    return codes, away


def _assigned(books: np.ndarray, moved: np.ndarray):
    """Rows with the codes and distances that follow from the codebooks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            parts = matrix(batch["vector"], n).astype(np.int64).reshape(n, len(books), -1) if n else np.zeros((0, *books.shape[::2]), np.int64)
            codes, away = (matrix(batch[k], n).copy() if n else np.zeros((0, len(books)), np.int64) for k in ("codes", "away"))
            for p, book in enumerate(books):
                codes[:, p], away[:, p] = reassign(parts[:, p], codes[:, p], away[:, p], book, moved[p])
            ends = np.arange(n + 1, dtype=np.int32) * len(books)
            lists = [pa.ListArray.from_arrays(ends, x.ravel()) for x in (codes, away)]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vector"], *lists], names=["row", "vector", "codes", "away"])

    return run


def _sums(shape: tuple[int, int, int]):
    """Per task one row: how many parts each entry has, and their sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((*shape[:2], shape[2] + 1), np.int64)
        for batch in batches:
            n = batch.num_rows
            if n:
                parts, codes = matrix(batch["vector"], n).astype(np.int64).reshape(n, shape[0], -1), matrix(batch["codes"], n)
                for p in range(shape[0]):
                    for e in range(shape[1]):
                        own = parts[codes[:, p] == e, p]
                        total[p, e] += np.append(own.sum(0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.int64()))], names=["total"])

    return run


def encode(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all ``rows``, which have an ``id`` and a ``vector`` of whole numbers (see :mod:`.vectors`).

    Returns the rows with ``codes`` (an index per part) and ``error`` (squared distances summed
    over the parts) instead of the vector, and the codebooks by part, entry and component.
    Other columns stay, but for those of these two names.  Codebooks start as the parts of the
    vectors with the smallest ids; with fewer vectors than ``entries`` there are as many entries
    as vectors.  Ties go to the entry with the lower index, and entries without parts stay.  An
    empty table gives an empty table and codebooks without entries.
    """
    others = [c for c in rows.columns if c not in ("vector", "codes", "error")]
    first = rows.orderBy("id", "vector").limit(entries).select("vector").collect()
    if not first:
        return rows.select(*others, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), \
            np.zeros((parts, 0, 0), np.int64)
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    none = F.array_repeat(F.lit(0).cast("long"), parts)
    state, kept = rows.select(F.struct(*others).alias("row"), "vector", none.alias("codes"), none.alias("away")), []
    moved, schema = np.ones(books.shape[:2], bool), state.schema
    for _ in range(rounds):
        state = state.mapInArrow(_assigned(books, moved), schema).persist(StorageLevel.DISK_ONLY)
        totals = state.select("vector", "codes").mapInArrow(_sums(books.shape), "total array<long>") \
            .select(F.posexplode("total")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        kept = [*kept[-1:], state]
        if len(kept) > 1:
            kept[0].unpersist()
        totals = np.array([r["total"] for r in totals], np.int64).reshape(*books.shape[:2], -1)
        counts = totals[..., -1:]
        means = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)
        books, moved = means, (means != books).any(2)
    found = stored(state.mapInArrow(_assigned(books, moved), schema).select(
        "row.*", F.col("codes").cast("array<int>").alias("codes"),
        F.aggregate("away", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")), "vector-codes")
    for state in kept:
        state.unpersist()
    return found, books
