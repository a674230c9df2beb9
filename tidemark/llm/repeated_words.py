"""Repeated passages of words, removed from all documents but the first.

The search goes level by level, doubling the length.  Short windows, one anchor per
fragment of a text (see :mod:`.fragments`), are counted over all documents.  Those that one
document alone holds are dropped, and only what is left is looked at with anchors of twice
the length, up to half the wanted one.  Where a repeated one of these stands in the same surroundings
everywhere, all its full-length windows are known to be repeated; elsewhere it is extended
to the full-length windows around it, and these are compared.  Longer repeats consist of
windows of the wanted length, so the doubling ends there.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .fragments import Hashes, covered, fragments
from .rows import stored

LAST = 2**63 - 1
#: Words of the shortest anchors, at least: fewer are common to most texts.
SHORTEST = 8


class _Words(dict):
    """Hash of each word met, forgotten now and then to bound memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxh64_intdigest(word)
        return value


_KNOWN = _Words()


def _read(text: bytes | None) -> tuple[list[bytes], Hashes]:
    words = (text or b"").split()
    return words, Hashes(np.fromiter(map(_KNOWN.__getitem__, words), np.uint64, len(words)))


def _signed(parts: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))


def _listed(column: pa.Array) -> list[np.ndarray]:
    """The lists of hashes in a column, null as empty."""
    return [np.asarray(x.values).view(np.uint64) if x.is_valid else np.zeros(0, np.uint64) for x in column]


def levels(length: int) -> list[int]:
    """Lengths of the anchors, each half of the next and the last half of ``length``."""
    out = [(length + 1) // 2]
    while (out[0] + 1) // 2 >= SHORTEST:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _fragment_rows(length: int, short: int, before: int | None = None):
    """Fragments by anchors of ``short`` words; with ``before``, only where a fragment in
    ``open``, by anchors of that length, has windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, prints = [], []
            for text, open_ in zip(batch["text"], _listed(batch["open"]) if before else [None] * len(batch)):
                hashes = _read(text.as_py())[1]
                first, _, anchor, own = fragments(hashes, short, length)
                if before and len(first):
                    starts, ends, _, known = fragments(hashes, before, length)
                    left = np.logical_or.reduceat(np.repeat(np.isin(known, open_), ends - starts), first)
                    anchor, own = anchor[left], own[left]
                anchors.append(anchor)
                prints.append(own)
            ids = np.repeat(batch["id"].to_numpy(), [len(a) for a in anchors])
            yield pa.RecordBatch.from_arrays([pa.array(ids), _signed(anchors), _signed(prints)], names=["id", "anchor", "fragment"])

    return run


def _window_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = []
            for text, open_ in zip(batch["text"], _listed(batch["open"])):
                hashes = _read(text.as_py())[1]
                starts, ends, _, own = fragments(hashes, (length + 1) // 2, length)
                windows.append(np.unique(hashes.windows(length)[np.repeat(np.isin(own, open_), ends - starts)]))
            ids = np.repeat(batch["id"].to_numpy(), [len(w) for w in windows])
            yield pa.RecordBatch.from_arrays([pa.array(ids), _signed(windows)], names=["id", "window"])

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, whole, windows in zip(batch["text"], _listed(batch["whole"]), _listed(batch["windows"])):
                words, gone = (text.as_py() or b"").split(), 0
                size = len(words)
                if len(whole) or len(windows):
                    words, hashes = _read(text.as_py())
                    starts, ends, _, own = fragments(hashes, (length + 1) // 2, length)
                    repeated = np.repeat(np.isin(own, whole), ends - starts) | np.isin(hashes.windows(length), windows)
                    removed = covered(repeated, length, size)
                    gone = int(removed.sum())
                    words = [w for w, r in zip(words, removed.tolist()) if not r]
                kept = b" ".join(words)
                out.append((size, gone, kept.decode(), sha256(kept).hexdigest()))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))] if out else \
                [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["id", "n_words", "n_removed", "kept", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove each word in a window of ``length`` words that also starts in a document with a
    smaller id.  Per row: id, n_words, n_removed, kept (the words left, joined by spaces)
    and kept_sha256.

    Windows are judged on the input.  Words are separated by ASCII white space; a null text
    has none.  Null ids count as larger than any other and lose nothing to each other; so do
    rows that share an id.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"),
                       F.col(text_col).cast("binary").alias("text"))
    columns, (short, *longer) = "id long, anchor long, fragment long", levels(length)
    found = stored(rows.select("id", "text").mapInArrow(_fragment_rows(length, short), columns), "fragments")
    for doubled in longer:
        repeated = found.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
        left = found.join(stored(repeated.select("anchor"), "repeated-anchors"), "anchor").groupBy("id").agg(F.collect_set("fragment").alias("open"))
        found = stored(rows.join(left, "id").select("id", "text", "open").mapInArrow(_fragment_rows(length, doubled, short), columns), "fragments")
        short = doubled
    repeated = found.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                           F.min("fragment").alias("low"), F.max("fragment").alias("high")).where("first < last")
    # a join of two tables can be split where one anchor holds many rows; that with an aggregate can't
    hits = found.join(stored(repeated, "repeated-anchors"), "anchor").where("low < high or id > first").groupBy("id").agg(
        F.collect_set(F.when(F.expr("low = high"), F.col("fragment"))).alias("whole"),
        F.collect_set(F.when(F.expr("low < high"), F.col("fragment"))).alias("open"))
    hits = stored(hits, "repeated-fragments")
    windows = rows.join(hits.where("size(open) > 0").select("id", "open"), "id").select("id", "text", "open") \
        .mapInArrow(_window_rows(length), "id long, window long")
    firsts = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    later = windows.join(firsts, "window").where("id > first").groupBy("id").agg(F.collect_set("window").alias("windows"))
    later = stored(later, "repeated-windows")
    return rows.join(hits.select("id", "whole"), "id", "left").join(later, "id", "left").select("doc_id", "text", "whole", "windows") \
        .mapInArrow(_cut(length), "id long, n_words long, n_removed long, kept string, kept_sha256 string") \
        .withColumnRenamed("id", id_col)
