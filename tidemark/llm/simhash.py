"""Near duplicates by SimHash fingerprints.

A fingerprint bit is set when it is set in more than half of the hashes of a text's
word shingles.  To find fingerprints a few bits apart, each is cut into 2-bit segments
and mapped to the bit count of every segment.  The Manhattan distance of two such
points never exceeds the number of differing bits, so a range join on a grid of these
points loses no pair, and the candidates are then verified on the full fingerprints.

With up to ``4`` differing bits, one half of the fingerprint differs by 2 at most, and
points 2 apart share a grid cell at distance 1 from both.  Each fingerprint therefore
enters the cells around both of its halves, about 50.  Within a cell links are found by
growing clusters: a linked fingerprint leaves the pool that others are compared with,
so a large group of copies yields one link per member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.clusters import component_roots
from .rows import keep_rows, stored, text_key

#: Differing bits that the grid covers: two halves, 2 each.
MAX_BITS = 4
_ODD = np.uint64(0x5555555555555555)
_HALF = np.uint64(0xFFFFFFFF)


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of lower-cased (A-Z) word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, lengths = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[shingle_words - 1:].tolist() or [len(line)]
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip((ends - lengths).tolist(), last)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per row: ``id``, ``text_key`` and the ``fingerprint`` as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], "<u8").view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["text_key"], pa.array(prints)],
                                             names=["id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, text_key long, fingerprint long")


def _segment_counts(prints: np.ndarray) -> np.ndarray:
    """Bit counts (0 to 2) of the 32 two-bit segments, two bits each."""
    return (prints & _ODD) + ((prints >> np.uint64(1)) & _ODD)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with every grid cell at distance 1 or less from one of its halves."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        counts, cells, owners = _segment_counts(prints), [], []
        for half in (0, 1):
            point = (counts >> np.uint64(32 * half)) & _HALF
            side = np.uint64(half << 32)
            cells.append(point | side)
            owners.append(prints)
            for segment in range(16):
                one = np.uint64(1 << (2 * segment))
                count = (point >> np.uint64(2 * segment)) & np.uint64(3)
                for fits, moved in ((count < 2, point + one), (count > 0, point - one)):
                    cells.append(moved[fits] | side)
                    owners.append(prints[fits])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (cells, owners)],
                                         names=["cell", "fingerprint"])


def _grow(pool: np.ndarray, bits: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect what is connected within one cell, one per linked fingerprint."""
    links = []
    while len(pool) > 1:
        front, pool = [pool[0]], pool[1:]
        while front and len(pool):
            near = np.bitwise_count(pool ^ (at := front.pop())) <= bits
            if near.any():
                links.append((at, pool[near]))
                front.extend(pool[near])
                pool = pool[~near]
    return links


def _links(bits: int):
    def of(cells: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
        sizes = np.diff(np.r_[starts, len(cells)])
        left, right = [], []
        small = np.repeat(sizes <= 8, sizes)
        for step in range(1, min(8, len(cells))):
            at = np.flatnonzero(small[:-step] & (cells[:-step] == cells[step:])
                                & (np.bitwise_count(prints[:-step] ^ prints[step:]) <= bits))
            left.append(prints[at])
            right.append(prints[at + step])
        for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
            for one, near in _grow(prints[start:start + size], bits):
                left.append(np.full(len(near), one))
                right.append(near)
        both = [np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in (left, right)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in both], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by cell; the last cell of a batch waits for the next batch."""
        cells, prints = [], []
        for batch in batches:
            cell = batch["cell"].to_numpy()
            cells.append(cell)
            prints.append(batch["fingerprint"].to_numpy().view(np.uint64))
            if len(cell) and cell[-1] != cells[0][0]:
                cell, owner = np.concatenate(cells), np.concatenate(prints)
                cut = np.searchsorted(cell, cell[-1])
                yield of(cell[:cut], owner[:cut])
                cells, prints = [cell[cut:]], [owner[cut:]]
        if cells and sum(map(len, cells)):
            yield of(np.concatenate(cells), np.concatenate(prints))

    return run


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints at most ``max_bits`` apart, enough
    of them to connect all that are connected."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be between 0 and {MAX_BITS}")
    cells = prints.select("fingerprint").distinct().mapInArrow(_cells, "cell long, fingerprint long")
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row of ``docs``: ``id``, ``text_key``, ``fingerprint`` (long), ``component_id``
    and ``root`` (the smallest fingerprint of the group, which tells groups apart).

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits.  Null and empty texts have the fingerprint zero and are linked like
    any other.  Null ids count as larger than any other; a component of null ids has a
    null ``component_id``.
    """
    rows = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    roots = component_roots(link_fingerprints(rows, max_bits), "a", "b")
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first")) \
        .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    components = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    members = stored(firsts.join(components, "root").select("fingerprint", "root", "component_id"), "fingerprint-groups")
    return rows.join(members, "fingerprint")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay: one per group, with the smallest id (ties: the
    smallest text key)."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "text_key")).alias("first")
    chosen = groups.groupBy("root").agg(first).select("first.id", "first.text_key")
    return keep_rows(docs, chosen, id_col, text_col)
