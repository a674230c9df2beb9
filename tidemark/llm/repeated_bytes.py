"""Repeated strings of bytes, removed wherever they occur.

Texts fall into fragments (see :mod:`.fragments`).  One copy of each fragment whose anchor
occurs twice goes, with the number of its copies, through a Burrows-Wheeler transform of all
such fragments of a task: a breadth-first backward extension finds the length of the prefix
that neighbouring suffixes share, shortest first, and stops at the wanted length.  What has
no length by then is repeated, and so is what a fragment with several copies holds.

The fragments of one anchor must be in one transform.  Where they are too many for that, as
around a phrase that a large part of the texts holds, they are split by longer anchors until
they fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fragments import Hashes, covered, fragments, mixed
from .rows import stored, text_key

#: Bytes of an anchor, as a share of the wanted length: a third.
SHORTER = 3
#: Bytes in one transform, and fragments of one anchor that may share it.
BLOCK_BYTES = 1 << 20
MOST_FRAGMENTS = 2000
_UNITS = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _read(text: bytes | None, length: int):
    hashes = Hashes(_UNITS[np.frombuffer(text or b"", np.uint8)])
    return hashes, *fragments(hashes, length // SHORTER, length)


def suffix_order(texts: np.ndarray, left: np.ndarray, longest: int) -> np.ndarray:
    """Places of the suffixes in order.  ``texts`` are bytes + 1, each text ended by a 0, and
    ``left`` is the distance to that end.  Equal suffixes are in the order of their texts.  The
    length compared doubles from 8 bytes; only suffixes still tied are sorted again."""
    padded = np.append(texts, np.zeros(8, np.uint8)).astype(np.uint64)
    key, open_ = np.zeros(len(texts), np.uint64), np.ones(len(texts), bool)
    for k in range(8):
        open_ = open_ & (left >= k)
        key = (key << np.uint64(8)) | np.where(open_, padded[k:k + len(texts)], np.uint64(0))
    order = np.argsort(key, kind="stable")
    key, tied, width = key[order], np.arange(len(texts)), 8
    rank = np.empty(len(texts), np.int64)  # of equal suffixes so far, the place of the first
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[tied]] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        tied = tied[~(new & np.append(new[1:], True))]
        if width >= longest or not len(tied):
            return order
        own = order[tied]
        after = np.where(left[own] >= width, rank[np.minimum(own + width, len(texts) - 1)] + 1, 0)
        key = rank[own] << 32 | after
        again = np.argsort(key, kind="stable")
        order[tied], key = own[again], key[again]
        width *= 2


def repeated_starts(texts: list[bytes], length: int, copies: list[int] | None = None) -> np.ndarray:
    """Where strings of ``length`` bytes begin that occur at least twice: a mask over the
    texts joined with one byte between them (and one at the end).  ``copies`` is how often
    each text occurs, by default once."""
    sizes = np.array([len(t) for t in texts])
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # UTF-8 has no byte 255; it becomes 0
    ends = np.cumsum(sizes + 1) - 1
    left = np.repeat(ends, sizes + 1) - np.arange(len(joined))
    order = suffix_order(joined, left, int(sizes.max()) + 1)
    n = len(order)
    several = np.repeat(np.ones(len(texts), np.int64) if copies is None else np.asarray(copies), sizes + 1) > 1
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    before, step = joined[order - 1], rank[order - 1]  # the transform, and where a suffix goes with the byte before it
    by_byte = np.argsort(before, kind="stable")
    same = (before[by_byte][1:] == before[by_byte][:-1]) & (before[by_byte][1:] != 0)
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    shared = np.full(n + 1, -1, np.int64)  # shared prefix of a suffix and the one before; -1 is not known yet
    shared[[0, n]] = 0
    low, high = np.array([0]), np.array([n])
    for known in range(length):
        sizes = high - low
        first = np.repeat(low, sizes)
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first
        low = np.sort(step[at[previous[at] < first]])
        high = np.sort(step[at[following[at] >= np.repeat(high, sizes)]]) + 1
        new = shared[high] < 0
        low, high = low[new], high[new]
        shared[high] = known
        if not len(low):
            break
    open_ = shared < 0
    out = np.zeros(n, bool)
    out[order] = open_[:-1] | open_[1:]
    return out | (several & (left >= length))


def _fragment_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_read(t.as_py(), length)[3:] for t in batch["text"]]
            ids = np.repeat(batch["id"].to_numpy(), [len(a) for a, _ in found])
            parts = [np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, *parts)], names=["id", "anchor", "fragment"])

    return run


PIECES = "fragment long, copies long, start int, size int, piece long, anchor long, content binary"


def _contents(length: int):
    """The bytes of the fragments to be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, open_ in zip(batch["text"], batch["open"]):
                text, wanted = text.as_py(), {x["fragment"]: x["copies"] for x in open_.as_py()}
                _, starts, ends, anchors, own = _read(text, length)
                anchors, own = anchors.view(np.int64), own.view(np.int64)
                for k in np.flatnonzero(np.isin(own, list(wanted))):
                    if copies := wanted.pop(int(own[k]), 0):
                        found.append((int(own[k]), int(anchors[k]), copies, text[starts[k]:ends[k] - 1 + length]))
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             names=["fragment", "anchor", "copies", "content"])

    return run


def _compare(length: int):
    """Rows arrive sorted by anchor and fragment; blocks end between anchors."""
    def block(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        mask, at, out = repeated_starts([c for *_, c in rows], length, [n for _, n, _ in rows]), 0, []
        for fragment, _, content in rows:
            starts = np.flatnonzero(mask[at:at + len(content)]).astype(np.int32)
            if len(starts):
                out.append((fragment, None if len(starts) == len(content) - length + 1 else starts))
            at += len(content) + 1
        return pa.RecordBatch.from_arrays([pa.array([f for f, _ in out], pa.int64()), pa.array([x for _, x in out], pa.list_(pa.int32()))],
                                          names=["fragment", "starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            for fragment, anchor, copies, content in zip(*(batch[k].to_pylist() for k in ("fragment", "anchor", "copies", "content"))):
                if rows and fragment == rows[-1][0]:  # rows that share an id hold it both
                    continue
                if size > BLOCK_BYTES and anchor != last:
                    yield block(rows)
                    rows, size = [], 0
                rows.append((fragment, copies, content))
                size, last = size + len(content), anchor
        if rows:
            yield block(rows)

    return run


def _pieces(length: int, short: int):
    """Fragments cut into those of anchors of ``short`` bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for fragment, copies, content in zip(*(batch[k].to_pylist() for k in ("fragment", "copies", "content"))):
                starts, ends, anchors, own = fragments(Hashes(_UNITS[np.frombuffer(content, np.uint8)]), short, length)
                out += [(fragment, copies, a, b - a, piece, anchor, content[a:b - 1 + length]) for a, b, piece, anchor in
                        zip(starts.tolist(), ends.tolist(), own.view(np.int64).tolist(), anchors.view(np.int64).tolist())]
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 7, types)],
                                             names=["fragment", "copies", "start", "size", "piece", "anchor", "content"])

    return run


def _repeated_parts(contents: DataFrame, length: int, short: int) -> DataFrame:
    """Per fragment the windows (``starts``, null for all) that occur at least twice.
    ``short`` is the length of the anchors."""
    crowded = stored(contents.groupBy("anchor").count().where(F.col("count") > MOST_FRAGMENTS).select("anchor"), "crowded-anchors")
    few = contents.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "fragment") \
        .select("fragment", "anchor", "copies", "content").mapInArrow(_compare(length), "fragment long, starts array<int>")
    if short == length or crowded.isEmpty():
        return few
    longer = (short + length + 1) // 2
    pieces = stored(contents.join(crowded, "anchor", "left_semi").dropDuplicates(["fragment"]).select("fragment", "copies", "content")
                    .mapInArrow(_pieces(length, longer), PIECES), "fragment-pieces")
    again = stored(pieces.groupBy("anchor").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    distinct = pieces.join(again, "anchor", "left_semi").groupBy(F.col("piece").alias("fragment")) \
        .agg(F.first("anchor").alias("anchor"), F.sum("copies").alias("copies"), F.first("content").alias("content"))
    found = stored(_repeated_parts(stored(distinct, "fragment-contents"), length, longer).withColumnRenamed("fragment", "piece"),
                   "repeated-pieces")
    many = pieces.select("fragment", "start", "size", "piece").join(found, "piece") \
        .select("fragment", F.expr("transform(coalesce(starts, sequence(0, size - 1)), x -> x + start)").alias("starts")) \
        .groupBy("fragment").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    return few.unionByName(many)


def _removed(text: bytes, whole, parts, length: int) -> np.ndarray:
    """Mask of the bytes to remove, given the text's repeated fragments."""
    if whole is None and parts is None:
        return np.zeros(len(text), bool)
    _, starts, ends, _, own = _read(text, length)
    own = own.view(np.int64)
    repeated = np.repeat(np.isin(own, np.asarray([] if whole is None else whole)), ends - starts)
    known = {p["fragment"]: p["starts"] for p in ([] if parts is None else parts)}
    for k in np.flatnonzero(np.isin(own, list(known))):
        repeated[starts[k] + np.asarray(known[int(own[k])])] = True
    return covered(repeated, length, len(text))


def _with_fragments(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """The rows of ``docs`` as ``row``, with ``whole`` (fragments repeated as a whole) and ``parts``
    (fragments with the windows repeated), null for texts that repeat nothing.

    Fragments are looked up by content, so rows that share an id may share these lists."""
    key = F.coalesce(F.col(id_col).cast("long"), text_key(F.col(text_col)))
    rows = docs.select(key.alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = stored(rows.mapInArrow(_fragment_rows(length), "id long, anchor long, fragment long"), "fragments")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    # a join of two tables can be split where one anchor holds many rows; that with an aggregate can't
    hits = found.join(stored(repeated, "repeated-anchors"), "anchor").groupBy("id", "fragment").agg(F.count("*").alias("n"))
    hits = stored(hits, "repeated-fragments")
    open_ = hits.groupBy("fragment").agg(F.min("id").alias("id"), F.sum("n").alias("copies")) \
        .groupBy("id").agg(F.collect_list(F.struct("fragment", "copies")).alias("open"))
    contents = rows.join(open_, "id").select("text", "open") \
        .mapInArrow(_contents(length), "fragment long, anchor long, copies long, content binary")
    parts = stored(_repeated_parts(stored(contents, "fragment-contents"), length, length // SHORTER), "repeated-parts")
    lists = hits.join(parts, "fragment").groupBy("id").agg(
        F.collect_list(F.when(F.col("starts").isNull(), F.col("fragment"))).alias("whole"),
        F.collect_list(F.when(F.col("starts").isNotNull(), F.struct("fragment", "starts"))).alias("parts"))
    return docs.select(F.struct("*").alias("row"), key.alias("id")).join(stored(lists, "repeats-by-document"), "id", "left").drop("id")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove each byte in a string of ``length`` bytes that also starts anywhere else, in the
    same text or another.  Per row: id, n_bytes, n_removed, n_spans (runs removed), kept
    (bytes) and kept_sha256.

    Strings are judged on the input and never reach over the end of a text.  A null text is
    empty.  Every row takes part, also rows with a null or repeated id.
    """
    @F.udf("n_removed long, n_spans long, kept binary", useArrow=True)
    def cut(text, whole, parts):
        removed = _removed(text, whole, parts, length)
        return int(removed.sum()), int((removed & ~np.append(False, removed[:-1])).sum()), \
            np.frombuffer(text, np.uint8)[~removed].tobytes()

    found = _with_fragments(docs.select(id_col, text_col), id_col, text_col, length)
    text = F.coalesce(F.col("row")[text_col], F.lit("")).cast("binary")
    return found.select(F.col("row")[id_col].alias(id_col), F.length(text).cast("long").alias("n_bytes"), cut(text, "whole", "parts").alias("cut")) \
        .select(id_col, "n_bytes", "cut.*").withColumn("kept_sha256", F.sha2("kept", 256))


def clean_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with the same removed from their texts.  A character of which any byte is
    repeated goes as a whole; null texts stay null, and wholly repeated ones become empty."""
    @F.udf("string", useArrow=True)
    def cut(text, whole, parts):
        if text is None or whole is None and parts is None:
            return text
        raw = text.encode()
        codes = np.frombuffer(raw, np.uint8)
        char = np.cumsum((codes & 0xC0) != 0x80)
        gone = np.zeros(len(codes) + 1, bool)
        gone[char[_removed(raw, whole, parts, length)]] = True
        return codes[~gone[char]].tobytes().decode()

    found = _with_fragments(docs, id_col, text_col, length)
    return found.select(*((cut(F.col("row")[c], "whole", "parts") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))
