"""Packing documents into training sequences of a fixed size.

A document's cost grows linearly with its tokens (projections) and quadratically
(attention).  Whole sequences are cut off documents longer than one.  What is left is
assigned in descending order, each to the sequence with the lowest cost so far that has
room for it.  Documents that fit nowhere whole are cut to fill the remaining gaps, so
only the last sequence of a batch is padded.

Tokenising and packing happen where a batch of documents is read: nothing is shuffled,
and memory is bounded by the batch.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordIds, slices

#: Parts of a text that have the same tokens alone: letters before another kind of character,
#: and whatever stands between two spaces.  A part starts with the space before it.
_PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?!\w)| ?[^ ]+| +(?![^ ])")
#: A space between other white space, whose tokens depend on the whole run, and safe places to cut such texts.
_RUN = re.compile(r" (?<=\s )(?:\s|\Z)")
_CUTS = re.compile(r"(?= \S)|(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=\W)")


class WordTokens:
    """Token ids of texts from a byte-level BPE file, each part of a text being encoded once.

    Names of special tokens in a text become these tokens, as the library has it.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = WordIds(lambda new: [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)])

    def parts(self, text: str) -> list[str]:
        if any(name in text for name in self.special):
            return [text]
        return _CUTS.split(text) if _RUN.search(text) else _PARTS.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        ids, ends = self.words.of([self.parts(t) for t in texts])
        return np.split(ids, ends[1:-1])


@lru_cache(1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def pack(sizes: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1e-3) -> list[tuple[int, int, int, int]]:
    """Pieces (document, start, length, sequence) that cover all documents."""
    def cost(length: int) -> float:
        return linear * length + quadratic * length * length

    pieces, used = [], 0
    for k, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            pieces.append((k, start, capacity, used))
            used += 1
    rest = sorted(((size % capacity, k) for k, size in enumerate(sizes) if size % capacity), key=lambda r: (-r[0], r[1]))
    count = -(-sum(size for size, _ in rest) // capacity)
    room, spent = [capacity] * count, [0.0] * count
    open_, waiting = [(0.0, q) for q in range(count)], [[] for _ in range(capacity)]
    over, largest = [], capacity
    for size, k in rest:
        while largest > size:  # documents get smaller: sequences with less room come back
            largest -= 1
            for q in waiting[largest]:
                heappush(open_, (spent[q], q))
        if not open_:
            over.append((size, k))
            continue
        _, q = heappop(open_)
        pieces.append((k, sizes[k] - size, size, used + q))
        room[q] -= size
        spent[q] += cost(size)
        if room[q] >= size:
            heappush(open_, (spent[q], q))
        else:
            waiting[room[q]].append(q)
    gaps = iter(sorted((q for q in range(count) if room[q]), key=lambda q: (spent[q], q)))
    q = None
    for size, k in over:
        while size:
            if q is None or not room[q]:
                q = next(gaps)
            length = min(size, room[q])
            pieces.append((k, sizes[k] - size, length, used + q))
            room[q] -= length
            size -= length
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: id, start, length, ids (binary, little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.  Each
    document ends with ``end_id``; null texts are empty, so they are that id alone.  Pieces
    of one sequence have the offsets 0, the first's length, and so on without gaps.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for batch in (b.slice(low, high - low) for b in batches for low, high in slices(b["text"])):
            found = [np.append(ids, np.uint32(end_id)) for ids in _tokens(tokenizer).encode([t or "" for t in batch["text"].to_pylist()])]
            pieces = sorted(pack([len(ids) for ids in found], capacity), key=lambda p: (p[3], p[0], p[1]))
            doc, start, length, sequence = np.array(pieces, np.int64).reshape(-1, 4).T
            before = np.cumsum(length) - length
            opens = np.r_[True, sequence[1:] != sequence[:-1]]
            offset = before - np.maximum.accumulate(np.where(opens, before, 0))
            ids = [found[k][a:a + n].astype("<u4").tobytes() for k, a, n, _ in pieces]
            sizes = np.array([len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(doc)), *map(pa.array, (start, length)), pa.array(ids, pa.binary()),
                 *map(pa.array, (sizes[doc], first + sequence, offset))],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += int(sequence[-1]) + 1

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
