"""Encoding to SentencePiece ids and back, with a Viterbi search shared by words.

A text becomes words that each start with the space mark.  The new distinct words of a batch of
texts are sorted, which lists their trie depth-first: a word starts from the forward states of
the characters it shares with the word before.  A state holds the path to its character
as the last piece and the ids so far.

Merge-based (BPE) models allow a piece after another only if merging both together gives
the same two pieces.  Under that rule a single path leads to each character, so a path is
possible or not instead of more or less likely, and the search finds the ids that the
model's own merges give.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordIds, gather, slices

MARK = "▁"
#: Lists of ids decoded together.
ROWS_DECODED = 500
_WORDS = re.compile(" +[^ ]*")
#: Words with their Latin letters and other characters apart, for models whose pieces never join them.
_PARTS = re.compile(" *(?:[A-Za-zÀ-ÖØ-öø-ɏ]+|[^A-Za-zÀ-ÖØ-öø-ɏ ]+)| +")


class _Numbers(dict):
    """The ids of each piece; a character that is none has those of its bytes."""

    def __init__(self, ids: dict[str, int], of_bytes: dict[int, int]):
        super().__init__({piece: (k,) for piece, k in ids.items()})
        self.bytes = of_bytes

    def __missing__(self, piece: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in piece.encode())


class Pieces:
    """The pieces of a BPE model with byte fallback, and the ids of words met so far."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.texts = [model.id_to_piece(k) for k in range(count)]
        plain = [k for k in range(count) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
        self.ids = {self.texts[k]: k for k in plain}
        self.scores = {self.texts[k]: model.get_score(k) for k in plain}
        self.bytes = {int(self.texts[k][3:-1], 16): k for k in range(count) if model.is_byte(k)}
        self.words = _WORDS if any(len(_PARTS.findall(piece.replace(MARK, " "))) > 1 for piece in self.ids) else _PARTS
        self.endings = {piece[k:]: False for piece in self.ids for k in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        raw = [self.texts[k].replace(MARK, " ").encode() for k in range(count)]
        for value, k in self.bytes.items():
            raw[k] = bytes([value])
        self.raw, self.raw_ends = np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw]))
        self.numbers = _Numbers(self.ids, self.bytes)
        self.known = WordIds(self._new_words)
        self.follows = lru_cache(2_000_000)(self._follows)

    def _follows(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from characters ends with these two pieces."""
        scores = self.scores
        if left + right in scores:
            return False
        parts, border = [*left, *right], len(left)
        pairs = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while len(parts) > 2:
            at = pairs.index(max(pairs))
            if at == border - 1:
                return pairs[at] == -np.inf
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = scores.get(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = scores.get(parts[at] + parts[at + 1], -np.inf)
        return True

    def search(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Ids of each of the sorted ``words``."""
        states, last, endings, follows, numbers = [("", ())], "", self.endings, self.follows, self.numbers
        for word in words:
            shared = len(states) - 1
            while last[:shared] != word[:shared]:
                shared -= 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if endings.get(piece) or end - start == 1:
                        before, ids = states[start]
                        if not start or follows(before, piece):
                            states.append((piece, ids + numbers[piece]))
                            break
            last = word
            yield states[-1][1]

    def _new_words(self, words: list[str]) -> list[tuple[int, ...]]:
        ordered = sorted(words)
        found = dict(zip(ordered, self.search([w.replace(" ", MARK) for w in ordered])))
        return [found[w] for w in words]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and where each text's ids end, from 0."""
        return self.known.of([self.words.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids joined in the same way."""
        raw, after = gather(self.raw, self.raw_ends, ids)
        raw, after = raw.tobytes(), after[ends].tolist()
        return [raw[a + 1:b].decode(errors="replace") for a, b in zip(after, after[1:])]


@lru_cache(1)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(docs: DataFrame, model: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text.  Null and empty texts have none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        parts = [_pieces(model).encode([t or "" for t in texts[a:b].to_pylist()]) for a, b in slices(texts)]
        ends = np.cumsum(np.concatenate([[0], *(np.diff(ends) for _, ends in parts)])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint32), *(own for own, _ in parts)]).astype(np.int32))

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def decode(docs: DataFrame, model: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``docs`` with the text of each id list: what was encoded, as the model has no
    normalisation but the space mark, which comes back as a space."""
    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
        values = ids.flatten().to_numpy(zero_copy_only=False)
        rows = range(0, len(ids), ROWS_DECODED)
        return pa.array([t for a in rows for own in [ends[a:a + ROWS_DECODED + 1]] for t in _pieces(model).decode(values[own[0]:own[-1]], own - own[0])],
                        pa.string())

    return docs.withColumn(text_col, text(F.col(ids_col)))
