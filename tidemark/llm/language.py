"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams by rank.  A text's own
n-grams are ranked the same way and compared with every profile: each n-gram adds the
distance between its two ranks, or the greatest distance if the profile lacks it.  The
language with the smallest sum wins.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: n-grams of 1 to 3 characters, hashed to 16 bits, and how many of them a profile ranks.
LONGEST = 3
RANKS = 400
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case code of every letter, 0 for all other characters."""
    codes = np.zeros(sys.maxunicode + 1, np.uint64)
    for k in range(sys.maxunicode + 1):
        if unicodedata.category(c := chr(k))[0] == "L":
            codes[k] = ord(c.lower()[0])
    return codes


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's hashed n-grams, ascending, and their counts; none without letters.
    Words are runs of letters with a border on either side."""
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), "<u4")]
    letter = codes != 0
    codes = codes[letter | np.r_[True, letter[:-1]]]  # one border between words
    if len(codes) < 2:
        return np.zeros(0, np.uint16), np.zeros(0, np.int64)
    parts, gram = [codes[codes != 0]], codes
    for n in range(2, LONGEST + 1):
        gram = (gram[:-1] << np.uint64(21)) | codes[n - 1:]
        parts.append(gram)
    grams = ((np.concatenate(parts) * _SPREAD) >> np.uint64(48)).astype(np.uint16)
    grams.sort(kind="stable")
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    return grams[starts], np.diff(np.r_[starts, len(grams)])


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, ties to the smaller code."""
    if len(counts) > RANKS:
        low = np.partition(counts, -RANKS)[-RANKS]
        grams, counts = grams[counts >= low], counts[counts >= low]
    return grams[np.lexsort((grams, -counts))][:RANKS]


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """A profile per language, from the n-gram counts of all rows with a language.

    Each batch is counted before the shuffle.  The profiles are ``RANKS`` n-grams a
    language, whatever the size of the table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = batch["lang"].to_pylist(), batch["text"].to_pylist()
            for lang in set(langs):
                found = [ngram_counts(t) for l, t in zip(langs, texts) if l == lang]
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([c for _, c in found])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(counts)],
                                                 names=["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RANKS).collect()
    profiles: dict[str, list] = {}
    for row in sorted(top, key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def predict(docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``prediction`` (``lang``, ``score``).

    The score is 1 less the share of the greatest possible distance.  Texts that are
    null or hold no letter, and all texts if nothing was learned, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.udf("lang string, score double", useArrow=True)
    def identify(text):
        known = shared.value
        own = ranked(*ngram_counts(text or ""))
        if not known or not len(own):
            return UNKNOWN, 0.0
        langs, best = sorted(known), []
        for lang in langs:
            order = np.argsort(known[lang])
            grams = known[lang][order]
            at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
            apart = np.where(grams[at] == own, np.abs(order[at] - np.arange(len(own))), RANKS)
            best.append(int(apart.sum()))
        return langs[int(np.argmin(best))], 1 - min(best) / (RANKS * len(own))

    return docs.withColumn("prediction", identify(F.col(text_col)))
