"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes.

A text is the set of its hashed character n-grams.  Every n-gram gets the log ratio of
its frequencies in toxic and in clean texts, and a logistic regression is fitted on the
scaled features.  Folding the ratio into the weights leaves one number per n-gram, so
scoring a text is one pass over its characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the n-grams, and their lengths in bytes.
BUCKET_BITS = 20
LENGTHS = (4, 6, 8)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of the lower-cased text's n-grams (UTF-8, padded with spaces), by length."""
    chars = np.frombuffer(f" {text or ''} ".lower().encode(errors="replace"), np.uint8).astype(np.uint64)
    gram = chars
    for n in range(2, max(LENGTHS) + 1):
        gram = (gram[:-1] << np.uint64(8)) | chars[n - 1:]
        if n in LENGTHS:
            yield (((gram + np.uint64(n)) * _SPREAD) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def ngrams(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's n-grams."""
    return np.unique(np.concatenate(list(_buckets(text))))


def fit(features: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, rounds: int = 100, ridge: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights per n-gram, and the intercept, of a logistic regression on scaled n-grams.

    ``features`` are each text's n-grams as places in ``ratio``.  Both labels weigh the
    same in all."""
    owner, columns = np.repeat(np.arange(len(features)), [len(f) for f in features]), np.concatenate(features)
    values, share = ratio[columns], np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    at, mean, square = np.zeros(len(ratio) + 1), 0.0, 0.0
    for k in range(1, rounds + 1):
        score = np.bincount(owner, values * at[columns], len(features)) + at[-1]
        error = share * (1 / (1 + np.exp(-score)) - toxic)
        slope = np.append(np.bincount(columns, values * error[owner], len(ratio)) + ridge * at[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at -= 0.02 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-6)
    return at[:-1] * ratio, float(at[-1])


def score(text: str | None, weights: np.ndarray, bias: float) -> float:
    """Probability of label 1; an empty text has the score of its padding alone."""
    telling = [b[weights[b] != 0] for b in _buckets(text)]
    total = float(weights[np.unique(np.concatenate(telling))].sum(dtype=np.float64)) + bias
    return float(1 / (1 + np.exp(-total)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_rows: int = 6000) -> tuple[np.ndarray, float]:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds the ids and labels (0 or 1) to learn from.  The sample's ids are few
    enough to broadcast, so finding its texts shuffles nothing.  Their n-grams are counted
    by Spark, and only those that tell the labels apart reach the driver.  Rows whose id or
    label is null are not learned from; without both labels every score is the only label.
    """
    sample = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col) \
        .agg(F.max(label_col).cast("double").alias("_label")).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col).select("text", "_label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts with each n-gram by label; bucket -1 counts all texts."""
        found = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["_label"].to_pylist()):
                found[int(label), ngrams(text.as_py())] += 1
                found[int(label), -1] += 1
        at = np.flatnonzero(found.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.where(at >> BUCKET_BITS, -1, at)), pa.array(found[0, at]), pa.array(found[1, at])],
                                         names=["bucket", "clean", "toxic"])

    counts = texts.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    weights, all_ = np.zeros(1 << BUCKET_BITS, np.float32), counts.where("bucket = -1").first()
    if not all_ or not all_.clean or not all_.toxic:
        return weights, 10.0 if all_ and all_.toxic else -10.0
    hits, rest = F.col("toxic") + 0.5, F.col("clean") + 0.5
    ratio = F.log(hits / (all_.toxic + 1)) - F.log(rest / (all_.clean + 1))
    # n-grams whose log ratio is more than three standard errors from zero; there are 2**BUCKET_BITS at most
    telling = counts.where("bucket >= 0").select("bucket", ratio.alias("ratio"), (3 * F.sqrt(1 / hits + 1 / rest)).alias("error")) \
        .where("abs(ratio) > error").orderBy("bucket").select("bucket", "ratio").toPandas()
    used = telling["bucket"].to_numpy()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(used, ngrams(t.as_py()))).astype(np.int32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch["_label"]], names=["grams", "label"])

    rows = texts.mapInArrow(pick, "grams binary, label double").collect()
    weights[used], bias = fit([np.frombuffer(r.grams, np.int32) for r in rows], np.array([r.label for r in rows]), telling["ratio"].to_numpy())
    return weights, bias


def with_scores(docs: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a toxicity score between 0 and 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.udf("double", useArrow=True)
    def scored(text):
        return score(text, *shared.value)

    return docs.withColumn(score_col, scored(F.col(text_col)))
