"""Quality: kernel ridge regression on document statistics, in random Fourier features.

A text is described by a few statistics (lengths, shares of character classes, repeated
words and lines).  Cosines of random projections approximate a Gaussian kernel over them,
so the kernel regression becomes a linear one.  Each partition sums its part of the normal
equations, and only their fixed-size total reaches the driver.  An isotonic curve turns
the regression's values into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 200
_KINDS = np.zeros(256, np.uint8)  # 0: lower-case letters and bytes of non-ASCII letters
for _kind, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\v\f", b".,;:'\"-()", b"?!", ), 1):
    _KINDS[list(_chars)] = _kind
_KINDS[[c for c in range(33, 127) if not chr(c).isalnum() and not _KINDS[c]]] = 6
STATISTICS = 16


def statistics(text: bytes | None) -> list[float]:
    """Sixteen statistics of a whole text; all defined for the empty text."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    counts = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=7) / max(1, len(text))
    common = Counter(words)
    n = max(1, len(words))
    top = common.most_common(1)[0][1] if words else 0
    ends = sum(count for word, count in common.items() if not word[-1:].isalpha() and word[-1] < 128)
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / n, *counts[1:].tolist(), len(common) / n, top / n,
            ends / n, len(set(lines)) / len(lines), np.log1p(len(lines)), len(max(common, key=len, default=b"")) ** 0.5,
            sum(word[:1].isupper() for word in common) / max(1, len(common))]


def with_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id`` and ``stats``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["id"], stats], names=["id", "stats"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, stats array<double>")


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    values: np.ndarray  # of the regression, rising
    chances: np.ndarray  # of label 1 at these values

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        at = np.clip((stats - self.mean) / self.scale, -5, 5) @ self.directions + self.phases
        return np.c_[np.sqrt(2 / len(self.phases)) * np.cos(at), np.ones(len(stats))]

    def regression(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.regression(stats), self.values, self.chances)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, STATISTICS)


def isotonic(values: np.ndarray, hits: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares of hits by value: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, hit, size in zip(values, hits, sizes):
        pools.append([value, value, hit, size])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, high, hit, size = pools.pop()
            pools[-1][1:] = [high, pools[-1][2] + hit, pools[-1][3] + size]
    edges = np.array([x for low, high, _, _ in pools for x in (low, high)])
    return edges, np.repeat([hit / size for *_, hit, size in pools], 2)


def train(stats: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", width: float = 4.0,
          ridge: float = 1e-3, partitions: int = 32, seed: int = 7) -> Model:
    """Fit on every labelled row of ``stats`` (``id``, ``stats``).

    Rows whose id or label is null are not learned from; without labelled rows every
    score is 0.5.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")) \
        .agg(F.max(label_col).cast("double").alias("label"))
    rows = stats.join(labels, "id").select("stats", "label")
    moments = rows.select(*[F.struct(F.avg(F.get("stats", F.lit(k))), F.stddev_pop(F.get("stats", F.lit(k))))
                            for k in range(STATISTICS)]).first()
    rng = np.random.default_rng(seed)
    mean, scale = np.array([[x or 0.0 for x in m] for m in moments]).T
    model = Model(mean, np.maximum(scale, 1e-6), rng.normal(size=(STATISTICS, FEATURES)) / width,
                  rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch["stats"]))
            total += x.T @ np.c_[x, batch["label"].to_numpy()]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total), pa.list_(pa.float64()))],
                                         names=["place", "part"])

    add = F.reduce(F.collect_list("part"), F.array_repeat(F.lit(0.0), FEATURES + 2),
                   lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    total = rows.repartition(partitions, F.xxhash64("stats")).mapInArrow(sums, "place long, part array<double>") \
        .groupBy("place").agg(add.alias("total")).orderBy("place").limit(FEATURES + 1).collect()
    if not total or not total[-1].total[-2]:
        return model
    equations = np.array([r.total for r in total])
    normal = equations[:, :-1] + ridge * equations[-1, -2] * np.eye(FEATURES + 1) / FEATURES
    model = model._replace(weights=np.linalg.solve(normal, equations[:, -1]))

    def regress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = np.round(np.clip(model.regression(_matrix(batch["stats"])), -1, 2), 3)
            yield pa.RecordBatch.from_arrays([pa.array(value), batch["label"]], names=["value", "label"])

    # values rounded to thousandths between -1 and 2: 3,001 rows at most
    curve = rows.mapInArrow(regress, "value double, label double").groupBy("value") \
        .agg(F.sum("label").alias("hits"), F.count("*").alias("size")).orderBy("value").collect()
    values, chances = isotonic(*(np.array([r[k] for r in curve], float) for k in ("value", "hits", "size")))
    return model._replace(values=values, chances=chances)


def with_scores(stats: DataFrame, model: Model) -> DataFrame:
    """Per row of ``stats``: ``id`` and ``score`` (0 to 1)."""
    shared = stats.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Model(*shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(fitted.scores(_matrix(batch["stats"])))],
                                             names=["id", "score"])

    return stats.mapInArrow(run, "id long, score double")
