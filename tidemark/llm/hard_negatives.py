"""Hard negatives: rows of another label that score almost as high as a row of the same label.

A score is the inner product of two vectors of whole numbers.  Each row keeps its norm and its
angles to a few reference directions.  By the triangle inequality, two rows' angles to one
direction bound the angle between the rows, so norms and cosines bound their score.  Only rows
whose bounds overlap the scores looked for are scored.

The table is stored in blocks, and so are the anchors, the rows that negatives are wanted for.
Every block of anchors meets every block of rows.  A task keeps the best rows per anchor over
all its blocks, which raises the scores looked for, and passes on no more than those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import stored
from .vectors import matrix

DIRECTIONS = 8
ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 512
#: Rounding error of an angle near 0 (its cosine has an error of 2**-52), and of a cosine.
ANGLE_ERROR, COSINE_ERROR = 1e-6, 1e-9
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def _blocks(directions: np.ndarray, most: int):
    """Rows as blocks: every column as one list, with the norms and angles of the vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, most):
                rows = batch.slice(first, most)
                vectors = matrix(rows["vector"], rows.num_rows).astype(float)
                norms = np.sqrt((vectors * vectors).sum(1))
                angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1)[:, None], -1, 1))
                columns = [c.flatten() if pa.types.is_list(c.type) else c for c in rows.columns] + [pa.array(norms), pa.array(angles.ravel())]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(c)], c) for c in columns],
                                                 names=[*rows.schema.names, "norm", "angles"])

    return run


def score_bounds(angles: np.ndarray, norms: np.ndarray, own_angles: np.ndarray, own_norm: float) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score that each row can have with an anchor."""
    least = np.abs(angles - own_angles).max(1) - ANGLE_ERROR
    both = angles + own_angles
    most = np.minimum(both, 2 * np.pi - both).min(1) + ANGLE_ERROR
    scale = norms * own_norm
    return (np.cos(np.minimum(most, np.pi)) - COSINE_ERROR) * scale, (np.cos(np.maximum(least, 0)) + COSINE_ERROR) * scale


def _exact(*norms: np.ndarray) -> type:
    """The fastest type that holds every sum of products of vectors with these norms."""
    largest = float(np.prod([n.max(initial=0) for n in norms]))
    return np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64


def _meet(block: dict, asked: dict, best: dict, same: bool, count: int) -> None:
    """Let each anchor of a block keep the rows of another that are among its best."""
    ids, labels, norms = block["id"], block["label"], block["norm"]
    kind = _exact(norms, asked["norm"])
    vectors, anchors = (b["vector"].reshape(len(b["id"]), -1).astype(kind) for b in (block, asked))
    angles, own_angles = (b["angles"].reshape(len(b["id"]), -1) for b in (block, asked))
    lows, highs = (asked[k].reshape(len(anchors), -1) for k in ("low", "high"))
    for k, anchor in enumerate(asked["id"].tolist()):
        if anchor not in best:
            best[anchor] = np.zeros((lows.shape[1], count), np.int64), np.full((lows.shape[1], count), _LOWEST)
        found, scores = best[anchor]
        low, high = np.maximum(lows[k], scores[:, -1]), highs[k]
        open_ = np.flatnonzero(low <= high)
        rows = np.flatnonzero(((labels == asked["label"][k]) == same) & (ids != anchor))
        if not len(open_) or not len(rows):
            continue
        least, most = score_bounds(angles[rows], norms[rows], own_angles[k], asked["norm"][k])
        rows = rows[(most >= low[open_].min()) & (least <= high[open_].max())]
        score = (vectors[rows] @ anchors[k]).astype(np.int64)
        for w in open_:
            fits = (score >= low[w]) & (score <= high[w])
            if fits.any():
                candidates, theirs = np.append(found[w], ids[rows[fits]]), np.append(scores[w], score[fits])
                order = np.lexsort((candidates, -theirs))[:count]
                found[w], scores[w] = candidates[order], theirs[order]


def _search(same: bool, count: int):
    """Per anchor and window of scores the ``count`` best rows of the same or of other labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k in range(batch.num_rows):
                sides = ({name: value.values.to_numpy(zero_copy_only=False) for name, value in batch[side][k].items()} for side in ("block", "asked"))
                _meet(*sides, best, same, count)
        rows = [(anchor, w, i, s) for anchor, (ids, scores) in best.items() for w in range(len(ids))
                for i, s in zip(ids[w].tolist(), scores[w].tolist()) if s > _LOWEST]
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)],
                                         names=["anchor_id", "place", "id", "score"])

    return run


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """Hard negatives of ``anchors``, which are some of ``rows`` (``id``, ``label`` and ``vector``,
    both of whole numbers, see :mod:`.vectors`).  Rows without a label take no part.

    An anchor's positives are the ``positives`` other rows of its label with the highest scores.
    Per anchor and positive, the ``negatives`` highest-scoring rows of other labels are returned
    whose score is from ``least`` to ``most`` percent of the positive's.  Ties go to the smaller id,
    and fewer rows are returned where there are no more.  Ids are unique.  Columns: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    rows, anchors = (x.where("label is not null").select("id", F.col("label").cast("long").alias("label"), "vector") for x in (rows, anchors))
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS).select("vector").collect()
    directions = np.array([r["vector"] for r in chosen] or [[0]], float)
    directions /= np.maximum(np.sqrt((directions * directions).sum(1)), 1)[:, None]
    columns = "id array<long>, label array<long>, vector array<int>"
    blocks = stored(rows.mapInArrow(_blocks(directions, ROWS_PER_BLOCK), f"{columns}, norm array<double>, angles array<double>"), "row-blocks") \
        .select(F.struct("*").alias("block"))
    parts = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))

    def best(asked: DataFrame, same: bool, count: int) -> DataFrame:
        asked = stored(asked.coalesce(parts).mapInArrow(_blocks(directions, ANCHORS_PER_BLOCK), f"{columns}, low array<long>, high array<long>, "
                                                        "norm array<double>, angles array<double>"), "anchor-blocks")
        found = blocks.crossJoin(asked.select(F.struct("*").alias("asked"))) \
            .mapInArrow(_search(same, count), "anchor_id long, place int, id long, score long")
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    any_score = [F.array(F.lit(x)).alias(name) for name, x in (("low", _LOWEST), ("high", _HIGHEST))]
    near = stored(best(anchors.select("*", *any_score), True, positives).select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    share = F.struct("place", F.expr(f"(positive_score * {least} + pmod(-positive_score * {least}, 100)) div 100 as low"),
                     F.expr(f"(positive_score * {most} - pmod(positive_score * {most}, 100)) div 100 as high"))
    nothing = F.array_repeat(F.struct(F.lit(0).alias("place"), F.lit(1).cast("long").alias("low"), F.lit(0).cast("long").alias("high")), positives)
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.slice(F.concat(F.sort_array(F.collect_list(share)), nothing), 1, positives).alias("w"))
    asked = anchors.join(windows, "id").select("id", "label", "vector", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    return best(asked, False, negatives).join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
