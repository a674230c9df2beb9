"""Approximate nearest neighbours: one navigable small-world graph per shard.

Rows are dealt to shards by their id.  In a shard, equal vectors share a node.  Every node
is on the lowest layer of the graph and, with falling probability, on higher ones; on each
layer it is linked to near nodes in different directions.  A shard is stored as one row of
flat arrays.  A search starts from the highest layer, follows links towards the query with
a beam, and the nearest rows of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .rows import stored

#: Links of a node on each layer, and the candidates they are chosen from.
LINKS = 24
CANDIDATES = 64
_INDEX = "shard long, layer int, ids binary, starts binary, nodes binary, vectors binary, links binary, size int"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def layer_links(vectors: np.ndarray) -> np.ndarray:
    """Per node the places of its links, padded with -1.

    Of the nearest nodes, one is linked unless it lies nearer to a node linked already.
    Half of the places are kept for such links, the others for links back.
    """
    n, half = len(vectors), LINKS // 2
    links = np.full((n, LINKS), -1, np.int32)
    k = min(CANDIDATES, n - 1)
    for low in range(0, n, 512):
        rows = np.arange(low, min(low + 512, n))
        away = _distances(vectors[rows], vectors)
        away[np.arange(len(rows)), rows] = np.inf
        near = np.argpartition(away, k - 1, axis=1)[:, :k] if k else np.zeros((len(rows), 0), int)
        apart = np.take_along_axis(away, near, 1)
        order = np.argsort(apart, axis=1)
        near, apart = np.take_along_axis(near, order, 1), np.take_along_axis(apart, order, 1)
        chosen, count = np.zeros(near.shape, bool), np.zeros(len(rows), int)
        between = np.stack([_distances(v, v) for v in vectors[near]]) if k else np.zeros((len(rows), 0, 0))
        for c in range(k):
            fits = ~(chosen & (between[:, c] < apart[:, c, None])).any(1) & (count < half)
            chosen[:, c] = fits
            links[rows[fits], count[fits]] = near[fits, c]
            count += fits
    source, place = np.nonzero(links >= 0)
    target = links[source, place]
    order = np.lexsort((place, target))
    source, target = source[order], target[order]
    turn = np.arange(len(target)) - np.searchsorted(target, target) + half
    links[target[turn < LINKS], turn[turn < LINKS]] = source[turn < LINKS]
    return links


def _build(group: pd.DataFrame) -> pd.DataFrame:
    """The shard's layers, lowest first."""
    group = group.sort_values("id")
    rows = np.array(group["vector"].tolist(), np.float64)
    vectors, node = np.unique(rows, axis=0, return_inverse=True)
    order = np.argsort(node.ravel(), kind="stable")
    starts = np.searchsorted(node.ravel()[order], np.arange(len(vectors) + 1))
    ids = group["id"].to_numpy(np.int64)[order]
    rng = np.random.default_rng(len(vectors))
    height = (-np.log(1 - rng.random(len(vectors))) / np.log(LINKS / 2)).astype(int)
    out, nodes, layer = [], np.arange(len(vectors)), 0
    while layer == 0 or len(nodes):
        out.append((group["shard"].iloc[0], layer, ids.tobytes() if not layer else b"", starts.tobytes() if not layer else b"",
                    nodes.astype(np.int64).tobytes(), vectors.tobytes() if not layer else b"",
                    layer_links(vectors[nodes]).tobytes(), len(nodes)))
        if len(nodes) <= CANDIDATES:
            break
        layer += 1
        nodes = np.flatnonzero(height >= layer)
    return pd.DataFrame(out, columns=[c.split()[0] for c in _INDEX.split(", ")])


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) of the rows that can be compared: not null, not all
    zero, without null, NaN or infinite components.  Of equal ids one row stays."""
    v = F.col(vector_col).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.where(F.col(id_col).isNotNull() & fine).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(v).alias("vector"))


def build_index(rows: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """Write the graphs of all ``rows`` (``id``, ``vector``) in shards of about ``shard_rows``.

    Vectors of different lengths are never in one shard.  One row per shard and layer."""
    sizes = {r.size: r["count"] for r in rows.groupBy(F.size("vector").alias("size")).count().collect()}
    shards = max(1, -(-max(sizes.values(), default=0) // shard_rows))
    shard = F.size("vector").cast("long") * 2**32 + F.pmod(F.xxhash64("id"), F.lit(shards))
    return stored(rows.withColumn("shard", shard).groupBy("shard").applyInPandas(_build, _INDEX), "neighbour-index")


def _step(queries, vectors, links, found, away, width):
    """Follow links from the nearest nodes found until none of the ``width`` nearest is new."""
    n, count = len(vectors), len(queries)
    seen = np.zeros((count, n + 1), bool)
    seen[:, n] = True
    np.put_along_axis(seen, np.where(found < 0, n, found), True, 1)
    done = found < 0
    rows = np.arange(count)
    norms = np.append((vectors * vectors).sum(1), np.inf)
    padded, squares = np.vstack([vectors, np.zeros(vectors.shape[1])]), (queries * queries).sum(1)
    while len(rows):
        at = np.argmin(np.where(done[rows], np.inf, away[rows]), 1)
        more = ~done[rows, at]
        rows, at = rows[more], at[more]
        done[rows, at] = True
        new = links[found[rows, at]]
        new = np.where(new < 0, n, new)
        new = np.where(np.take_along_axis(seen[rows], new, 1), n, new)
        new.sort(1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = n
        seen[rows[:, None], new] = True
        far = norms[new] + squares[rows, None] - 2 * np.einsum("qld,qd->ql", padded[new], queries[rows])
        merged = np.hstack([away[rows], far])
        keep = np.argsort(merged, 1, kind="stable")[:, :width]
        found[rows] = np.take_along_axis(np.hstack([found[rows], new]), keep, 1)
        away[rows] = np.take_along_axis(merged, keep, 1)
        done[rows] = np.take_along_axis(np.hstack([done[rows], new == n]), keep, 1)
    return found, away


def search_shard(layers: list[dict], queries: np.ndarray, width: int) -> np.ndarray:
    """Per query, up to ``width`` near nodes of the lowest layer, nearest first, -1 for none."""
    vectors = layers[0]["vectors"]
    found = None
    for layer in reversed(layers):
        nodes = layer["nodes"]
        if found is None:  # the highest layer starts from a few of its nodes at once
            start = np.arange(min(len(nodes), width))
            found = np.broadcast_to(start, (len(queries), len(start))).copy()
        else:
            found = np.where(found >= 0, np.searchsorted(nodes, found), -1)
        found = np.hstack([found, np.full((len(queries), width - found.shape[1]), -1)])
        own = vectors[nodes]
        away = np.where(found < 0, np.inf, ((own[found] - queries[:, None]) ** 2).sum(2))
        order = np.argsort(away, 1, kind="stable")
        found, away = _step(queries, own, layer["links"], np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1), width)
        found = np.where(np.isfinite(away), nodes[np.minimum(found, len(nodes) - 1)], -1)
    return found


def nearest(queries: DataFrame, index: DataFrame, count: int = 10, width: int = 192, block_rows: int = 512) -> DataFrame:
    """The ``count`` nearest indexed rows of each query (``id``, ``vector``) other than its own id:
    ``query_id``, ``rank`` from 1, ``id``, ``score`` (Euclidean distance).  Ties go to the smaller id.

    Queries are searched in blocks of about ``block_rows``; each block meets each shard once.
    """
    blocks = max(1, -(-queries.count() // block_rows))
    shards = index.where("layer = 0").select(F.col("shard").alias("_shard"), F.shiftright("shard", 32).cast("int").alias("_size"))
    asked = queries.withColumns({"_size": F.size("vector"), "block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")}).join(shards, "_size") \
        .select(F.col("_shard").alias("shard"), "block", "id", "vector")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def run(key, graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "id": [], "score": []}
        if len(graph) and len(block):
            graph, wanted = graph.sort_values("layer"), np.array(block["vector"].tolist(), np.float64)
            layers = [{"nodes": np.frombuffer(r.nodes, np.int64), "links": np.frombuffer(r.links, np.int32).reshape(r.size, LINKS)}
                      for r in graph.itertuples()]
            low = graph.iloc[0]
            layers[0]["vectors"] = vectors = np.frombuffer(low["vectors"]).reshape(low["size"], -1)
            ids, starts = np.frombuffer(low["ids"], np.int64), np.frombuffer(low["starts"], np.int64)
            for own, vector, nodes in zip(block["id"], wanted, search_shard(layers, wanted, width)):
                rows = [(float(np.sqrt(((vectors[n] - vector) ** 2).sum())), i) for n in nodes[nodes >= 0]
                        for i in ids[starts[n]:starts[n + 1]][:count + 1] if i != own]
                for score, i in sorted(rows)[:count]:
                    out["query_id"].append(own)
                    out["id"].append(i)
                    out["score"].append(score)
        return pd.DataFrame(out)

    found = graphs.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")) \
        .applyInPandas(run, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
