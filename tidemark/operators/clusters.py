"""Connected components in a logarithmic number of rounds.

Links are rewired by alternating *large-star* and *small-star* steps: every node
hands its larger (then its smaller) neighbours to the smallest node it knows, until
each component is one star around its smallest node.  A chain of 10,000 links ends
in about a dozen rounds.  Both steps are minimum aggregates, which combine map-side,
and joins on the node.  Each round
is written to the checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("x")).first()
    return row.n, row.x


def component_roots(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Per linked node that is not the smallest of its component: ``node``, ``root``.

    ``edges`` holds one link per row, in either direction and with repeats; the
    ``root`` is the smallest node reachable.  Roots and unlinked nodes get no row.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")) \
        .where("node != root").distinct().checkpoint()
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        wide = both.where("root > node").join(low, "node").select(
            F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct()
        low = wide.groupBy("node").agg(F.min("root").alias("low"))
        links = wide.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root")) \
            .unionByName(low.withColumnRenamed("low", "root")).distinct().checkpoint()
        before, now = now, _state(links)
    return links


def connected_components(df: DataFrame, id_col: str, key_cols) -> DataFrame:
    """Per row: ``cluster_id`` (smallest id in its component) and ``cluster_size``.

    Rows sharing a non-NULL value in any one of ``key_cols`` are linked; links are
    followed transitively.  Rows without keys are clusters of one.  What is aggregated is
    stored before it is joined, so that a key or cluster with many rows can be split.
    """
    def links(key: str) -> DataFrame:
        held = df.where(F.col(key).isNotNull()).select(F.col(id_col).alias("node"), F.col(key).alias("key"))
        return held.join(held.groupBy("key").agg(F.min("node").alias("first")).checkpoint(), "key").select("node", "first")

    checkpoint_root(df.sparkSession)
    roots = component_roots(reduce(DataFrame.unionByName, map(links, key_cols)), "node", "first")
    labels = df.select(F.col(id_col).alias("node")).join(roots, "node", "left") \
        .select("node", F.coalesce("root", "node").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")).checkpoint()
    return labels.join(sizes, "cluster_id").select(F.col("node").alias(id_col), "cluster_id", "cluster_size")
