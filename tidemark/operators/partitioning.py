"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's default parallelism when its scan yields
    fewer partitions (for example one large unsplittable file).

    Used before CPU-heavy per-row work such as text cleaning.  Inputs that already
    have at least that many partitions -- the normal case for large tables -- are
    returned unchanged, so no shuffle is added.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
