"""Latest row per key: folding a versioned feed into its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import moment as literal


def latest_per_key(df: DataFrame, key, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` value.

    Written as an aggregate (``max_by`` over the whole row) rather than a
    ``row_number`` window, so Spark combines map-side before the shuffle: a hot
    key costs one partial row per task instead of all its rows in one task.
    Rows that tie on (key, version) must be exact copies for the result to be
    deterministic, which is what a feed of written states guarantees.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.max_by(row, F.col(version)).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in others]).select(*df.columns)


def upsert_latest(current: DataFrame | None, updates: DataFrame, key, version: str) -> DataFrame:
    """Merge ``updates`` into ``current``: per key the row with the newer version wins."""
    merged = updates if current is None else current.unionByName(updates)
    return latest_per_key(merged, key, version)


def as_of(df: DataFrame, key, version: str, moment) -> DataFrame:
    """The state of a versioned feed at ``moment``: rows written later are ignored."""
    return latest_per_key(df.where(F.col(version) <= literal(moment)), key, version)


def table_as_of(base: DataFrame, changes: DataFrame, key, moment, time_col: str = "changed_at",
                seq_col: str = "seq", op_col: str = "op", delete_op: str = "D") -> DataFrame:
    """Rebuild a table at ``moment`` from a base snapshot and a change table.

    ``changes`` has the table's columns plus ``op_col`` (insert/update/delete),
    ``time_col`` and ``seq_col``.  Changes up to ``moment`` are applied over the
    base: per key the latest change by (time, sequence) wins, and a key whose
    latest change is a delete is dropped.  Base rows rank before every change.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = base.columns
    b = base.select(*cols, F.lit(None).cast("string").alias("_op"),
                    F.lit(None).cast(changes.schema[time_col].dataType).alias("_t"),
                    F.lit(None).cast("long").alias("_s"))
    c = changes.where(F.col(time_col) <= literal(moment)).select(
        *cols, F.col(op_col).alias("_op"), F.col(time_col).alias("_t"), F.col(seq_col).cast("long").alias("_s"))
    rank = F.struct(F.col("_t").isNotNull(), F.col("_t"), F.col("_s"))
    row = F.struct(*[F.col(x) for x in cols if x not in keys], F.col("_op"))
    latest = b.unionByName(c).groupBy(*keys).agg(F.max_by(row, rank).alias("_r"))
    out = latest.where(F.coalesce(F.col("_r._op"), F.lit("")) != delete_op)
    return out.select(*keys, *[F.col("_r." + x).alias(x) for x in cols if x not in keys]).select(*cols)
