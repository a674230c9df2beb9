"""Table snapshots, restores and restore verification.

A snapshot is a folder ``<root>/<database>_<label>_<yyyyMMdd_HHmmss>`` holding one
Parquet copy per table and a ``_manifest`` table written last: a snapshot without
a manifest is incomplete and is never restored.  Every snapshot is a full copy;
the label is only a name.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import list_dir, path_exists, path_size_bytes

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("duration_sec", T.DoubleType()),
])


class SnapshotError(RuntimeError):
    """A snapshot or restore could not be completed."""


def snapshot_name(database: str, label: str, now: dt.datetime) -> str:
    return f"{database}_{label}_{now:%Y%m%d_%H%M%S}"


def snapshot_tables(spark: SparkSession, db: dict[str, DataFrame], root: str, database: str, label: str,
                    now: dt.datetime, min_bytes: int = 1024) -> DataFrame:
    """Copy every table of ``db`` into a new snapshot and return its manifest.

    Row counts are taken from the written files (Parquet footers), so the copy is
    read once.  Fails, without writing a manifest, when any copy fails or the
    snapshot is not larger than ``min_bytes``.
    """
    name = snapshot_name(database, label, now)
    base = f"{root.rstrip('/')}/{name}"
    if path_exists(spark, base):
        raise SnapshotError(f"snapshot {name} already exists")
    created = now if now.tzinfo else now.replace(tzinfo=dt.timezone.utc)
    entries = []
    for table, df in db.items():
        start = time.monotonic()
        df.write.mode("errorifexists").parquet(f"{base}/{table}")
        rows = spark.read.parquet(f"{base}/{table}").count()
        entries.append((name, label, created, table, rows, path_size_bytes(spark, f"{base}/{table}"),
                        time.monotonic() - start))
    total = sum(e[5] for e in entries)
    if total <= min_bytes:
        raise SnapshotError(f"snapshot {name} holds {total} bytes, not above {min_bytes}")
    manifest = spark.createDataFrame(entries, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/{MANIFEST}")
    return spark.read.parquet(f"{base}/{MANIFEST}")


def list_snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    """Manifests of all complete snapshots under ``root`` (None when there are none)."""
    paths = [f"{root.rstrip('/')}/{d}/{MANIFEST}" for d in list_dir(spark, root)
             if path_exists(spark, f"{root.rstrip('/')}/{d}/{MANIFEST}")]
    if not paths:
        return None
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*paths)


def restore_snapshot(spark: SparkSession, root: str, target: str, name: str | None = None) -> DataFrame:
    """Restore the newest complete snapshot (or ``name``) into ``target``.

    ``target`` must not exist yet.  Returns one row per table: snapshot,
    table_name, restored_rows.
    """
    manifests = list_snapshots(spark, root)
    if manifests is None:
        raise SnapshotError(f"no snapshot under {root}")
    if name is None:
        newest = manifests.orderBy(F.desc("created_at"), F.desc("snapshot")).select("snapshot").first()
        name = newest.snapshot
    tables = [r.table_name for r in manifests.where(F.col("snapshot") == name).select("table_name").collect()]
    if not tables:
        raise SnapshotError(f"snapshot {name} not found under {root}")
    if path_exists(spark, target):
        raise SnapshotError(f"restore target {target} already exists")
    rows = []
    for table in tables:
        spark.read.parquet(f"{root.rstrip('/')}/{name}/{table}").write.mode("errorifexists") \
            .parquet(f"{target}/{table}")
        rows.append((name, table, spark.read.parquet(f"{target}/{table}").count()))
    return spark.createDataFrame(rows, "snapshot string, table_name string, restored_rows bigint")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows added and removed between two states of a table: each distinct one with
    ``_change``, how many more copies it has ``after``.  NULL equals NULL."""
    signed = after.withColumn("_s", F.lit(1)).unionByName(before.select(*after.columns).withColumn("_s", F.lit(-1)))
    return signed.groupBy(*after.columns).agg(F.sum("_s").alias("_change")).where("_change != 0")


def apply_row_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """The later state from the earlier one and its :func:`row_changes`, repeated rows included."""
    counts = before.withColumn("_change", F.lit(1).cast("long")).unionByName(changes.select(*before.columns, "_change"))
    total = counts.groupBy(*before.columns).agg(F.sum("_change").alias("_n")).where("_n > 0")
    return total.select(*before.columns, F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_copy")).drop("_copy")


def increment_snapshot(spark: SparkSession, db: dict[str, DataFrame], full: str, target: str) -> None:
    """Write what changed in the tables of ``db`` since the full snapshot in folder ``full``.
    Unchanged rows are not written."""
    for table, df in db.items():
        row_changes(spark.read.parquet(f"{full}/{table}"), df).write.mode("errorifexists").parquet(f"{target}/{table}")


def restore_increment(spark: SparkSession, full: str, increment: str, target: str) -> DataFrame:
    """Restore a full snapshot and its increment into the fresh folder ``target``.  Returns per
    table: full_rows, added_rows, removed_rows and restored_rows."""
    if path_exists(spark, target):
        raise SnapshotError(f"restore target {target} already exists")
    out = None
    for table in list_dir(spark, increment):
        before, changes = spark.read.parquet(f"{full}/{table}"), spark.read.parquet(f"{increment}/{table}")
        apply_row_changes(before, changes).write.parquet(f"{target}/{table}")
        counts = [before.agg(F.count("*").alias("full_rows")),
                  changes.agg(*(F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)).alias(name)
                                for n, name in ((F.col("_change"), "added_rows"), (-F.col("_change"), "removed_rows")))),
                  spark.read.parquet(f"{target}/{table}").agg(F.count("*").alias("restored_rows"))]
        row = counts[0].crossJoin(counts[1]).crossJoin(counts[2]).select(F.lit(table).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row DataFrame: counts of both sides and whether they hold the same
    multiset of rows (one shuffle: +1/−1 per row, summed per distinct row)."""
    cols = a.columns
    signed = a.withColumn("_s", F.lit(1)).unionByName(b.select(*cols).withColumn("_s", F.lit(-1)))
    diff = signed.groupBy(*cols).agg(F.sum("_s").alias("_d")).where(F.col("_d") != 0)
    counts = a.agg(F.count("*").alias("source_count")).crossJoin(b.agg(F.count("*").alias("restored_count")))
    differing = diff.agg(F.count("*").alias("_differing"))
    return counts.crossJoin(differing).select(
        "source_count", "restored_count",
        ((F.col("source_count") == F.col("restored_count")) & (F.col("_differing") == 0)).alias("matches"))


def verify_restore(source: dict[str, DataFrame], restored: dict[str, DataFrame]) -> DataFrame:
    """Per table: source and restored row counts and whether the contents match."""
    out = None
    for table, df in source.items():
        r = same_rows(df, restored[table]).select(F.lit(table).alias("table_name"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created (used for scratch restores)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
