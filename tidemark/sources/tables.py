"""Loading the input tables and writing job outputs as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import size_shuffles

#: Tables of the film-rental schema, in dump order.
RENTAL_TABLES = (
    "film", "film_category", "actor", "film_actor", "inventory",
    "store", "staff", "renter", "rental", "payment",
)
#: Tables of the customer-order feed.
FEED_TABLES = ("staging_customers", "city_aliases")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name (``db`` in the jobs)."""
    return {name: read_table(spark, source_dir, name) for name in names}


def read_sized_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """:func:`read_tables` for jobs that shuffle whole tables: their shuffles are sized to
    what the tables hold."""
    size_shuffles(spark, sum(path_size_bytes(spark, f"{source_dir.rstrip('/')}/{name}.parquet") for name in names))
    return read_tables(spark, source_dir, names)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Writes are create-only by default: a job publishes a full refresh by writing a
    new folder, never by deleting an existing one.

    ``schema`` (optional) is enforced first with ``DataFrame.to`` so a table keeps
    its declared column order and types across full refreshes and appends.  Reading
    the written files back cuts the lineage: later stages do not recompute the
    plan, and a lost executor only re-reads files.
    """
    if schema is not None:
        df = df.to(schema)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def path_size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under ``path`` on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small marker file once: written under a temporary name, then renamed.

    Returns False (and changes nothing) when the marker already exists.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if fs.exists(target):
        return False
    import uuid

    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return bool(fs.rename(tmp, target))


def committed_attempt(spark: SparkSession, path: str) -> str | None:
    """The first folder ``<path>/attempt=*`` whose write committed (has ``_SUCCESS``)."""
    for name in list_dir(spark, path):
        if name.startswith("attempt=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return f"{path}/{name}"
    return None


def write_attempt(df: DataFrame, path: str) -> str:
    """Write ``df`` into a new ``<path>/attempt=<id>`` folder unless an attempt already
    committed; returns the committed folder.  A retried or replayed write therefore
    neither duplicates nor deletes output: an unfinished attempt is simply ignored."""
    import uuid

    spark = df.sparkSession
    done = committed_attempt(spark, path)
    if done is not None:
        return done
    target = f"{path}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_text_file(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def with_defaults(df: DataFrame, defaults: dict, schema: T.StructType | None = None) -> DataFrame:
    """Add columns missing from ``df`` with constant defaults (an explicit NULL in an
    existing column stays NULL), then order and type them by ``schema`` if given."""
    from pyspark.sql import functions as F

    missing = {k: F.lit(v) for k, v in defaults.items() if k not in df.columns}
    out = df.withColumns(missing) if missing else df
    return out.to(schema) if schema is not None else out
