"""Batch-id keyed sinks and readers for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import committed_attempt, list_dir, write_attempt
from pyspark.sql import functions as F


def batch_writer(path: str, prepare=None):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<id>``.

    ``prepare`` (optional) turns the micro-batch DataFrame into what is written.
    A replayed batch finds its committed attempt and writes nothing again.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df, batch_id) if prepare else df
        write_attempt(out, f"{path}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every committed batch under ``path``, with column ``batch_id``."""
    from pyspark.sql import functions as F

    parts = []
    for name in list_dir(spark, path):
        if name.startswith("batch_id="):
            done = committed_attempt(spark, f"{path}/{name}")
            if done is not None:
                parts.append(done)
    df = spark.read.option("basePath", path).parquet(*parts)
    return df.drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long"))


def table_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` (``<source_dir>/<table>.parquet`` or a folder of parts)."""
    from ..sources.tables import path_exists

    base = source_dir.rstrip("/")
    single = f"{base}/{table}.parquet"
    schema = spark.read.parquet(single).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(single)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if path_exists(spark, single) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(single)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(base)


def run_until_caught_up(writer) -> None:
    """Start a ``DataStreamWriter`` with an available-now trigger and wait for it."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
