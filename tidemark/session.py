"""Session defaults and the shared work folder.

Jobs never invent storage locations of their own: intermediate tables and job
outputs go under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a real cluster), so an executor loss only costs a recomputation
from the last written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session clock, AQE with skew-join splitting
#: and partition coalescing, ANSI arithmetic.  They are applied by
#: :func:`configure` and can be overridden by the cluster's own configuration.
#: AQE merges shuffled partitions up to the advisory size, counted compressed.  Keys
#: take about five bytes a row there but hundreds in a task's hash table, so the default
#: of 64 MB would give one task gigabytes.  The same holds for the files that one task
#: scans and aggregates before a shuffle.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`DEFAULT_CONF` to a running session and return it."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


#: Stored input bytes for each partition that a shuffle starts with.
INPUT_BYTES_PER_PARTITION = 16 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Let shuffles start with partitions in proportion to the input.

    AQE merges small partitions but never splits those of an aggregate, so with a fixed
    number a task's memory would grow with the tables.  The session's own
    ``spark.sql.shuffle.partitions`` is the least number.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(INITIAL_PARTITIONS, str(max(least, -(-input_bytes // INPUT_BYTES_PER_PARTITION))))


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that shuffles start with."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the cluster names none: a machine-local default
    would not survive the loss of the machine that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"
