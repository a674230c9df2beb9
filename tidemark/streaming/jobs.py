"""Runnable streaming jobs: each takes (spark, source_dir) and returns the maintained result.

``root`` is the folder that holds a job's offsets, state and results.  A call with the
root of an earlier one continues where that stopped; without one a new folder is used.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..session import configure, work_dir
from ..sources.tables import read_table
from . import deliveries, feeds
from .sinks import table_stream

#: State store used unless the cluster configured one: the payment and rental
#: streams keep one entry per payment or rental forever (arrivals of any age are
#: accepted), which belongs on disk, not on the executor heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def _configure_streams(spark: SparkSession) -> None:
    configure(spark)
    current = spark.conf.get(_STATE_STORE_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE_KEY, STATE_STORE)



def rental_feed_stream_merge(spark: SparkSession, source_dir: str, root: str | None = None):
    """Keep the current rental table from the rental feed read as a stream."""
    _configure_streams(spark)
    return feeds.merge_rental_feed(spark, table_stream(spark, source_dir, "rental"),
                                   root or work_dir(spark, "rental_feed_stream_merge"))


def rental_stream_daily_counts(spark: SparkSession, source_dir: str, root: str | None = None):
    """Keep per-store daily counts of rentals started and returned from the feed stream."""
    _configure_streams(spark)
    return feeds.rental_day_counts_stream(spark, table_stream(spark, source_dir, "rental"),
                                          read_table(spark, source_dir, "inventory"),
                                          root or work_dir(spark, "rental_stream_daily_counts"))


def payment_stream_daily_revenue(spark: SparkSession, source_dir: str, root: str | None = None):
    """Keep revenue per store and day from payments read as a stream."""
    _configure_streams(spark)
    return feeds.payment_daily_revenue(
        spark, table_stream(spark, source_dir, "payment"), read_table(spark, source_dir, "rental"),
        read_table(spark, source_dir, "inventory"), root or work_dir(spark, "payment_stream_daily_revenue"))


def staging_stream_rejects(spark: SparkSession, source_dir: str, root: str | None = None):
    """Classify arriving staging rows and keep per-day counts of field-rule rejections."""
    _configure_streams(spark)
    return feeds.staging_rejects(spark, table_stream(spark, source_dir, "staging_customers"),
                                 root or work_dir(spark, "staging_stream_rejects"))


def customer_upsert_merge(spark: SparkSession, source_dir: str, root: str | None = None):
    """Merge staging deliveries file by file into the customer table, resumable after stops."""
    _configure_streams(spark)
    return deliveries.upsert_deliveries(
        spark, read_table(spark, source_dir, "staging_customers"), read_table(spark, source_dir, "city_aliases"),
        root or work_dir(spark, "customer_upsert_merge"))
