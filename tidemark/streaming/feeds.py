"""Streaming versions of the rental, payment and staging feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.latest import latest_per_key
from ..plans import customer_etl as E
from ..plans.rental import current_rentals
from ..sources.tables import write_attempt
from .sinks import batch_writer, read_batches, run_until_caught_up

RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update")


def merge_rental_feed(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Keep the current rental table from a streaming feed; returns the table.

    A streaming aggregate keeps, per rental_id, the row with the greatest
    ``last_update`` in the state store; each micro-batch emits the rentals it
    changed, written under ``<root>/changes/batch_id=<id>``.  The current table is
    the newest emitted row per rental (a row older than the stored one changes
    nothing).  Progress and state live in ``<root>/_checkpoint``.
    """
    row = F.struct(*[F.col(c) for c in RENTAL_COLUMNS if c != "rental_id"])
    agg = feed.groupBy("rental_id").agg(F.max_by(row, F.col("last_update")).alias("r"))
    flat = lambda df, _bid: df.select("rental_id", *[F.col("r." + c).alias(c) for c in RENTAL_COLUMNS[1:]])
    run_until_caught_up(agg.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{root}/_checkpoint")
                        .foreachBatch(batch_writer(f"{root}/changes", flat)))
    return current_rental_table(spark, root)


def current_rental_table(spark: SparkSession, root: str) -> DataFrame:
    changes = read_batches(spark, f"{root}/changes")
    return latest_per_key(changes.drop("batch_id"), "rental_id", "last_update").select(*RENTAL_COLUMNS)


def rental_daily_counts(current: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per (store, day): rentals started and rentals whose current row returned that day."""
    cur = current.join(inventory.select("inventory_id", "store_id"), "inventory_id", "left")
    started = cur.groupBy("store_id", F.to_date("rental_date").alias("day")).agg(
        F.count_distinct("rental_id").alias("started")).alias("s")
    returned = cur.where(F.col("return_date").isNotNull()).groupBy(
        "store_id", F.to_date("return_date").alias("day")).agg(
        F.count_distinct("rental_id").alias("returned")).alias("r")
    j = started.join(returned, [F.col("s.store_id").eqNullSafe(F.col("r.store_id")), F.col("s.day") == F.col("r.day")],
                     "full")
    return j.select(
        F.coalesce(F.col("s.store_id"), F.col("r.store_id")).alias("store_id"),
        F.coalesce(F.col("s.day"), F.col("r.day")).alias("day"),
        F.coalesce(F.col("started"), F.lit(0)).alias("started"),
        F.coalesce(F.col("returned"), F.lit(0)).alias("returned"))


def payment_daily_revenue(spark: SparkSession, payments: DataFrame, rental: DataFrame, inventory: DataFrame,
                          root: str) -> DataFrame:
    """Revenue per (store, day) from a payment stream; returns the result table.

    Payments are deduplicated by ``payment_id`` in the state store (no watermark: a
    payment of any age is accepted) and summed per rental and day in a streaming aggregate
    whose updated groups are written per batch.  The store is looked up when the sums are
    read, so a payment is credited as soon as its rental is in the table, in whatever order
    the two arrive.
    """
    agg = payments.dropDuplicates(["payment_id"]).groupBy("rental_id", F.to_date("payment_date").alias("day")).agg(
        F.count("*").alias("payments"), F.sum("amount").alias("revenue"))
    run_until_caught_up(agg.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{root}/_checkpoint")
                        .foreachBatch(batch_writer(f"{root}/changes")))
    latest = read_batches(spark, f"{root}/changes").groupBy("rental_id", "day").agg(
        F.max_by(F.struct("payments", "revenue"), F.col("batch_id")).alias("v"))
    stores = current_rentals(rental, ["inventory_id"]).select("rental_id", "inventory_id") \
        .join(inventory.select("inventory_id", "store_id"), "inventory_id").select("rental_id", "store_id")
    return latest.join(stores, "rental_id", "left").groupBy("store_id", "day").agg(
        F.sum("v.payments").cast("long").alias("payments"), F.sum("v.revenue").cast("decimal(18,2)").alias("revenue"))


def staging_rejects(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Classify arriving staging rows by the field rules and keep per-day counts.

    Each micro-batch appends its quarantined rows (``<root>/quarantine``) and its
    per (load_date, reason) counts (``<root>/counts``); the result sums the counts
    of all batches.  Accepted rows count under reason NULL.
    """
    def classify(df: DataFrame, batch_id: int) -> DataFrame:
        c = E.cleaned_fields(df)
        return c.withColumn("reject_reason", E.reject_reason(duplicates=False)) \
            .withColumn("load_date", F.to_date("loaded_at"))

    def write(df: DataFrame, batch_id: int) -> None:
        c = classify(df, batch_id).persist()
        write_attempt(c.where(F.col("reject_reason").isNotNull()).select(
            "staging_id", "reject_reason", E.raw_record_json().alias("raw_record"), "load_date"),
            f"{root}/quarantine/batch_id={batch_id}")
        write_attempt(c.groupBy("load_date", "reject_reason").agg(F.count("*").alias("row_count")),
                      f"{root}/counts/batch_id={batch_id}")
        c.unpersist()

    run_until_caught_up(staging.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write))
    counts = read_batches(spark, f"{root}/counts")
    return counts.groupBy("load_date", "reject_reason").agg(F.sum("row_count").cast("long").alias("row_count"))


def rental_day_counts_stream(spark: SparkSession, feed: DataFrame, inventory: DataFrame, root: str) -> DataFrame:
    """Per (store, day) counts of rentals started and returned, kept from a streaming feed.

    A streaming aggregate keeps each rental's newest version in the state store and emits the
    rentals that a micro-batch changed; an older or repeated row changes nothing.  A rental
    counts by the newest version emitted, so a later version moves its start and return
    between days and a restart neither loses nor double counts.  The store is looked up when
    the counts are read, so a copy may enter the inventory after its rentals.
    """
    days = F.struct("inventory_id", F.to_date("rental_date").alias("start_day"), F.to_date("return_date").alias("return_day"))
    newest = feed.groupBy("rental_id").agg(F.max_by(days, "last_update").alias("r"), F.max("last_update").alias("last_update"))
    run_until_caught_up(newest.writeStream.outputMode("update")
                        .option("checkpointLocation", f"{root}/_rentals_checkpoint")
                        .foreachBatch(batch_writer(f"{root}/rentals", lambda df, _: df.select("rental_id", "last_update", "r.*"))))
    rentals = latest_per_key(read_batches(spark, f"{root}/rentals").drop("batch_id"), "rental_id", "last_update")
    started = F.struct(F.col("start_day").alias("day"), F.lit(1).alias("started"), F.lit(0).alias("returned"))
    returned = F.struct(F.col("return_day").alias("day"), F.lit(0).alias("started"), F.lit(1).alias("returned"))
    by_copy = rentals.select("inventory_id", F.explode(F.array(started, returned)).alias("e")).select("inventory_id", "e.*") \
        .where("started = 1 or day is not null").groupBy("inventory_id", "day").agg(
            F.sum("started").alias("started"), F.sum("returned").alias("returned"))
    return by_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id", "left").groupBy("store_id", "day").agg(
        F.sum("started").alias("started"), F.sum("returned").alias("returned"))
