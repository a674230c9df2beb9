"""Corrections of the rental tables that change keys or delete rows.

References follow by rule: payments move to another rental or lose theirs, stores and
payments follow a renumbered staff member, and rentals block that.  Each job writes new
versions of the tables it changes and returns what it did; run again on its own output
it changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import moment
from ..operators.integrity import follow_key_changes, renumber_keys
from ..session import configure, work_dir
from ..sources.tables import read_tables, write_table
from .rental import current_rentals, unique_payments


def merge_double_rentals(rental: DataFrame, payment: DataFrame, out_dir: str) -> DataFrame:
    """Merge current rentals with the same date, copy and customer into that with the smallest id.

    The one that stays takes the latest return date of the group if it has none; payments move
    to it.  Writes ``rental`` (current rows) and ``payment``; returns one row per removed rental.
    """
    same = ["rental_date", "inventory_id", "customer_id"]
    current = write_table(current_rentals(rental), f"{out_dir}/rental_current")
    groups = write_table(current.groupBy(*same).agg(
        F.min("rental_id").alias("kept_rental_id"), F.max("return_date").alias("_latest"), F.collect_list("rental_id").alias("_ids"))
        .where(F.size("_ids") > 1), f"{out_dir}/double_rentals")
    returned = current.join(groups.select(F.col("kept_rental_id").alias("rental_id"), "_latest"), "rental_id", "left") \
        .withColumn("return_date", F.coalesce("return_date", "_latest"))
    members = groups.select("kept_rental_id", F.explode("_ids").alias("rental_id"))
    removed = members.where("rental_id != kept_rental_id")
    rentals = write_table(returned.select(*current.columns).join(removed, "rental_id", "left_anti").select(*current.columns), f"{out_dir}/rental")
    changes = removed.select(F.col("rental_id").alias("old_id"), F.col("kept_rental_id").alias("new_id"))
    payments = unique_payments(payment)
    write_table(follow_key_changes(payments, "rental_id", changes).drop("changed"), f"{out_dir}/payment")
    moved = payments.join(removed, "rental_id", "left_semi").groupBy("rental_id").agg(F.count("*").alias("moved_payments"))
    kept = rentals.select(F.col("rental_id").alias("kept_rental_id"), "return_date")
    return removed.join(kept, "kept_rental_id").join(moved, "rental_id", "left") \
        .select("rental_id", "kept_rental_id", "return_date", F.coalesce("moved_payments", F.lit(0)).cast("long").alias("moved_payments"))


def purge_rentals(rental: DataFrame, payment: DataFrame, cutoff, out_dir: str) -> DataFrame:
    """Delete all feed rows of rentals returned before ``cutoff``; their payments stay without a
    rental.  Writes ``rental`` and ``payment``; returns one row per deleted rental."""
    gone = write_table(current_rentals(rental, ["return_date"]).where(F.col("return_date") < moment(cutoff)).select("rental_id"),
                       f"{out_dir}/deleted_rentals")
    payments = unique_payments(payment)
    write_table(rental.join(gone, "rental_id", "left_anti").select(*rental.columns), f"{out_dir}/rental")
    changes = gone.select(F.col("rental_id").alias("old_id"), F.lit(None).cast("long").alias("new_id"))
    write_table(follow_key_changes(payments, "rental_id", changes).drop("changed"), f"{out_dir}/payment")
    rows = rental.groupBy("rental_id").agg(F.count("*").alias("removed_rows"))
    detached = payments.groupBy("rental_id").agg(F.count("*").alias("detached_payments"))
    return gone.join(rows, "rental_id").join(detached, "rental_id", "left") \
        .select("rental_id", "removed_rows", F.coalesce("detached_payments", F.lit(0)).cast("long").alias("detached_payments"))


def renumber_staff(db: dict[str, DataFrame], requests: DataFrame, out_dir: str) -> DataFrame:
    """Renumber staff by ``requests`` (old_id, new_id) unless rentals name the old id.

    Payments and managed stores follow.  Writes ``staff``, ``store`` and ``payment``; returns one
    row per staff row: the id before and after, and the rentals, payments and stores concerned.
    """
    naming = db["rental"].groupBy(F.col("staff_id").alias("old_id")).agg(F.count_distinct("rental_id").alias("blocking_rentals"))
    decided = write_table(renumber_keys(db["staff"], "staff_id", requests, naming), f"{out_dir}/staff_requests")
    changes = decided.where("not blocked").select("old_id", "new_id")
    updated = {}
    for table, column, counted in (("staff", "staff_id", None), ("store", "manager_staff_id", "store_id"), ("payment", "staff_id", "payment_id")):
        write_table(follow_key_changes(db[table], column, changes).drop("changed"), f"{out_dir}/{table}")
        if counted:
            updated[table] = db[table].join(changes, F.col(column) == F.col("old_id"), "left_semi").groupBy(F.col(column).alias("staff_id")) \
                .agg(F.count_distinct(counted).alias(f"updated_{table}s"))
    out = db["staff"].select("staff_id").join(decided.withColumnRenamed("old_id", "staff_id"), "staff_id", "left")
    for counts in updated.values():
        out = out.join(counts, "staff_id", "left")
    return out.select("staff_id", F.coalesce("new_id", "staff_id").alias("new_staff_id"), *(
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("blocking_rentals", "updated_payments", "updated_stores")))


def _rentals_and_payments(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    configure(spark)
    return list(read_tables(spark, source_dir, ["rental", "payment"]).values())


def repair_double_recorded_rentals(spark, source_dir):
    """Merge rentals recorded twice under different ids and move their payments."""
    return merge_double_rentals(*_rentals_and_payments(spark, source_dir), work_dir(spark, "repair_double_recorded_rentals"))


def purge_returned_rentals(spark, source_dir, cutoff=dt.datetime(2025, 1, 1)):
    """Delete rentals returned before ``cutoff`` and keep their payments."""
    return purge_rentals(*_rentals_and_payments(spark, source_dir), cutoff, work_dir(spark, "purge_returned_rentals"))
