"""Streams survive restarts; snapshots restore and verify."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.plans.rental import current_rentals
from tidemark.plans.snapshots import SnapshotError, restore_snapshot, snapshot_tables, verify_restore
from tidemark.streaming.deliveries import upsert_deliveries
from tidemark.streaming.feeds import merge_rental_feed
from tidemark.plans import customer_etl as E



def test_rental_merge_across_restarts(spark, tmp_path, medium_dir):
    rental = spark.read.parquet(os.path.join(medium_dir, "rental.parquet"))
    feed_dir = tmp_path / "feed"
    # deliver the feed as three files, newest rows first, and restart after each
    parts = rental.withColumn("_p", F.when(F.year("last_update") >= 2026, 0)
                              .when(F.year("last_update") == 2025, 1).otherwise(2))
    root = str(tmp_path / "state")
    for p in range(3):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(str(feed_dir / f"d{p}"))
        stream = spark.readStream.schema(rental.schema).parquet(str(feed_dir / "*"))
        got = merge_rental_feed(spark, stream, root)
    want = current_rentals(rental)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_delivery_upsert_resumes(spark, tmp_path, small_dir):
    staging = spark.read.parquet(os.path.join(small_dir, "staging_customers.parquet"))
    aliases = spark.read.parquet(os.path.join(small_dir, "city_aliases.parquet"))
    root = str(tmp_path / "upsert")
    upsert_deliveries(spark, staging, aliases, root, stop_after=2)
    upsert_deliveries(spark, staging, aliases, root, stop_after=1)
    got = upsert_deliveries(spark, staging, aliases, root)
    full = E.run_customer_etl(staging, aliases, str(tmp_path / "batch"), dt.datetime(2026, 1, 1))["final_customers"]
    cols = [c for c in got.columns if c not in ("customer_id", "loaded_at")]
    assert got.select(cols).exceptAll(full.select(cols)).count() == 0
    assert full.select(cols).exceptAll(got.select(cols)).count() == 0


def test_delivery_upsert_takes_files_that_arrive_later(spark, tmp_path, small_dir):
    staging = spark.read.parquet(os.path.join(small_dir, "staging_customers.parquet"))
    aliases = spark.read.parquet(os.path.join(small_dir, "city_aliases.parquet"))
    files = [r.source_file for r in staging.groupBy("source_file").agg(F.min("loaded_at").alias("t")).orderBy("t", "source_file").collect()]
    # a file made up for the test that holds no row with both an email and a phone
    bare = staging.limit(3).withColumns({"source_file": F.lit("bare.csv"), "email_raw": F.lit(None).cast("string"),
                                         "staging_id": F.col("staging_id") + 10**9})
    root, cols = str(tmp_path / "late"), None
    for part in (bare, staging.where(F.col("source_file").isin(files[:3])).unionByName(bare), staging.unionByName(bare)):
        got = upsert_deliveries(spark, part, aliases, root, fold_after=4)
        full = E.run_customer_etl(part, aliases, str(tmp_path / f"batch{part.count()}"), dt.datetime(2026, 1, 1))["final_customers"]
        cols = [c for c in got.columns if c not in ("customer_id", "loaded_at")]
        assert got.select(cols).exceptAll(full.select(cols)).count() == 0
        assert full.select(cols).exceptAll(got.select(cols)).count() == 0


def test_delivery_upsert_takes_rows_of_known_files_whatever_their_load_time(spark, tmp_path, small_dir):
    staging = spark.read.parquet(os.path.join(small_dir, "staging_customers.parquet"))
    aliases = spark.read.parquet(os.path.join(small_dir, "city_aliases.parquet"))
    # load times made up for the test: the second half arrives with none, an earlier or an equal one
    late, time = F.col("staging_id") % 2 == 1, F.lit(dt.datetime(2026, 1, 1))
    staging = staging.withColumn("loaded_at", F.when(~late, time).when(F.col("staging_id") % 3 == 0, time)
                                 .when(F.col("staging_id") % 3 == 1, time - F.expr("interval 1 day")))
    root = str(tmp_path / "known")
    upsert_deliveries(spark, staging.where(~late), aliases, root)
    got = upsert_deliveries(spark, staging, aliases, root)
    full = E.run_customer_etl(staging, aliases, str(tmp_path / "batch"), dt.datetime(2026, 1, 1))["final_customers"]
    cols = [c for c in got.columns if c not in ("customer_id", "loaded_at")]
    assert got.select(cols).exceptAll(full.select(cols)).count() == 0
    assert full.select(cols).exceptAll(got.select(cols)).count() == 0
    commits = os.listdir(f"{root}/_commits")
    upsert_deliveries(spark, staging, aliases, root)
    assert os.listdir(f"{root}/_commits") == commits


def test_payments_are_credited_when_their_rental_arrives(spark, tmp_path):
    from tidemark.streaming.feeds import payment_daily_revenue

    day = dt.datetime(2026, 1, 2, 10)
    spark.createDataFrame([(1, 10, 5, day), (2, 11, 7, day)], "payment_id long, rental_id long, amount int, payment_date timestamp_ntz") \
        .withColumn("amount", F.col("amount").cast("decimal(5,2)")).write.parquet(str(tmp_path / "in"))
    inventory = spark.createDataFrame([(100, 3)], "inventory_id long, store_id long")
    rental = spark.createDataFrame([(10, 100, day), (11, 100, day)], "rental_id long, inventory_id long, last_update timestamp_ntz")

    def run(known):
        stream = spark.readStream.schema(spark.read.parquet(str(tmp_path / "in")).schema).parquet(str(tmp_path / "in"))
        out = payment_daily_revenue(spark, stream, known, inventory, str(tmp_path / "root"))
        return sorted(((r.store_id, r.payments, int(r.revenue)) for r in out.collect()), key=str)

    assert run(rental.where("rental_id = 10")) == [(3, 1, 5), (None, 1, 7)]
    assert run(rental) == [(3, 2, 12)]


def test_snapshot_restore_verify(spark, tmp_path, small_dir):
    db = {t: spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("renter", "payment")}
    root = str(tmp_path / "snaps")
    with pytest.raises(SnapshotError):
        restore_snapshot(spark, root, str(tmp_path / "r0"))
    snapshot_tables(spark, db, root, "rental", "full", dt.datetime(2026, 9, 30))
    snapshot_tables(spark, {"renter": db["renter"], "payment": db["payment"].limit(3)}, root, "rental", "daily",
                    dt.datetime(2026, 10, 1))
    out = {r.table_name: r.restored_rows for r in restore_snapshot(spark, root, str(tmp_path / "r1")).collect()}
    assert out == {"renter": db["renter"].count(), "payment": 3}
    restored = {t: spark.read.parquet(str(tmp_path / "r1" / t)) for t in db}
    res = {r.table_name: r.matches for r in verify_restore(db, restored).collect()}
    assert res == {"renter": True, "payment": False}
    with pytest.raises(SnapshotError):
        snapshot_tables(spark, {"renter": db["renter"].limit(0)}, root, "rental", "tiny", dt.datetime(2026, 10, 2),
                        min_bytes=10_000_000)


def test_payment_stream_counts_repeats_once_across_restarts(spark, tmp_path, medium_dir):
    from tidemark.streaming.feeds import payment_daily_revenue

    payment = spark.read.parquet(os.path.join(medium_dir, "payment.parquet"))
    rental = spark.read.parquet(os.path.join(medium_dir, "rental.parquet"))
    inventory = spark.read.parquet(os.path.join(medium_dir, "inventory.parquet"))
    feed = tmp_path / "payments"
    root = str(tmp_path / "rev")
    # the second delivery repeats part of the first; each delivery is consumed by a fresh run
    first = payment.where(F.col("payment_id") % 2 == 0)
    second = payment.where((F.col("payment_id") % 2 == 1) | (F.col("payment_id") % 4 == 0))
    for n, part in enumerate((first, second)):
        part.coalesce(1).write.parquet(str(feed / f"d{n}"))
        got = payment_daily_revenue(spark, spark.readStream.schema(payment.schema).parquet(str(feed / "*")),
                                    rental, inventory, root)
    pay = payment.dropDuplicates(["payment_id"])
    cur = current_rentals(rental, ["inventory_id"])
    want = pay.join(cur, "rental_id", "left").join(inventory.select("inventory_id", "store_id"), "inventory_id", "left") \
        .groupBy("store_id", F.to_date("payment_date").alias("day")) \
        .agg(F.count("*").alias("payments"), F.sum("amount").cast("decimal(18,2)").alias("revenue"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_staging_stream_counts_every_row_once(spark, tmp_path, medium_dir):
    from tidemark.streaming.feeds import staging_rejects

    staging = spark.read.parquet(os.path.join(medium_dir, "staging_customers.parquet"))
    feed = tmp_path / "staging"
    root = str(tmp_path / "rej")
    for n in range(3):
        staging.where(F.col("staging_id") % 3 == n).coalesce(1).write.parquet(str(feed / f"d{n}"))
        got = staging_rejects(spark, spark.readStream.schema(staging.schema).parquet(str(feed / "*")), root)
    assert got.agg(F.sum("row_count")).first()[0] == staging.count()
    cands = E.cleaned_fields(staging).withColumn("r", E.reject_reason(duplicates=False))
    want = cands.groupBy(F.to_date("loaded_at").alias("load_date"), F.col("r").alias("reject_reason")) \
        .agg(F.count("*").alias("row_count"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_stream_across_restarts_out_of_order(spark, tmp_path, medium_dir):
    from tidemark.streaming.feeds import rental_day_counts_stream, rental_daily_counts

    rental = spark.read.parquet(os.path.join(medium_dir, "rental.parquet"))
    inventory = spark.read.parquet(os.path.join(medium_dir, "inventory.parquet"))
    feed = tmp_path / "feed"
    root = str(tmp_path / "counts")
    # newest versions first, then the open (older) versions, then everything again as repeats
    newest = rental.where(F.col("return_date").isNotNull())
    older = rental.where(F.col("return_date").isNull())
    for n, part in enumerate((newest, older, rental.sample(0.3, seed=1))):
        part.coalesce(1).write.parquet(str(feed / f"d{n}"))
        got = rental_day_counts_stream(spark, spark.readStream.schema(rental.schema).parquet(str(feed / "*")),
                                       inventory, root)
    want = rental_daily_counts(current_rentals(rental), inventory)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_know_copies_registered_after_their_rentals(spark, tmp_path):
    from tidemark.streaming.feeds import rental_day_counts_stream

    at = dt.datetime(2026, 3, 1, 12)
    schema = "rental_id long, rental_date timestamp, inventory_id long, customer_id long, return_date timestamp, staff_id long, last_update timestamp"
    copies = spark.createDataFrame([(1, 5)], "inventory_id long, store_id long")

    def count(name, rows, inventory):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "feed" / name))
        feed = spark.readStream.schema(schema).parquet(str(tmp_path / "feed" / "*"))
        return {tuple(r) for r in rental_day_counts_stream(spark, feed, inventory, str(tmp_path / "counts")).collect()}

    day, next_day = at.date(), at.date() + dt.timedelta(days=1)
    first = [(10, at, 1, 1, None, 1, at), (11, at, 2, 1, None, 1, at)]
    assert count("a", first, copies) == {(5, day, 1, 0), (None, day, 1, 0)}
    back = at + dt.timedelta(days=1)
    later = copies.union(spark.createDataFrame([(2, 5)], copies.schema))
    assert count("b", [(10, at, 1, 1, back, 1, back)], later) == {(5, day, 2, 0), (5, next_day, 0, 1)}
