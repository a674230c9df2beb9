"""Published versions and incremental snapshots."""

import datetime as dt

import pytest

from tidemark.operators.latest import latest_per_key
from tidemark.plans import customer_jobs, rental_jobs, snapshots
from tidemark.plans.customer_etl import PublishRefused
from tidemark.sources import published


def test_readers_see_whole_runs(spark, tmp_path, small_dir, monkeypatch):
    place, names = str(tmp_path / "place"), ("final_customers", "rejected_records")
    staging, aliases = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("staging_customers", "city_aliases"))
    with pytest.raises(published.NotPublished):
        published.read_published(spark, place, *names)
    first = staging.limit(40).cache()
    customer_jobs.refresh_tables(spark, first, aliases, place)
    early = published.read_published(spark, place, *names)
    assert sum(t.count() for t in early) == 40
    monkeypatch.setattr(customer_jobs.E, "accepted_violations", lambda final: final.limit(1).selectExpr("'broken' as rule_name", "1L as violations"))
    with pytest.raises(PublishRefused):
        customer_jobs.refresh_tables(spark, staging, aliases, place)
    assert sum(t.count() for t in published.read_published(spark, place, *names)) == 40
    monkeypatch.undo()
    for _ in range(2):
        customer_jobs.refresh_tables(spark, staging, aliases, place)
        final, rejected = published.read_published(spark, place, *names)
        assert final.count() + rejected.count() == staging.count()
        assert final.agg({"customer_id": "min"}).first()[0] == 1
    assert sum(t.count() for t in early) == 40  # who began with the first run keeps it


def test_current_rentals_merge_into_the_published_table(spark, tmp_path, small_dir):
    feed = spark.read.parquet(f"{small_dir}/rental.parquet")
    halves = [feed.where("last_update > timestamp_ntz'2025-06-01'"), feed.where("last_update <= timestamp_ntz'2025-07-01'")]
    for k, half in enumerate(halves):
        half.write.parquet(f"{tmp_path}/{k}/rental.parquet")
        for other in rental_jobs.RENTAL_TABLES:
            if other != "rental":
                spark.read.parquet(f"{small_dir}/{other}.parquet").limit(0).write.parquet(f"{tmp_path}/{k}/{other}.parquet")
        table = rental_jobs.current_rentals(spark, f"{tmp_path}/{k}", place=f"{tmp_path}/place")
    assert sorted(map(str, table.collect())) == sorted(map(str, latest_per_key(feed, "rental_id", "last_update").collect()))


def test_increment_restores_repeated_rows(spark, tmp_path):
    schema = "a int, b string, c array<int>"
    before = [(1, "x", [1]), (1, "x", [1]), (1, "x", [1]), (2, None, None), (3, "X", []), (4, "y", [None])]
    after = [(1, "x", [1]), (2, None, None), (2, None, None), (3, "x", []), (4, "y", [None])]
    frames = [spark.createDataFrame(rows, schema) for rows in (before, after)]
    snapshots.snapshot_tables(spark, {"t": frames[0]}, f"{tmp_path}/s", "db", "full", dt.datetime(2026, 1, 1), min_bytes=1)
    full = f"{tmp_path}/s/{snapshots.snapshot_name('db', 'full', dt.datetime(2026, 1, 1))}"
    snapshots.increment_snapshot(spark, {"t": frames[1]}, full, f"{tmp_path}/i")
    assert spark.read.parquet(f"{tmp_path}/i/t").count() == 4  # unchanged rows are left out
    report = snapshots.restore_increment(spark, full, f"{tmp_path}/i", f"{tmp_path}/r").collect()
    assert list(map(tuple, report)) == [("t", 6, 2, 3, 5)]
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/r/t").collect())) == sorted(map(str, frames[1].collect()))
    with pytest.raises(snapshots.SnapshotError):
        snapshots.restore_increment(spark, full, f"{tmp_path}/i", f"{tmp_path}/r")
