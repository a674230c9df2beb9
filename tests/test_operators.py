"""Numbering, latest-row folding, clustering, search and integrity operators."""

import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from tidemark.operators.clusters import connected_components
from tidemark.operators.integrity import apply_updates, check_foreign_key, check_unique, check_values
from tidemark.operators.latest import latest_per_key
from tidemark.operators.search import search_lookup, search_vectors


def test_latest_per_key(spark):
    t = dt.datetime
    df = spark.createDataFrame([(1, t(2024, 1, 1), None), (1, t(2024, 1, 3), "x"), (1, t(2024, 1, 3), "x"),
                                (2, t(2024, 1, 2), "y")], "k long, v timestamp, p string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "v").collect())
    assert got == [(1, t(2024, 1, 3), "x"), (2, t(2024, 1, 2), "y")]


def test_connected_components_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, "a", "b", "c", "d"]), rnd.choice([None, "1", "2", "3", "4", "5"]))
            for i in range(1, 80)]
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        if (a[1] is not None and a[1] == b[1]) or (a[2] is not None and a[2] == b[2]):
            ra, rb = find(a[0]), find(b[0])
            parent[max(ra, rb)] = min(ra, rb)
    want = {r[0]: find(r[0]) for r in rows}
    df = spark.createDataFrame(rows, "id long, e string, p string")
    got = connected_components(df, "id", ["e", "p"]).collect()
    assert {r.id: r.cluster_id for r in got} == want
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert {r.id: r.cluster_size for r in got} == {k: sizes[v] for k, v in want.items()}


def test_search_vectors(spark):
    df = spark.createDataFrame([(1, "The red", "red fox"), (2, "Lighthouse", None)], "id long, t string, d string")
    got = {(r.id, r.lexeme): r.positions for r in search_vectors(df, "id", ["t", "d"]).collect()}
    assert got == {(1, "red"): [2, 3], (1, "fox"): [4], (2, "lighthouse"): [1]}
    hits = [r.id for r in search_lookup(search_vectors(df, "id", ["t", "d"]), "id", ["RED", "fox"]).collect()]
    assert hits == [1]


def test_integrity_checks(spark):
    child = spark.createDataFrame([(1, 10), (2, 11), (3, None), (3, None)], "id long, ref long")
    parent = spark.createDataFrame([(10,)], "pk long")
    fk = [tuple(r) for r in check_foreign_key(child, "c", "ref", parent, "p", "pk", ["id"]).collect()]
    assert fk == [("c", "fk(ref->p.pk)", "2", 11)]
    uq = [tuple(r) for r in check_unique(child, "c", "id").collect()]
    assert uq == [("c", "unique(id)", "3", 2)]
    nn = sorted(tuple(r) for r in check_values(child, "c", ["id"], ["ref"], {
        "positive": ("id", F.col("id") > 1)}).collect())
    assert nn == [("c", "not_null(ref)", "3", None), ("c", "positive", "1", "1")]


def test_apply_updates_stamps_unchanged_rows(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "a", t), (2, "B ", t), (3, None, t)], "id long, email string, last_update timestamp")
    upd = spark.createDataFrame([(1, "a"), (2, "b")], "id long, email string")
    now = dt.datetime(2026, 10, 1)
    got = {r.id: (r.email, r.last_update, r.updated) for r in apply_updates(df, upd, "id", now).collect()}
    assert got == {1: ("a", now, True), 2: ("b", now, True), 3: (None, t, False)}


def test_table_as_of_applies_changes_and_deletes(spark):
    from tidemark.operators.latest import table_as_of

    t = dt.datetime
    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    changes = spark.createDataFrame([
        (1, "a2", "U", t(2024, 1, 2), 1), (2, None, "D", t(2024, 1, 3), 2), (4, "d", "I", t(2024, 1, 4), 3),
        (1, "a3", "U", t(2024, 1, 9), 4), (3, "c2", "U", t(2024, 1, 2), 5), (3, "c3", "U", t(2024, 1, 2), 6)],
        "k long, v string, op string, changed_at timestamp, seq long")
    got = sorted(tuple(r) for r in table_as_of(base, changes, "k", t(2024, 1, 5)).collect())
    assert got == [(1, "a2"), (3, "c3"), (4, "d")]


def test_group_concat(spark):
    from tidemark.functions.text import group_concat, group_concat_distinct

    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None)], "g int, v string")
    got = {r.g: (r.c, r.d) for r in df.groupBy("g").agg(group_concat("v").alias("c"),
                                                         group_concat_distinct("v").alias("d")).collect()}
    assert got == {1: ("a, b, b", "a, b"), 2: (None, None)}


def test_long_chains_join_in_few_rounds(spark):
    n = 10_000
    df = spark.range(n).selectExpr("id", "cast(id div 2 as string) a", "cast((id + 1) div 2 as string) b")
    got = connected_components(df, "id", ["a", "b"])
    assert got.selectExpr("min(cluster_id)", "max(cluster_id)", "min(cluster_size)", "count(*)").first()[:] == (0, 0, n, n)


def test_tasks_get_a_bounded_number_of_keys(spark):
    from tidemark.session import configure

    least = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    configure(spark)
    spark.conf.set(least, "1")
    try:
        keys = spark.range(3_000_000).groupBy("id").count().select(F.spark_partition_id().alias("task"))
        held = [r["count"] for r in keys.groupBy("task").count().collect()]
    finally:
        spark.conf.unset(least)
    assert sum(held) == 3_000_000 and max(held) < 2_000_000


def test_integrity_report_starts_with_more_partitions_for_larger_tables(spark, small_dir, monkeypatch):
    from tidemark import session
    from tidemark.plans.maintenance import integrity_report

    integrity_report(spark, small_dir)
    few = session.shuffle_partitions(spark)
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 1000)
    try:
        integrity_report(spark, small_dir)
        assert session.shuffle_partitions(spark) > few
        spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1")
        session.size_shuffles(spark, 16_000)
        keys = spark.range(3_000_000).groupBy("id").count().select(F.spark_partition_id().alias("task"))
        held = [r["count"] for r in keys.groupBy("task").count().collect()]
        assert sum(held) == 3_000_000 and max(held) < 750_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionNum")
        spark.conf.unset(session.INITIAL_PARTITIONS)
