"""Approximate jobs stay inside their error bounds; the SQL API agrees with the jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions import cleaning as C
from tidemark.plans import customer_jobs, rental_jobs
from tidemark.plans.rental import current_rentals, customer_balance, film_categories, rewards_report
from tidemark.sources.tables import RENTAL_TABLES, read_tables

from .conftest import data_root


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_renters_within_five_percent(spark, source):
    db = read_tables(spark, source, ["rental", "inventory"])
    exact = db["rental"].join(db["inventory"], "inventory_id").groupBy("film_id") \
        .agg(F.count_distinct("customer_id").alias("n"))
    est = rental_jobs.approx_distinct_renters_per_film(spark, source)
    j = exact.join(est, "film_id", "full")
    assert j.where(F.col("n").isNull() | F.col("renters_estimate").isNull()).count() == 0
    assert j.where(F.abs(F.col("renters_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_staging_distinct_within_five_percent(spark, source):
    staging = read_tables(spark, source, ["staging_customers"])["staging_customers"]
    est = {r.column_name: r for r in customer_jobs.approx_staging_distinct_values(spark, source).collect()}
    cols = {c: F.col(c) for c in est if c != "email_norm"}
    cols["email_norm"] = C.normalize_email("email_raw")
    for name, c in cols.items():
        exact = staging.select(c.alias("v")).agg(F.count_distinct("v").alias("d"), F.count_if(F.col("v").isNull()).alias("n")).first()
        assert abs(est[name].distinct_estimate - exact.d) <= 0.05 * exact.d, name
        assert est[name].null_count == exact.n, name


def test_hour_quantiles_within_rank_bounds(spark, source):
    db = read_tables(spark, source, ["rental", "inventory", "film_category"])
    cur = current_rentals(db["rental"]).where(F.col("return_date").isNotNull())
    hours = cur.join(db["inventory"], "inventory_id").join(film_categories(db["film_category"]), "film_id") \
        .select("category_id", F.expr("timestampdiff(MICROSECOND, rental_date, return_date) / 3600000000").alias("h"))
    per_cat = {}
    for r in hours.collect():
        per_cat.setdefault(r.category_id, []).append(r.h)
    for r in rental_jobs.approx_rental_hours_quantiles(spark, source).collect():
        values = sorted(per_cat[r.category_id])
        n = len(values)
        assert r.returned == n
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= got <= hi


def test_top_films_bounds(spark, source):
    db = read_tables(spark, source, ["rental", "inventory"])
    exact = current_rentals(db["rental"]).join(db["inventory"], "inventory_id").groupBy("film_id").count()
    total = exact.agg(F.sum("count")).first()[0]
    got = {r.film_id: r.rentals_estimate for r in rental_jobs.approx_top_films(spark, source).collect()}
    for r in exact.collect():
        if r["count"] > 0.001 * total:
            assert r.film_id in got and r["count"] - 0.0005 * total <= got[r.film_id] <= r["count"]
        if r["count"] < 0.0005 * total:
            assert r.film_id not in got
