"""Plan shape: no Python in report plans, one scan per profile, filters and columns pushed to scans."""

import os
import re

import pytest

from tidemark.plans import customer_jobs, rental_jobs

from .conftest import data_root

REPORTS = ["inventory_in_stock", "inventory_held_by_customer", "film_in_stock", "film_not_in_stock",
           "store_inventory_summary", "customer_balance", "rewards_report", "overdue_rentals",
           "store_monthly_revenue", "film_utilization", "top_films_per_store", "sales_by_film_category",
           "sales_by_store", "film_list", "nicer_film_list", "actor_info", "rental_state_as_of",
           "payment_reconciliation", "late_return_rates", "customer_rental_history", "category_monthly_revenue",
           "feed_lateness_profile", "monthly_active_customers"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, source, name):
    plan = plan_text(getattr(rental_jobs, name)(spark, source))
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["profile_nulls", "profile_formats", "profile_ranges", "approx_staging_distinct_values"])
def test_profiles_scan_once(spark, source, name):
    plan = plan_text(getattr(customer_jobs, name)(spark, source))
    assert len(re.findall(r"FileScan parquet|Scan parquet", plan)) == 1


def test_windows_are_partitioned(spark, source):
    for name in REPORTS:
        plan = plan_text(getattr(rental_jobs, name)(spark, source))
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
            assert m.group(1).strip(), f"{name} has a window without partition keys"


def test_date_filter_reaches_payment_scan(spark, source):
    plan = plan_text(rental_jobs.rewards_report(spark, source))
    scan = [line for line in plan.split("\n") if "payment.parquet" in line or "PushedFilters" in line]
    assert any("GreaterThanOrEqual(payment_date" in line for line in scan)


def test_rental_fold_reads_needed_columns_only(spark, source):
    plan = plan_text(rental_jobs.top_films_per_store(spark, source))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    rental = [s for s in schemas if "last_update" in s and "rental_id" in s]
    assert rental and all("return_date" not in s and "staff_id" not in s for s in rental)
