"""Runnable rental reports: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the rental tables as Parquet.  Parameters carry the values
the reports are normally run with and can be overridden by callers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import configure, work_dir
from ..sources.tables import RENTAL_TABLES, read_sized_tables, write_table
from ..sources.published import new_version, publish, published_version, read_published
from ..operators.latest import as_of as state_as_of, upsert_latest
from . import rental as R, timelines


def _db(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    configure(spark)
    return read_sized_tables(spark, source_dir, RENTAL_TABLES)


def inventory_in_stock(spark, source_dir):
    """Whether each copy is on the shelf (never rented, or every current rental returned)."""
    db = _db(spark, source_dir)
    return R.inventory_in_stock(db["inventory"], db["rental"])


def inventory_held_by_customer(spark, source_dir):
    """For each copy that is out, the customer and rental holding it."""
    db = _db(spark, source_dir)
    return R.inventory_held_by_customer(db["inventory"], db["rental"])


def film_in_stock(spark, source_dir):
    """Copies of each film at each store that are on the shelf."""
    db = _db(spark, source_dir)
    return R.film_in_stock(db["inventory"], db["rental"])


def film_not_in_stock(spark, source_dir):
    """Copies of each film at each store that are rented out."""
    db = _db(spark, source_dir)
    return R.film_not_in_stock(db["inventory"], db["rental"])


def store_inventory_summary(spark, source_dir):
    """Copies, films and copies out per store."""
    db = _db(spark, source_dir)
    return R.store_inventory_summary(db["inventory"], db["rental"])


def customer_balance(spark, source_dir, at=dt.datetime(2026, 1, 1)):
    """Each renter's balance at ``at``: rental fees plus late fees minus payments."""
    db = _db(spark, source_dir)
    return R.customer_balance(db["renter"], db["rental"], db["inventory"], db["film"], db["payment"], at)


def rewards_report(spark, source_dir, as_of=dt.date(2026, 6, 15), min_purchases=2, min_amount="10.00"):
    """Renters whose payment count and sum in the month three months back exceed thresholds."""
    db = _db(spark, source_dir)
    return R.rewards_report(db["payment"], db["renter"], as_of, min_purchases, min_amount)


def overdue_rentals(spark, source_dir, at=dt.datetime(2026, 9, 1)):
    """Rentals still out past their allowed duration at ``at``."""
    db = _db(spark, source_dir)
    return R.overdue_rentals(db["rental"], db["inventory"], db["film"], at)


def store_monthly_revenue(spark, source_dir):
    """Revenue, payments and paying customers per store and month."""
    db = _db(spark, source_dir)
    return R.store_monthly_revenue(db["payment"], db["rental"], db["inventory"])


def film_utilization(spark, source_dir):
    """Copies, rentals, renters and rentals per copy for every film."""
    db = _db(spark, source_dir)
    return R.film_utilization(db["film"], db["inventory"], db["rental"])


def top_films_per_store(spark, source_dir):
    """The ten most rented films at each store."""
    db = _db(spark, source_dir)
    return R.top_films_per_store(db["rental"], db["inventory"])


def sales_by_film_category(spark, source_dir):
    """Total payments per film category."""
    db = _db(spark, source_dir)
    return R.sales_by_film_category(db["payment"], db["rental"], db["inventory"], db["film"], db["film_category"])


def sales_by_store(spark, source_dir):
    """Total payments per store owning the rented copy, with its place and manager."""
    db = _db(spark, source_dir)
    return R.sales_by_store(db["payment"], db["rental"], db["inventory"], db["store"], db["staff"])


def film_list(spark, source_dir):
    """Catalogue listing per film and category with price, rating and cast."""
    db = _db(spark, source_dir)
    return R.film_list(db["film"], db["film_category"], db["film_actor"], db["actor"])


def nicer_film_list(spark, source_dir):
    """Catalogue listing with capitalised cast names joined without a space."""
    db = _db(spark, source_dir)
    return R.nicer_film_list(db["film"], db["film_category"], db["film_actor"], db["actor"])


def actor_info(spark, source_dir):
    """Per actor, their films grouped by category as one text."""
    db = _db(spark, source_dir)
    return R.actor_info(db["actor"], db["film_actor"], db["film"], db["film_category"])


def current_rentals(spark, source_dir, place=None):
    """Merge the feed into the current rental table published at ``place`` and return it.

    The newest version of each rental stays, so feeds may overlap and arrive in any order.
    Without a ``place`` the table starts empty in a fresh folder."""
    feed = _db(spark, source_dir)["rental"]
    place = place or work_dir(spark, "current_rentals")
    known = read_published(spark, place, "rental_current")[0] if published_version(spark, place) else None
    version = new_version(place)
    table = write_table(upsert_latest(known, feed, "rental_id", "last_update"), f"{version}/rental_current")
    publish(spark, place, version)
    return table


def film_stockouts(spark, source_dir, start=dt.datetime(2024, 1, 1), end=dt.datetime(2026, 10, 1)):
    """How often and how long no copy of a film was on a store's shelf, to decide what to buy."""
    db = _db(spark, source_dir)
    return timelines.film_stockouts(db["rental"], db["inventory"], start, end)


def customer_account_statement(spark, source_dir):
    """Each renter's rentals and payments by date, with the balance after each."""
    db = _db(spark, source_dir)
    return timelines.account_statement(db["renter"], db["rental"], db["inventory"], db["film"], db["payment"])


def rental_state_as_of(spark, source_dir, as_of=dt.datetime(2025, 6, 30, 23, 59, 59, 999999)):
    """The rental table as it stood at ``as_of``, rebuilt from the feed."""
    db = _db(spark, source_dir)
    return state_as_of(db["rental"], "rental_id", "last_update", as_of)


def payment_reconciliation(spark, source_dir):
    """Payments and rentals that disagree: orphans, unpaid rentals, mismatches, early payments."""
    db = _db(spark, source_dir)
    return R.payment_reconciliation(db["payment"], db["rental"])


def late_return_rates(spark, source_dir):
    """Share of returned rentals that came back late, per store and month."""
    db = _db(spark, source_dir)
    return R.late_return_rates(db["rental"], db["inventory"], db["film"])


def customer_rental_history(spark, source_dir):
    """Per renter: rentals, first and last rental, payments and favourite category."""
    db = _db(spark, source_dir)
    return R.customer_rental_history(db["renter"], db["rental"], db["inventory"], db["film_category"], db["payment"])


def category_monthly_revenue(spark, source_dir):
    """Payments per category and month and their share of the month."""
    db = _db(spark, source_dir)
    return R.category_monthly_revenue(db["payment"], db["rental"], db["inventory"], db["film_category"])


def feed_lateness_profile(spark, source_dir):
    """How late rental feed rows are written after their event, per event day."""
    return R.feed_lateness_profile(_db(spark, source_dir)["rental"])


def monthly_active_customers(spark, source_dir):
    """Distinct renting and paying customers per month, with the counter account's rentals."""
    db = _db(spark, source_dir)
    return R.monthly_active_customers(db["rental"], db["payment"])


def approx_distinct_renters_per_film(spark, source_dir):
    """Estimated distinct customers per film (HyperLogLog++)."""
    db = _db(spark, source_dir)
    return R.approx_distinct_renters_per_film(db["rental"], db["inventory"])


def approx_rental_hours_quantiles(spark, source_dir):
    """Approximate median and 90th-percentile rental hours per category."""
    db = _db(spark, source_dir)
    return R.approx_rental_hours_quantiles(db["rental"], db["inventory"], db["film_category"])


def approx_top_films(spark, source_dir):
    """Films holding more than one in a thousand rentals, with their counts."""
    db = _db(spark, source_dir)
    return R.top_films_by_share(db["rental"], db["inventory"])


def register_sql_api(spark, source_dir):
    """Register the views and SQL functions and query each once; one row per object."""
    from .sql_api import sql_api_catalog

    return sql_api_catalog(spark, _db(spark, source_dir))


def customer_list(spark, source_dir):
    """Renters with their address, phone, place, an active note and home store."""
    from .sql_api import customer_list as listing

    return listing(_db(spark, source_dir)["renter"])


def staff_list(spark, source_dir):
    """Staff with their address, phone, place and store."""
    from .sql_api import staff_list as listing

    return listing(_db(spark, source_dir)["staff"])
