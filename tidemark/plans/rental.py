"""Film-rental reports over the rental schema.

Conventions shared by every report:

* the rental feed holds one row per written state of a rental; the *current*
  rental is the row with the latest ``last_update`` (an aggregate, so a hot key
  is combined map-side before the shuffle);
* payment rows may be delivered twice; each ``payment_id`` counts once;
* facts are aggregated down to the copy (``inventory_id``) or customer before
  they meet wider dimensions, so joins see one row per key instead of one row
  per rental or payment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import capitalize_first, sorted_join, trim_spaces
from ..functions.times import moment
from ..operators.joins import broadcast_if_small
from ..operators.latest import latest_per_key

DAY_MICROS = 86_400_000_000
#: Rental columns needed to tell whether a copy is out.
OPEN_COLUMNS = ["inventory_id", "return_date"]


def current_rentals(rental: DataFrame, columns=None) -> DataFrame:
    """One row per rental_id in its latest written state.

    ``columns`` (optional) names the columns a report needs; only those (plus the
    key and version) are carried through the fold's shuffle, so the feed's other
    columns are never read.
    """
    if columns is not None:
        rental = rental.select("rental_id", "last_update", *[c for c in columns if c not in ("rental_id", "last_update")])
    return latest_per_key(rental, "rental_id", "last_update")


def unique_payments(payment: DataFrame, where: Column | None = None) -> DataFrame:
    """One row per payment_id (repeated deliveries are identical rows).

    ``where`` filters before deduplicating -- equivalent, because repeats are
    identical -- so the predicate reaches the Parquet scan.
    """
    if where is not None:
        payment = payment.where(where)
    return payment.dropDuplicates(["payment_id"])


def open_copies(current: DataFrame) -> DataFrame:
    """Distinct inventory ids with an open (not returned) current rental."""
    return current.where(F.col("return_date").isNull()).select("inventory_id").distinct()


def micros_between(start: str, end: str) -> Column:
    """Microseconds from column ``start`` to column ``end`` (NULL if either is NULL)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def category_names(film_category: DataFrame) -> DataFrame:
    """Display name per category_id: the most frequent trimmed spelling among
    spellings that differ only in case, ties by binary order."""
    named = film_category.dropDuplicates().select("category_id", trim_spaces("category_name").alias("name"))
    counts = named.groupBy("category_id", "name").agg(F.count("*").alias("n"))
    return counts.groupBy("category_id").agg(
        F.min_by("name", F.struct(-F.col("n"), F.col("name"))).alias("category"))


def film_categories(film_category: DataFrame) -> DataFrame:
    """Distinct (film_id, category_id) pairs."""
    return film_category.select("film_id", "category_id").distinct()


# ---------------------------------------------------------------- stock

def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    out = open_copies(current_rentals(rental, OPEN_COLUMNS)).withColumn("_out", F.lit(True))
    return inventory.join(out, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id", F.col("_out").isNull().alias("in_stock"))


def inventory_held_by_customer(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Customer of each out copy's open rental: latest rental_date, then higher rental_id."""
    open_ = current_rentals(rental, ["inventory_id", "return_date", "customer_id", "rental_date"]).where(
        F.col("return_date").isNull())
    held = open_.groupBy("inventory_id").agg(
        F.max_by(F.struct("customer_id", "rental_id"), F.struct("rental_date", "rental_id")).alias("h"))
    return inventory.select("inventory_id").join(held, "inventory_id", "inner").select(
        "inventory_id", F.col("h.customer_id").alias("customer_id"), F.col("h.rental_id").alias("rental_id"))


def film_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    return inventory.join(open_copies(current_rentals(rental, OPEN_COLUMNS)), "inventory_id", "left_anti") \
        .select("film_id", "store_id", "inventory_id")


def film_not_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    return inventory.join(open_copies(current_rentals(rental, OPEN_COLUMNS)), "inventory_id", "left_semi") \
        .select("film_id", "store_id", "inventory_id")


def store_inventory_summary(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    out = open_copies(current_rentals(rental, OPEN_COLUMNS)).withColumn("_out", F.lit(1))
    inv = inventory.join(out, "inventory_id", "left")
    return inv.groupBy("store_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct("film_id").alias("films"),
        F.count("_out").alias("copies_out"),
    ).select(
        "store_id", "copies", "films", "copies_out",
        (F.col("copies") - F.col("copies_out")).alias("in_stock"),
        (F.col("copies_out") / F.col("copies")).cast("double").alias("out_share"),
    )


# ---------------------------------------------------------------- money

def customer_balance(renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                     payment: DataFrame, at) -> DataFrame:
    """Rental fees + late fees − payments up to ``at``, per renter.

    Late time per rental is (return − rental date) − allowed days when positive;
    open rentals add none and returns after ``at`` count in full.  The late fee is
    one unit per whole day of the customer's summed late time.  Rentals and
    payments are aggregated per customer separately before meeting, so neither sum
    is multiplied by the other side's rows.
    """
    at = moment(at)
    cur = current_rentals(rental, ["rental_date", "inventory_id", "customer_id", "return_date"]).where(
        F.col("rental_date") <= at)
    terms = inventory.select("inventory_id", "film_id").join(
        film.select("film_id", "rental_rate", "rental_duration"), "film_id")
    r = cur.join(terms, "inventory_id")
    late = F.greatest(
        micros_between("rental_date", "return_date") - F.col("rental_duration").cast("long") * DAY_MICROS,
        F.lit(0))
    fees = r.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("rental_fees"),
        F.sum(F.coalesce(late, F.lit(0))).alias("late_micros"),
    )
    paid = unique_payments(payment, F.col("payment_date") <= at) \
        .groupBy("customer_id").agg(F.sum("amount").alias("payments"))
    out = renter.select("customer_id").join(fees, "customer_id", "left").join(paid, "customer_id", "left")
    rental_fees = F.coalesce(F.col("rental_fees"), F.lit(0)).cast("decimal(18,2)")
    late_fees = F.call_function("div", F.coalesce(F.col("late_micros"), F.lit(0)), F.lit(DAY_MICROS)).cast("decimal(18,2)")
    payments = F.coalesce(F.col("payments"), F.lit(0)).cast("decimal(18,2)")
    return out.select(
        "customer_id", rental_fees.alias("rental_fees"), late_fees.alias("late_fees"),
        payments.alias("payments"),
        (rental_fees + late_fees - payments).cast("decimal(18,2)").alias("balance"),
    )


def rewards_report(payment: DataFrame, renter: DataFrame, as_of, min_purchases=2,
                   min_amount="10.00", months_back: int = 3) -> DataFrame:
    """Renters whose payment count and sum in the calendar month ``months_back``
    before ``as_of`` both strictly exceed the thresholds.  A zero threshold is
    refused (``ValueError``); negative thresholds are accepted."""
    if min_purchases == 0:
        raise ValueError("min_purchases must not be 0")
    if float(min_amount) == 0:
        raise ValueError("min_amount must not be 0")
    as_of_d = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    y, m = as_of_d.year, as_of_d.month - months_back
    while m <= 0:
        y, m = y - 1, m + 12
    start = dt.datetime(y, m, 1)
    end = dt.datetime(y + (m == 12), m % 12 + 1, 1)
    p = unique_payments(payment, (F.col("payment_date") >= moment(start))
                        & (F.col("payment_date") < moment(end)))
    qualified = p.groupBy("customer_id").agg(F.count("*").alias("n"), F.sum("amount").alias("s")).where(
        (F.col("n") > F.lit(min_purchases)) & (F.col("s") > F.lit(str(min_amount)).cast("decimal(18,2)")))
    return renter.join(qualified.select("customer_id"), "customer_id", "left_semi")


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, at) -> DataFrame:
    at = moment(at)
    cur = current_rentals(rental, ["rental_date", "return_date", "inventory_id", "customer_id"]).where(
        (F.col("rental_date") <= at) & (F.col("return_date").isNull() | (F.col("return_date") > at)))
    terms = inventory.select("inventory_id", "film_id").join(film.select("film_id", "rental_duration"), "film_id")
    r = cur.join(terms, "inventory_id").withColumn(
        "due", F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration")))
    r = r.where(F.col("due") < at)
    r = r.withColumn("_at", at)
    return r.select(
        "rental_id", "customer_id", "inventory_id", "film_id", "rental_date", "due",
        F.call_function("div", micros_between("due", "_at"), F.lit(DAY_MICROS)).cast("long").alias("days_overdue"),
    )


def _paid_copies(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Unique payments whose rental exists, with the rental's copy."""
    cur = current_rentals(rental, ["inventory_id", "customer_id", "rental_date"]).select(
        "rental_id", "inventory_id", F.col("customer_id").alias("r_customer_id"),
                                         "rental_date")
    return unique_payments(payment).join(cur, "rental_id")


def store_monthly_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    p = _paid_copies(payment, rental).join(inventory.select("inventory_id", "store_id"), "inventory_id")
    return p.groupBy("store_id", F.trunc(F.col("payment_date").cast("date"), "MM").alias("month")).agg(
        F.count("*").alias("payments"),
        F.sum("amount").cast("decimal(18,2)").alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
    )


def sales_by_film_category(payment, rental, inventory, film, film_category) -> DataFrame:
    """Payments summed per copy first, then spread over the film's categories."""
    per_copy = _paid_copies(payment, rental).groupBy("inventory_id").agg(F.sum("amount").alias("amount"))
    copy_cat = inventory.select("inventory_id", "film_id").join(film.select("film_id"), "film_id") \
        .join(film_categories(film_category), "film_id")
    sums = per_copy.join(copy_cat, "inventory_id").groupBy("category_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("total_sales"))
    return sums.join(category_names(film_category), "category_id").select("category_id", "category", "total_sales")


def sales_by_store(payment, rental, inventory, store, staff) -> DataFrame:
    per_copy = _paid_copies(payment, rental).groupBy("inventory_id").agg(F.sum("amount").alias("amount"))
    per_store = per_copy.join(inventory.select("inventory_id", "store_id"), "inventory_id") \
        .groupBy("store_id").agg(F.sum("amount").cast("decimal(18,2)").alias("total_sales"))
    managers = broadcast_if_small(staff.select(F.col("staff_id").alias("manager_staff_id"),
                                               F.concat_ws(" ", "first_name", "last_name").alias("manager")))
    stores = broadcast_if_small(store.select("store_id", "manager_staff_id",
                                             F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store")))
    return per_store.join(stores, "store_id").join(managers, "manager_staff_id") \
        .select("store_id", "store", "manager", "total_sales")


def category_monthly_revenue(payment, rental, inventory, film_category) -> DataFrame:
    """Payments per (category, month) and their share of the month's payments that
    reach any category (each payment counted once in the denominator, even when its
    film is in two categories)."""
    p = _paid_copies(payment, rental).join(inventory.select("inventory_id", "film_id"), "inventory_id")
    month = F.trunc(F.col("payment_date").cast("date"), "MM")
    per_film_month = p.groupBy("film_id", month.alias("month")).agg(F.sum("amount").alias("amount"))
    fc = film_categories(film_category)
    by_cat = per_film_month.join(fc, "film_id") \
        .groupBy("category_id", "month").agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"))
    month_total = per_film_month.join(fc.select("film_id"), "film_id", "left_semi") \
        .groupBy("month").agg(F.sum("amount").alias("_total"))
    return by_cat.join(month_total, "month").select(
        "category_id", "month", "revenue", F.try_divide("revenue", "_total").cast("double").alias("share"))


def payment_reconciliation(payment: DataFrame, rental: DataFrame) -> DataFrame:
    pay = unique_payments(payment)
    cur = current_rentals(rental, ["customer_id", "rental_date", "return_date"])
    j = pay.join(cur.select("rental_id", F.col("customer_id").alias("r_customer_id"), "rental_date"),
                 "rental_id", "left")
    orphan = j.where(F.col("r_customer_id").isNull()).select(
        F.lit("orphan_payment").alias("issue"), "rental_id", "payment_id", "customer_id")
    mismatch = j.where(F.col("r_customer_id").isNotNull() & (F.col("customer_id") != F.col("r_customer_id"))) \
        .select(F.lit("customer_mismatch").alias("issue"), "rental_id", "payment_id", "customer_id")
    early = j.where(F.col("payment_date") < F.col("rental_date")).select(
        F.lit("paid_before_rental").alias("issue"), "rental_id", "payment_id", "customer_id")
    unpaid = cur.where(F.col("return_date").isNotNull()).join(pay.select("rental_id"), "rental_id", "left_anti") \
        .select(F.lit("unpaid_rental").alias("issue"), "rental_id", F.lit(None).cast("long").alias("payment_id"),
                "customer_id")
    return orphan.unionByName(mismatch).unionByName(early).unionByName(unpaid)


# ---------------------------------------------------------------- activity

def film_utilization(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    cur = current_rentals(rental, ["inventory_id", "customer_id"]).select("inventory_id", "customer_id")
    inv = inventory.select("inventory_id", "film_id")
    per_film_rentals = cur.join(inv, "inventory_id").groupBy("film_id").agg(
        F.count("*").alias("rentals"), F.count_distinct("customer_id").alias("renters"))
    copies = inv.groupBy("film_id").agg(F.count("*").alias("copies"))
    out = film.select("film_id").join(copies, "film_id", "left").join(per_film_rentals, "film_id", "left")
    c = F.coalesce(F.col("copies"), F.lit(0))
    return out.select(
        "film_id", c.alias("copies"),
        F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"),
        F.coalesce(F.col("renters"), F.lit(0)).alias("renters"),
        F.when(c > 0, F.coalesce(F.col("rentals"), F.lit(0)) / c).cast("double").alias("rentals_per_copy"),
    )


def top_films_per_store(rental: DataFrame, inventory: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` films per store by current rentals, ties by smaller film id.

    Counts are aggregated per copy, then per (store, film); the rank filter lets
    Spark keep only the top rows per store in each task before the final shuffle.
    """
    per_copy = current_rentals(rental, ["inventory_id"]).groupBy("inventory_id").agg(F.count("*").alias("n"))
    per_film = per_copy.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id") \
        .groupBy("store_id", "film_id").agg(F.sum("n").alias("rentals"))
    w = Window.partitionBy("store_id").orderBy(F.desc("rentals"), F.asc("film_id"))
    return per_film.withColumn("film_rank", F.row_number().over(w)).where(F.col("film_rank") <= k) \
        .select("store_id", F.col("film_rank").cast("int"), "film_id", F.col("rentals").cast("long"))


def late_return_rates(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    cur = current_rentals(rental, ["rental_date", "return_date", "inventory_id"]).where(
        F.col("return_date").isNotNull())
    terms = inventory.select("inventory_id", "store_id", "film_id").join(
        film.select("film_id", "rental_duration"), "film_id")
    r = cur.join(terms, "inventory_id")
    over = micros_between("rental_date", "return_date") - F.col("rental_duration").cast("long") * DAY_MICROS
    r = r.withColumn("_over", over)
    g = r.groupBy("store_id", F.trunc(F.col("rental_date").cast("date"), "MM").alias("month")).agg(
        F.count("*").alias("returned"),
        F.count_if(F.col("_over") > 0).alias("late"),
        F.avg(F.when(F.col("_over") > 0, F.col("_over") / DAY_MICROS)).alias("avg_days_late"),
    )
    return g.select("store_id", "month", "returned", "late",
                    (F.col("late") / F.col("returned")).cast("double").alias("late_share"),
                    F.col("avg_days_late").cast("double"))


def customer_rental_history(renter, rental, inventory, film_category, payment) -> DataFrame:
    cur = current_rentals(rental, ["customer_id", "inventory_id", "rental_date"]).select(
        "rental_id", "customer_id", "inventory_id", "rental_date")
    totals = cur.groupBy("customer_id").agg(
        F.count("*").alias("rentals"), F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"))
    per_copy = cur.groupBy("customer_id", "inventory_id").agg(F.count("*").alias("n"))
    per_cat = per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id") \
        .join(film_categories(film_category), "film_id") \
        .groupBy("customer_id", "category_id").agg(F.sum("n").alias("n"))
    fav = per_cat.groupBy("customer_id").agg(
        F.min_by("category_id", F.struct(-F.col("n"), F.col("category_id"))).alias("favourite_category_id"))
    paid = unique_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    out = renter.select("customer_id").join(totals, "customer_id", "left").join(paid, "customer_id", "left") \
        .join(fav, "customer_id", "left")
    return out.select(
        "customer_id", F.coalesce(F.col("rentals"), F.lit(0)).alias("rentals"), "first_rental", "last_rental",
        F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(18,2)").alias("paid"), "favourite_category_id")


def monthly_active_customers(rental: DataFrame, payment: DataFrame, counter_customer: int = 1) -> DataFrame:
    cur = current_rentals(rental, ["rental_date", "customer_id"])
    r = cur.groupBy(F.trunc(F.col("rental_date").cast("date"), "MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_renters"), F.count("*").alias("rentals"),
        F.count_if(F.col("customer_id") == counter_customer).alias("counter_rentals"))
    p = unique_payments(payment).groupBy(F.trunc(F.col("payment_date").cast("date"), "MM").alias("month")).agg(
        F.count_distinct("customer_id").alias("paying_customers"))
    j = r.join(p, "month", "full")
    return j.select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                               ("active_renters", "paying_customers", "rentals", "counter_rentals")])


def feed_lateness_profile(rental: DataFrame) -> DataFrame:
    rows = rental.distinct()
    event = F.coalesce(F.col("return_date"), F.col("rental_date"))
    rows = rows.withColumn("event_time", event).withColumn("_lat", micros_between("event_time", "last_update"))
    return rows.groupBy(F.col("event_time").cast("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("_lat") > 24 * 3_600_000_000).alias("late_rows"),
        (F.max("_lat") / 3_600_000_000).cast("double").alias("max_lateness_hours"),
    )


# ---------------------------------------------------------------- catalogue

def _film_actor_entries(film_actor: DataFrame, actor: DataFrame, entry: Column) -> DataFrame:
    cast = film_actor.select("film_id", "actor_id").distinct()
    names = actor.select("actor_id", entry.alias("entry"))
    return cast.join(names, "actor_id").groupBy("film_id").agg(
        sorted_join(F.collect_list("entry")).alias("actors"))


def film_list(film, film_category, film_actor, actor, entry: Column | None = None) -> DataFrame:
    """One row per (film, category) for films with a cast and a category."""
    if entry is None:
        entry = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    actors = _film_actor_entries(film_actor, actor, entry)
    cats = film_categories(film_category).join(category_names(film_category), "category_id")
    return film.join(actors, "film_id").join(cats, "film_id").select(
        F.col("film_id").alias("fid"), "category", "title", "description",
        F.col("rental_rate").alias("price"), "length", "rating", "actors")


def nicer_film_list(film, film_category, film_actor, actor, sep: str = "") -> DataFrame:
    entry = F.concat(capitalize_first("first_name"), F.lit(sep), capitalize_first("last_name"))
    return film_list(film, film_category, film_actor, actor, entry)


def actor_info(actor, film_actor, film, film_category) -> DataFrame:
    """Per actor: 'Category: title, title' entries, sorted and joined; NULL without films."""
    cast = film_actor.select("actor_id", "film_id").distinct()
    titled = cast.join(film.select("film_id", "title"), "film_id") \
        .join(film_categories(film_category), "film_id") \
        .join(category_names(film_category), "category_id")
    per_cat = titled.groupBy("actor_id", "category_id", "category").agg(
        sorted_join(F.collect_list("title")).alias("titles"))
    entries = per_cat.select("actor_id", F.concat(F.col("category"), F.lit(": "), F.col("titles")).alias("e"))
    info = entries.groupBy("actor_id").agg(sorted_join(F.collect_set("e")).alias("film_info"))
    return actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


# ---------------------------------------------------------------- approximate

def approx_distinct_renters_per_film(rental: DataFrame, inventory: DataFrame, rsd: float = 0.02) -> DataFrame:
    r = rental.select("inventory_id", "customer_id").join(inventory.select("inventory_id", "film_id"), "inventory_id")
    return r.groupBy("film_id").agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("renters_estimate"))


def approx_rental_hours_quantiles(rental, inventory, film_category, accuracy: int = 1000) -> DataFrame:
    cur = current_rentals(rental, ["inventory_id", "rental_date", "return_date"]).where(
        F.col("return_date").isNotNull())
    r = cur.join(inventory.select("inventory_id", "film_id"), "inventory_id") \
        .join(film_categories(film_category), "film_id") \
        .withColumn("hours", micros_between("rental_date", "return_date") / 3_600_000_000)
    q = r.groupBy("category_id").agg(
        F.count("*").alias("returned"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"))
    return q.select("category_id", "returned", F.col("q")[0].cast("double").alias("p50_hours"),
                    F.col("q")[1].cast("double").alias("p90_hours"))


def top_films_by_share(rental: DataFrame, inventory: DataFrame, share: float = 0.001) -> DataFrame:
    """Films holding more than ``share`` of all credited rentals.

    Counts are exact: the per-film aggregate is combined map-side, so it costs one
    row per film per task, and an exact count meets the approximate contract
    (never above the true count, never missing a heavy film).
    """
    per_film = current_rentals(rental, ["inventory_id"]).select("inventory_id") \
        .join(inventory.select("inventory_id", "film_id"), "inventory_id") \
        .groupBy("film_id").agg(F.count("*").alias("rentals_estimate"))
    total = per_film.agg(F.sum("rentals_estimate").alias("_n"))
    return per_film.crossJoin(total).where(F.col("rentals_estimate") > F.col("_n") * share) \
        .select("film_id", "rentals_estimate")
