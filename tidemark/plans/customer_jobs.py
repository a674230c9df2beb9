"""Runnable customer-feed jobs: each takes (spark, source_dir) and returns a DataFrame.

``source_dir`` holds the feed tables as Parquet (``staging_customers``,
``city_aliases``).  Jobs that publish tables write them under a fresh folder in
the shared checkpoint location and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators.ordering import number_rows
from ..session import configure, work_dir
from ..sources.published import new_version, publish
from ..sources.tables import read_table, write_table
from . import customer_etl as E
from . import profiling as P


def _feed(spark: SparkSession, source_dir: str):
    configure(spark)
    return read_table(spark, source_dir, "staging_customers"), read_table(spark, source_dir, "city_aliases")


def refresh_tables(spark: SparkSession, staging: DataFrame, aliases: DataFrame, place: str) -> dict[str, DataFrame]:
    """A full cleaning run whose tables replace those published at ``place``, all at once.

    Readers find them with :func:`tidemark.sources.published.read_published`.  A run that
    fails, or whose accepted rows break a rule, leaves the earlier tables in place."""
    version = new_version(place)
    tables = E.run_customer_etl(staging, aliases, version)
    publish(spark, place, version)
    return tables


def _run(spark: SparkSession, source_dir: str, job: str, place: str | None = None) -> dict[str, DataFrame]:
    return refresh_tables(spark, *_feed(spark, source_dir), place or work_dir(spark, job))


def _classified(spark: SparkSession, source_dir: str) -> DataFrame:
    return E.classify(*_feed(spark, source_dir))


# ---- field cleaning (one projection each)

def clean_person_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trimmed, word-capitalised first and last names and the joined full name, per staging row."""
    staging, _ = _feed(spark, source_dir)
    return staging.select(
        "staging_id",
        C.clean_name("first_name_raw").alias("first_name_clean"),
        C.clean_name("last_name_raw").alias("last_name_clean"),
    ).withColumn("full_name", C.full_name("first_name_clean", "last_name_clean"))


def clean_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-cased, trimmed email per staging row, kept only when its shape is valid."""
    staging, _ = _feed(spark, source_dir)
    return staging.select("staging_id", C.clean_email("email_raw").alias("email"))


def clean_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone per staging row as +90 and ten digits, whatever the punctuation; NULL otherwise."""
    staging, _ = _feed(spark, source_dir)
    return staging.select("staging_id", C.clean_phone("phone_raw").alias("phone"))


def clean_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age, product id, quantity and unit price per staging row, typed behind strict shape and range rules."""
    staging, _ = _feed(spark, source_dir)
    return staging.select(
        "staging_id",
        C.clean_age("age_raw").alias("age"),
        C.clean_product_id("product_id_raw").alias("product_id"),
        C.clean_quantity("quantity_raw").alias("quantity"),
        C.clean_money("unit_price_raw").alias("unit_price"),
    )


def clean_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order date per staging row from ISO or day-first text; impossible dates give NULL."""
    staging, _ = _feed(spark, source_dir)
    return staging.select("staging_id", C.clean_date("order_date_raw").alias("order_date"))


def standardize_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standard city name and country code per staging row via the alias table, with a fixed default."""
    staging, aliases = _feed(spark, source_dir)
    return C.standardize_city(staging.select("staging_id", "city_raw"), "city_raw", aliases) \
        .select("staging_id", "city", "country_code")


def age_groups_and_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age band and order-amount segment per staging row."""
    staging, _ = _feed(spark, source_dir)
    typed = staging.select(
        "staging_id",
        C.clean_age("age_raw").alias("age"),
        C.clean_quantity("quantity_raw").alias("quantity"),
        C.clean_money("unit_price_raw").alias("unit_price"),
    )
    return typed.select(
        "staging_id",
        C.age_group("age").alias("age_group"),
        C.customer_segment("quantity", "unit_price").alias("customer_segment"),
    )


def rank_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each staging row within its cleaned (email, phone) pair, newest order first."""
    staging, _ = _feed(spark, source_dir)
    return E.rank_duplicates(E.contact_fields(staging))


def clean_customer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen cleaned, typed, enriched and ranked fields per staging row that routing reads."""
    return E.ranked_candidates(*_feed(spark, source_dir))


def candidate_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of candidates, complete candidates and ranked duplicates before routing."""
    return E.candidate_summary(_classified(spark, source_dir))


# ---- the run and its outputs; they replace the tables published at ``place``, if one is given

def customer_etl_run(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Full cleaning run (accepted, quarantine, quality log); returns the load reconciliation."""
    return _run(spark, source_dir, "customer_etl_run", place)["reconciliation"]


def accepted_customers(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Publish the clean, deduplicated customer-order rows with ids and totals."""
    return _run(spark, source_dir, "accepted_customers", place)["final_customers"]


def quarantine_rejects(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """Rows routed to quarantine with their first failing reason and raw row as JSON."""
    return _run(spark, source_dir, "quarantine_rejects", place)["rejected_records"] \
        .select("rejected_id", "staging_id", "reject_reason", "raw_record")


def quality_metrics_log(spark: SparkSession, source_dir: str, place: str | None = None) -> DataFrame:
    """The run's seven before/after quality metrics as long-format log rows."""
    return _run(spark, source_dir, "quality_metrics_log", place)["quality_log"]


def acceptance_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shares of staging rows accepted and rejected, in percent."""
    return E.acceptance_rates(E.reconciliation(_classified(spark, source_dir)))


def reject_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per reason: why were records rejected?"""
    return E.reject_reason_counts(_classified(spark, source_dir).where("reject_reason is not null"))


def fill_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent of accepted rows with a value in each of six key columns."""
    return E.fill_rates(E.accepted_rows(_classified(spark, source_dir)))


def clean_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows and their share of staging."""
    return E.clean_ratio(E.reconciliation(_classified(spark, source_dir)))


def source_file_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted and rejected rows per delivered file, to find bad deliveries."""
    return E.source_file_quality(_classified(spark, source_dir))


def accepted_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted customers and order totals by city, age group and segment."""
    return E.accepted_customer_summary(E.accepted_rows(_classified(spark, source_dir)))


def customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order customer's details by the periods in which they stayed the same."""
    return write_table(E.dimension_history(*_feed(spark, source_dir)), work_dir(spark, "customer_dimension_history") + "/customer_history")


# ---- numbering

def dense_row_ids(spark: SparkSession, source_dir: str, start: int = 1000) -> DataFrame:
    """Consecutive numbers after ``start`` in (loaded_at, staging_id) order, NULL times last."""
    staging, _ = _feed(spark, source_dir)
    return number_rows(
        staging.select("staging_id", "loaded_at"), [],
        [F.col("loaded_at").asc_nulls_last(), F.col("staging_id").asc()],
        out_col="row_no", start=start,
    ).select("staging_id", "row_no")


# ---- profiles

def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing or blank raw values in six staging columns, before cleaning."""
    return P.profile_nulls(_feed(spark, source_dir)[0])


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten raw (email, phone digits) pairs occurring more than once."""
    return P.profile_duplicates(_feed(spark, source_dir)[0])


def profile_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw emails, phones and dates with an invalid shape, by lenient profile rules."""
    return P.profile_formats(_feed(spark, source_dir)[0])


def profile_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ages, prices and quantities that are non-numeric or out of range (untrimmed)."""
    return P.profile_ranges(_feed(spark, source_dir)[0])


def staging_reload_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging rows repeating an earlier-loaded row of the same file (re-delivered files)."""
    return P.reload_copies(_feed(spark, source_dir)[0])


def unmatched_city_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised raw cities matching no alias, with counts, to maintain the alias table."""
    return P.unmatched_city_values(*_feed(spark, source_dir))


def approx_staging_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct raw values and exact NULL counts per staging column."""
    return P.approx_distinct_values(_feed(spark, source_dir)[0])


# ---- identity

def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """People as clusters of staging rows linked by a shared cleaned email or phone."""
    from .identity import identity_clusters

    return identity_clusters(_feed(spark, source_dir)[0])


def fuzzy_customer_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Likely same-person rows whose email or phone differs by a slip of the keyboard."""
    from .identity import fuzzy_duplicates

    return fuzzy_duplicates(_feed(spark, source_dir)[0])
