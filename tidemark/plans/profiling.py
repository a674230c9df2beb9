"""Profiles of the raw staging feed, each a single scan (one aggregate, then unpivot)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions.text import digits_only, trim_spaces
from ..session import checkpoint_root

PROFILED_NULL_COLUMNS = ("city", "email", "first_name", "last_name", "order_date", "phone")


def _unpivot(agg: DataFrame, names, key: str, value: str) -> DataFrame:
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(key), F.col(n).alias(value)) for n in names
    ])).alias("r")).select("r.*")


def profile_nulls(staging: DataFrame, columns=PROFILED_NULL_COLUMNS) -> DataFrame:
    """Rows whose raw value is NULL or blank (spaces only), per column."""
    agg = staging.agg(*[
        F.count_if(F.coalesce(trim_spaces(f"{c}_raw") == "", F.lit(True))).alias(c) for c in columns
    ])
    return _unpivot(agg, columns, "column_name", "null_count")


def profile_duplicates(staging: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` raw (email, phone digits) pairs occurring more than once."""
    pairs = staging.select(
        C.normalize_email("email_raw").alias("email_norm"),
        digits_only("phone_raw").alias("phone_digits"),
    ).where((F.col("email_norm") != "") & (F.col("phone_digits") != ""))
    groups = pairs.groupBy("email_norm", "phone_digits").agg(F.count("*").alias("duplicate_count"))
    return (groups.where(F.col("duplicate_count") > 1)
            .orderBy(F.desc("duplicate_count"), "email_norm", "phone_digits").limit(k))


#: Lenient profile shapes (cleaning is stricter): phone digits with optional
#: country code and trunk prefix, and the three date shapes.
PROFILE_PHONE_PATTERN = r"\A(90)?0?[0-9]{10}\z"
PROFILE_DATE_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})\z"


def profile_formats(staging: DataFrame) -> DataFrame:
    email = F.coalesce(C.normalize_email("email_raw"), F.lit(""))
    date = F.coalesce(trim_spaces("order_date_raw"), F.lit(""))
    return staging.agg(
        F.count_if((email == "") | ~C.valid_email(email)).alias("invalid_email_count"),
        F.count_if(~digits_only("phone_raw").rlike(PROFILE_PHONE_PATTERN)).alias("invalid_phone_count"),
        F.count_if(~date.rlike(PROFILE_DATE_PATTERN)).alias("inconsistent_date_count"),
    )


def _flag(c: Column) -> Column:
    return F.when(c, 1).otherwise(0)


def profile_ranges(staging: DataFrame) -> DataFrame:
    """Untrimmed numeric shape and range checks; NULL counts as valid; sums are NULL on empty input."""
    age, price, qty = F.col("age_raw"), F.col("unit_price_raw"), F.col("quantity_raw")
    age_v = age.try_cast("int")
    bad_age = age.isNotNull() & (~age.rlike(r"\A-?[0-9]+\z") | age_v.isNull() | (age_v < 0) | (age_v > 120))
    price_ok = price.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
    bad_price = price.isNotNull() & (~price_ok | price.startswith("-") & (F.regexp_replace(price, r"[-.0]", "") != ""))
    qty_v = qty.try_cast("int")
    bad_qty = qty.isNotNull() & (~qty.rlike(r"\A[0-9]+\z") | qty_v.isNull() | (qty_v <= 0))
    return staging.agg(
        F.sum(_flag(bad_age)).cast("long").alias("invalid_age_count"),
        F.sum(_flag(bad_price)).cast("long").alias("invalid_price_count"),
        F.sum(_flag(bad_qty)).cast("long").alias("invalid_quantity_count"),
    )


def reload_copies(staging: DataFrame) -> DataFrame:
    """Rows repeating an earlier-loaded row of the same file exactly.

    The earliest copy per (source_file, raw values) is found with a partial
    aggregate (one row per distinct content) and stored, then joined back on the
    same null-safe key, so that AQE can split a hot key.
    """
    checkpoint_root(staging.sparkSession)
    keys = ["source_file", *[f"{c}" for c in (
        "first_name_raw", "last_name_raw", "email_raw", "phone_raw", "age_raw", "city_raw",
        "country_raw", "order_date_raw", "product_id_raw", "quantity_raw", "unit_price_raw")]]
    order = F.struct(F.col("loaded_at").isNull(), F.col("loaded_at"), F.col("staging_id"))
    first = staging.groupBy(*keys).agg(
        F.min_by("staging_id", order).alias("first_staging_id"), F.count("*").alias("_n")
    ).where(F.col("_n") > 1).checkpoint()
    cond = [staging[k].eqNullSafe(first[k]) for k in keys]
    joined = staging.join(first, cond, "inner")
    return joined.where(F.col("staging_id") != F.col("first_staging_id")).select(
        staging.staging_id, F.col("first_staging_id"))


def unmatched_city_values(staging: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalised raw cities with no alias, with counts and the smallest raw spelling."""
    from ..operators.joins import broadcast_if_small

    vals = staging.select(F.col("city_raw"), F.lower(trim_spaces("city_raw")).alias("city_value")) \
        .where(F.col("city_value").isNotNull() & (F.col("city_value") != ""))
    lookup = broadcast_if_small(aliases.select(F.col("city_alias").alias("city_value")))
    missing = vals.join(lookup, "city_value", "left_anti")
    return missing.groupBy("city_value").agg(
        F.count("*").alias("row_count"), F.min("city_raw").alias("example_raw"))


APPROX_COLUMNS = ("source_file", "first_name_raw", "last_name_raw", "email_raw", "phone_raw", "age_raw",
                  "city_raw", "country_raw", "order_date_raw", "product_id_raw", "quantity_raw",
                  "unit_price_raw")


def approx_distinct_values(staging: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimates and exact NULL counts per column, one scan.

    ``rsd`` 0.02 keeps the 95% error band (about two standard deviations) under 5%.
    """
    cols = {c: F.col(c) for c in APPROX_COLUMNS}
    cols["email_norm"] = C.normalize_email("email_raw")
    agg = staging.select(*[v.alias(k) for k, v in cols.items()]).agg(
        *[F.approx_count_distinct(k, rsd).alias(f"{k}__d") for k in cols],
        *[F.count_if(F.col(k).isNull()).alias(f"{k}__n") for k in cols],
    )
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("column_name"), F.col(f"{k}__d").cast("double").alias("distinct_estimate"),
                 F.col(f"{k}__n").alias("null_count"))
        for k in cols
    ])).alias("r")).select("r.*")
