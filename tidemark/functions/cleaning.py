"""Cleaning rules for the customer-order feed, as Column expressions.

Every rule is total: invalid or missing input gives NULL, never an error, so one
bad row can not abort a load.  Shape checks are regular expressions anchored with
``\\A``/``\\z`` (Java's ``$`` would also match before a final newline), and numeric
conversions use ``try_`` casts behind the shape check because a bare cast would
accept signs and exponents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import blank_to_null, capitalize_words, col_, digits_only, trim_spaces

#: Largest money value the customer table holds (decimal(12,2)).
MAX_MONEY = "9999999999.99"
#: Email shape: local part, '@', domain, '.', two or more letters; tested on the
#: lower-cased value.
EMAIL_PATTERN = r"\A[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}\z"
#: City assigned when the raw city is blank or matches no alias, and its country.
UNKNOWN_CITY = "Bilinmiyor"
DEFAULT_COUNTRY = "TR"
#: Age bands: upper bounds (exclusive) and labels; ages under 18 fall in the first.
AGE_BANDS = ((25, "18-24"), (35, "25-34"), (50, "35-49"))
AGE_TOP_BAND = "50+"
#: Customer segments by order amount: lower bounds (inclusive) and labels.
SEGMENT_BANDS = ((1000, "Premium"), (250, "Standart"))
SEGMENT_BOTTOM = "Yeni"


def clean_name(c) -> Column:
    """Trimmed, word-capitalised name; NULL when empty."""
    return capitalize_words(blank_to_null(trim_spaces(c)))


def full_name(first, last) -> Column:
    """Non-NULL name parts joined by one space; '' when both are NULL."""
    return F.concat_ws(" ", col_(first), col_(last))


def normalize_email(c) -> Column:
    """Trimmed, lower-cased email text (no validation)."""
    return F.lower(trim_spaces(c))


def valid_email(normalized: Column) -> Column:
    return normalized.rlike(EMAIL_PATTERN)


def clean_email(c) -> Column:
    """Normalised email when it has a valid shape, else NULL."""
    e = normalize_email(c)
    return F.when(valid_email(e), e)


def clean_phone(c, country: str = "90") -> Column:
    """``+90`` and ten digits, from any punctuation of a ten-digit national number.

    Accepted digit strings: ``90`` + ten digits, ``0`` + ten digits, or ten digits.
    """
    d = digits_only(c)
    n = F.length(d)
    return (
        F.when((n == 10 + len(country)) & d.startswith(country), F.concat(F.lit("+"), d))
        .when((n == 11) & d.startswith("0"), F.concat(F.lit("+" + country), F.substring(d, 2, 10)))
        .when(n == 10, F.concat(F.lit("+" + country), d))
    )


def _unsigned_digits(c) -> Column:
    t = trim_spaces(c)
    return F.when(t.rlike(r"\A[0-9]+\z"), t)


def clean_int(c, lo: int | None = None, hi: int | None = None) -> Column:
    """Trimmed plain digits as a 32-bit int within [lo, hi]; anything else NULL."""
    v = _unsigned_digits(c).try_cast("int")
    ok = v.isNotNull()
    if lo is not None:
        ok = ok & (v >= lo)
    if hi is not None:
        ok = ok & (v <= hi)
    return F.when(ok, v)


def clean_age(c) -> Column:
    return clean_int(c, 0, 120)


def clean_product_id(c) -> Column:
    return clean_int(c)


def clean_quantity(c) -> Column:
    return clean_int(c, 1)


def clean_money(c, max_value: str = MAX_MONEY) -> Column:
    """Trimmed ``digits[.digits]`` rounded half away from zero to 2 places.

    Only the third fraction digit decides the rounding, so the text is cut to three
    fraction digits before the exact decimal cast; leading zeros are dropped first so
    long zero-padded values still fit.  Values above ``max_value`` give NULL.
    """
    t = trim_spaces(c)
    m = t.rlike(r"\A[0-9]+(\.[0-9]+)?\z")
    whole = F.regexp_replace(F.regexp_extract(t, r"\A([0-9]+)", 1), r"\A0+", "")
    frac = F.rpad(F.substring(F.regexp_extract(t, r"\.([0-9]+)\z", 1), 1, 3), 3, "0")
    fits = F.length(whole) <= 12
    exact = F.concat(F.when(whole == "", F.lit("0")).otherwise(whole), F.lit("."), frac).try_cast("decimal(15,3)")
    rounded = F.round(exact, 2).cast("decimal(15,2)")
    return F.when(m & fits & (rounded <= F.lit(max_value).cast("decimal(15,2)")), rounded.cast("decimal(12,2)"))


def clean_date(c) -> Column:
    """``yyyy-MM-dd``, ``dd/MM/yyyy`` or ``dd.MM.yyyy`` (trimmed) to a date.

    The shape decides the format; a right-shaped value that names no calendar day
    (30 February, month 13) gives NULL.
    """
    t = trim_spaces(c)
    return (
        F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"), F.try_to_date(t, "dd.MM.yyyy"))
    )


def city_key(c) -> Column:
    """Lookup key for a raw city: trimmed, blank as the unknown city, lower-cased."""
    return F.lower(F.coalesce(blank_to_null(trim_spaces(c)), F.lit(UNKNOWN_CITY)))


def standardize_city(df: DataFrame, raw_col: str, aliases: DataFrame,
                     city_col: str = "city", country_col: str = "country_code") -> DataFrame:
    """Add the standard city name and country code for ``raw_col`` via the alias table.

    The alias table is a small lookup (it does not grow with the feed), so it is
    broadcast after a row-count check; a key with no alias gets the default city and
    country.
    """
    from ..operators.joins import broadcast_if_small

    lookup = broadcast_if_small(
        aliases.select(
            F.col("city_alias").alias("_city_key"),
            F.col("city_name").alias("_city_name"),
            F.col("country_code").alias("_country_code"),
        )
    )
    out = df.withColumn("_city_key", city_key(raw_col)).join(lookup, "_city_key", "left")
    return out.withColumns({
        city_col: F.coalesce(F.col("_city_name"), F.lit(UNKNOWN_CITY)),
        country_col: F.coalesce(F.col("_country_code"), F.lit(DEFAULT_COUNTRY)),
    }).drop("_city_key", "_city_name", "_country_code")


def age_group(age) -> Column:
    """Age band label; NULL age stays NULL."""
    a = col_(age)
    expr = None
    for upper, label in AGE_BANDS:
        expr = F.when(a < upper, label) if expr is None else expr.when(a < upper, label)
    return F.when(a.isNotNull(), expr.otherwise(AGE_TOP_BAND))


def order_amount(quantity, unit_price) -> Column:
    """Exact quantity × unit price (wide decimal, never overflows)."""
    return col_(quantity).cast("decimal(10,0)") * col_(unit_price)


def customer_segment(quantity, unit_price) -> Column:
    """Segment label from the order amount; NULL if either input is NULL."""
    amount = order_amount(quantity, unit_price)
    expr = None
    for lower, label in SEGMENT_BANDS:
        expr = F.when(amount >= lower, label) if expr is None else expr.when(amount >= lower, label)
    return F.when(amount.isNotNull(), expr.otherwise(SEGMENT_BOTTOM))
