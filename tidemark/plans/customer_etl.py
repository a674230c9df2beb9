"""Customer-order ETL: staging rows to accepted customers, quarantine and quality log.

Each row is classified once: cleaned in narrow projections, looked up in the city
aliases, and marked as a duplicate when another row of its (email, phone) is newer,
which a narrow aggregate tells.  Reports aggregate the classified rows; only a
run that publishes tables writes and numbers them.

Routing keeps the feed's own semantics: duplicates are ranked *before*
validation, so an invalid newest row can hold rank 1 and push a valid older row
into quarantine as a duplicate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import cleaning as C
from ..functions.times import moment
from ..operators.ordering import number_rows
from ..operators.partitioning import spread_if_narrow
from ..sources.tables import write_table

RAW_COLUMNS = (
    "first_name_raw", "last_name_raw", "email_raw", "phone_raw", "age_raw", "city_raw",
    "country_raw", "order_date_raw", "product_id_raw", "quantity_raw", "unit_price_raw",
)
STAGING_COLUMNS = ("staging_id", "source_file", *RAW_COLUMNS, "loaded_at")

#: Quarantine reasons, in the order they are tested (first failing wins).
REASON_NAME = "Eksik ad veya soyad"
REASON_EMAIL = "Gecersiz veya eksik e-posta"
REASON_PHONE = "Gecersiz veya eksik telefon"
REASON_AGE = "Gecersiz yas"
REASON_DATE = "Gecersiz tarih"
REASON_PRODUCT = "Gecersiz urun"
REASON_QUANTITY = "Gecersiz miktar"
REASON_PRICE = "Gecersiz fiyat"
REASON_DUPLICATE = "Duplicate kayit"
REASON_OTHER = "Diger is kurali ihlali"

CANDIDATE_COLUMNS = (
    "source_staging_id", "first_name_clean", "last_name_clean", "full_name", "email", "phone",
    "age", "age_group", "customer_segment", "city", "country_code", "order_date", "product_id",
    "quantity", "unit_price", "rn",
)

FINAL_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("source_staging_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("product_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])

REJECTED_SCHEMA = T.StructType([
    T.StructField("rejected_id", T.LongType()),
    T.StructField("staging_id", T.LongType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("raw_record", T.StringType()),
    T.StructField("rejected_at", T.TimestampType()),
])

QUALITY_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DecimalType(18, 4)),
    T.StructField("metric_unit", T.StringType()),
    T.StructField("measured_at", T.TimestampType()),
])


# ---------------------------------------------------------------- cleaning


def cleaned_fields(staging: DataFrame) -> DataFrame:
    """Staging rows plus every cleaned field (no lookup, no ranking)."""
    first = C.clean_name("first_name_raw")
    last = C.clean_name("last_name_raw")
    out = staging.withColumns({
        "first_name_clean": first,
        "last_name_clean": last,
        "email": C.clean_email("email_raw"),
        "phone": C.clean_phone("phone_raw"),
        "age": C.clean_age("age_raw"),
        "order_date": C.clean_date("order_date_raw"),
        "product_id": C.clean_product_id("product_id_raw"),
        "quantity": C.clean_quantity("quantity_raw"),
        "unit_price": C.clean_money("unit_price_raw"),
    })
    return out.withColumns({
        "full_name": C.full_name("first_name_clean", "last_name_clean"),
        "age_group": C.age_group("age"),
        "customer_segment": C.customer_segment("quantity", "unit_price"),
    })


def rank_duplicates(df: DataFrame, out_col: str = "rn") -> DataFrame:
    """Rank rows within equal cleaned (email, phone), NULL equal to NULL.

    Newest order first, unknown dates last, ties by the higher staging id.  All
    rows are ranked, valid or not.  Rows lacking both email and phone form one
    (possibly very large) group; the numbering operator splits such a group over
    many tasks.  Returns staging_id, email, phone and the rank.
    """
    return number_rows(
        df.select("staging_id", "email", "phone", "order_date"), ["email", "phone"],
        [F.col("order_date").desc_nulls_last(), F.col("staging_id").desc()],
        out_col=out_col,
    ).drop("order_date")


def contact_fields(staging: DataFrame) -> DataFrame:
    """The cleaned fields that tell duplicates."""
    return staging.select("staging_id", C.clean_email("email_raw").alias("email"), C.clean_phone("phone_raw").alias("phone"),
                          C.clean_date("order_date_raw").alias("order_date"))


def newest_orders(contacts: DataFrame) -> DataFrame:
    """``staging_id`` of the row that :func:`rank_duplicates` ranks first in each (email, phone)."""
    newest = F.max(F.struct("order_date", "staging_id"))  # NULL dates are the smallest
    return contacts.groupBy("email", "phone").agg(newest.alias("_row")).select("_row.staging_id")


def classify(staging: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every staging row with its cleaned, typed and enriched fields, ``duplicate`` (a newer
    row has the same email and phone) and ``reject_reason`` (NULL when accepted).

    The raw columns stay on the row so quarantine can emit the raw record without
    joining back to staging.
    """
    staging = spread_if_narrow(staging.select(*STAGING_COLUMNS))
    newest = newest_orders(contact_fields(staging)).withColumn("_newest", F.lit(True))
    cleaned = C.standardize_city(cleaned_fields(staging), "city_raw", aliases)
    return cleaned.join(newest, "staging_id", "left").withColumn("duplicate", F.col("_newest").isNull()).drop("_newest") \
        .withColumn("reject_reason", reject_reason())


def ranked_candidates(staging: DataFrame, aliases: DataFrame) -> DataFrame:
    """The sixteen candidate fields of every staging row, the duplicate rank among them."""
    staging = spread_if_narrow(staging.select(*STAGING_COLUMNS))
    ranks = rank_duplicates(contact_fields(staging)).select("staging_id", "rn")
    return C.standardize_city(cleaned_fields(staging), "city_raw", aliases).join(ranks, "staging_id") \
        .select(F.col("staging_id").alias("source_staging_id"), *CANDIDATE_COLUMNS[1:])


def reject_reason(duplicates: bool = True) -> Column:
    """The first failing rule of a cleaned row; NULL when the row is accepted.
    ``duplicates=False`` leaves out the duplicate rule."""
    total = C.order_amount("quantity", "unit_price")
    reason = (
        F.when(F.col("first_name_clean").isNull() | F.col("last_name_clean").isNull(), REASON_NAME)
        .when(F.col("email").isNull(), REASON_EMAIL)
        .when(F.col("phone").isNull(), REASON_PHONE)
        .when(F.col("age").isNull(), REASON_AGE)
        .when(F.col("order_date").isNull(), REASON_DATE)
        .when(F.col("product_id").isNull(), REASON_PRODUCT)
        .when(F.col("quantity").isNull(), REASON_QUANTITY)
        .when(F.col("unit_price").isNull(), REASON_PRICE)
    )
    if duplicates:
        reason = reason.when(F.col("duplicate"), REASON_DUPLICATE)
    return reason.when(total > F.lit(C.MAX_MONEY).cast("decimal(12,2)"), REASON_OTHER)


def raw_record_json() -> Column:
    """The fourteen staging columns as one JSON object, NULL fields kept."""
    return F.to_json(
        F.struct(*[F.col(c) for c in STAGING_COLUMNS]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


# ---------------------------------------------------------------- routing


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The classified rows that broke no rule, with their order total."""
    return classified.where(F.col("reject_reason").isNull()) \
        .withColumn("total_amount", C.order_amount("quantity", "unit_price").cast("decimal(12,2)"))


def route_rows(classified: DataFrame, run_time) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected rows, each numbered from 1 by staging id.

    Only ids are sorted: they are numbered by (rejected?, staging id), so accepted
    rows get 1..A and ``rejected_id`` is the number minus A.
    """
    ids = number_rows(classified.select("staging_id", F.col("reject_reason").isNotNull().alias("_rejected")), [],
                      ["_rejected", "staging_id"], out_col="_n")
    accepted_count = ids.where("not _rejected").count()
    numbered = classified.join(ids.select("staging_id", "_n"), "staging_id")
    final = accepted_rows(numbered).select(
        F.col("_n").alias("customer_id"), F.col("staging_id").alias("source_staging_id"), "full_name", "email",
        "phone", "age", "age_group", "customer_segment", "city", "country_code", "order_date", "product_id",
        "quantity", "unit_price", "total_amount", moment(run_time).cast("timestamp").alias("loaded_at"),
    ).to(FINAL_SCHEMA)
    rejected = numbered.where(F.col("reject_reason").isNotNull()).select(
        (F.col("_n") - F.lit(accepted_count)).alias("rejected_id"), "staging_id", "reject_reason",
        raw_record_json().alias("raw_record"), moment(run_time).cast("timestamp").alias("rejected_at"),
    ).to(REJECTED_SCHEMA)
    return final, rejected


def accepted_violations(final: DataFrame) -> DataFrame:
    """Rule violations of accepted rows (empty when the table may be published).

    One row per broken rule with its count: required columns, age range, positive
    quantity, non-negative price, email and phone shape, unique (email, phone) and
    unique source staging id.
    """
    required = [f.name for f in FINAL_SCHEMA.fields if f.name not in ("total_amount", "loaded_at")]
    checks = {
        "not_null": F.count_if(F.greatest(*[F.col(c).isNull().cast("int") for c in required]) == 1),
        "age_range": F.count_if(~F.col("age").between(0, 120)),
        "quantity_positive": F.count_if(F.col("quantity") <= 0),
        "price_non_negative": F.count_if(F.col("unit_price") < 0),
        "email_format": F.count_if(~C.valid_email(F.col("email"))),
        "phone_format": F.count_if(~F.col("phone").rlike(r"\A\+90[0-9]{10}\z")),
    }
    counts = final.agg(*[v.alias(k) for k, v in checks.items()])
    rows = counts.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("rule_name"), F.col(k).alias("violations")) for k in checks
    ])).alias("r")).select("r.*")
    dup_pair = (final.groupBy("email", "phone").count().where("count > 1")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
                .select(F.lit("unique(email,phone)").alias("rule_name"), "violations"))
    dup_src = (final.groupBy("source_staging_id").count().where("count > 1")
               .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))
               .select(F.lit("unique(source_staging_id)").alias("rule_name"), "violations"))
    return rows.unionByName(dup_pair).unionByName(dup_src).where(F.col("violations") > 0)


class PublishRefused(RuntimeError):
    """Accepted rows broke a table rule; nothing was published."""


# ---------------------------------------------------------------- run


def quality_log(classified: DataFrame, run_name: str, run_time) -> DataFrame:
    """The seven before/after metrics as long-format rows, log ids in listed order."""
    final = accepted_rows(classified)
    norm = F.coalesce(C.normalize_email("email_raw"), F.lit(""))
    before = classified.agg(
        F.count("*").alias("row_count"),
        F.count("reject_reason").alias("rejected_count"),
        F.count_if((norm == "") | ~C.valid_email(norm)).alias("invalid_email_count"),
        F.count_if("duplicate").alias("duplicate_count"),
    )
    fnorm = F.coalesce(C.normalize_email("email"), F.lit(""))
    after = final.agg(
        F.count("*").alias("row_count"),
        F.count_if((fnorm == "") | ~C.valid_email(fnorm)).alias("invalid_email_count"),
        F.count_distinct("email", "phone").alias("distinct_pairs"),
    )
    m = before.crossJoin(after.withColumnsRenamed({
        "row_count": "a_row_count", "invalid_email_count": "a_invalid_email_count"}))
    metrics = [
        ("before", "row_count", F.col("row_count")),
        ("after", "row_count", F.col("a_row_count")),
        ("after", "rejected_count", F.col("rejected_count")),
        ("before", "invalid_email_count", F.col("invalid_email_count")),
        ("after", "invalid_email_count", F.col("a_invalid_email_count")),
        ("before", "duplicate_count", F.col("duplicate_count")),
        ("after", "duplicate_count", F.greatest(F.col("a_row_count") - F.col("distinct_pairs"), F.lit(0))),
    ]
    rows = m.select(F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).cast("long").alias("log_id"),
            F.lit(stage).alias("stage"),
            F.lit(name).alias("metric_name"),
            value.cast("decimal(18,4)").alias("metric_value"),
        )
        for i, (stage, name, value) in enumerate(metrics)
    ])).alias("r")).select("r.*")
    return rows.select(
        "log_id", F.lit(run_name).alias("run_name"), "stage", "metric_name", "metric_value",
        F.lit("count").alias("metric_unit"), moment(run_time).cast("timestamp").alias("measured_at"),
    ).to(QUALITY_LOG_SCHEMA)


def run_customer_etl(staging: DataFrame, aliases: DataFrame, out_dir: str,
                     run_time=None, run_name: str = "customer_etl_run") -> dict[str, DataFrame]:
    """Full refresh of candidates, accepted customers, rejected records and the quality log.

    Tables are written under ``out_dir`` (``candidates``, ``final_customers``,
    ``rejected_records``, ``quality_log``) and returned read back from storage,
    together with ``reconciliation`` (staging, final and rejected counts).
    Accepted rows are checked against the table rules before they are written;
    any violation raises :class:`PublishRefused` and publishes nothing.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    candidates = write_table(classify(staging, aliases), f"{out_dir}/candidates")

    final, rejected = route_rows(candidates, run_time)
    violations = accepted_violations(final).collect()
    if violations:
        raise PublishRefused(", ".join(f"{r.rule_name}: {r.violations}" for r in violations))
    final = write_table(final, f"{out_dir}/final_customers", schema=FINAL_SCHEMA)
    rejected = write_table(rejected, f"{out_dir}/rejected_records", schema=REJECTED_SCHEMA)
    log = write_table(quality_log(candidates, run_name, run_time), f"{out_dir}/quality_log", schema=QUALITY_LOG_SCHEMA)
    return {
        "candidates": candidates,
        "final_customers": final,
        "rejected_records": rejected,
        "quality_log": log,
        "reconciliation": reconciliation(candidates),
    }


def reconciliation(classified: DataFrame) -> DataFrame:
    """One row of input and output row counts; staging = final + rejected."""
    return classified.agg(F.count("*").alias("staging_count"), F.count_if(F.col("reject_reason").isNull()).alias("final_count"),
                          F.count("reject_reason").alias("rejected_count"))


# ---------------------------------------------------------------- history

HISTORY_COLUMNS = ("full_name", "city", "country_code", "age_group", "customer_segment")


def dimension_history(staging: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per customer (cleaned email and phone) and period in which their details stayed
    the same: ``valid_from`` the first order date, ``valid_to`` the next period's, NULL for the last.

    Every order that breaks no field rule counts.  Of several on one day the highest staging id
    speaks for the day, so a customer has at most one row per day before periods are formed.
    """
    cleaned = C.standardize_city(cleaned_fields(spread_if_narrow(staging.select(*STAGING_COLUMNS))), "city_raw", aliases) \
        .where(reject_reason(duplicates=False).isNull())
    days = cleaned.groupBy("email", "phone", "order_date").agg(F.max_by(F.struct(*HISTORY_COLUMNS), "staging_id").alias("_state"))
    by_date = Window.partitionBy("email", "phone").orderBy("order_date")
    starts = days.withColumn("_before", F.lag("_state").over(by_date)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return starts.select("email", "phone", F.col("order_date").alias("valid_from"), F.lead("order_date").over(by_date).alias("valid_to"), "_state.*")


# ---------------------------------------------------------------- reports


def _percent(n: Column, d: Column) -> Column:
    """n × 100 / d rounded half-up to 2 places as decimal(18,2); NULL when d is 0."""
    exact = n.cast("decimal(20,0)") * F.lit(100) / F.when(d != 0, d.cast("decimal(20,0)"))
    return F.round(exact, 2).cast("decimal(18,2)")


def candidate_summary(candidates: DataFrame) -> DataFrame:
    required = ["first_name_clean", "last_name_clean", "email", "phone", "age", "order_date",
                "product_id", "quantity", "unit_price"]
    complete = F.greatest(*[F.col(c).isNull().cast("int") for c in required]) == 0
    return candidates.agg(
        F.count("*").alias("candidate_count"),
        F.count_if(complete).alias("valid_candidate_count"),
        F.count_if("duplicate").alias("duplicate_candidate_count"),
    )


def acceptance_rates(recon: DataFrame) -> DataFrame:
    s = F.col("staging_count")
    return recon.select(F.explode(F.array(
        F.struct(F.lit("staging").alias("category"), s.alias("row_count"), _percent(s, s).alias("ratio_percent")),
        F.struct(F.lit("final").alias("category"), F.col("final_count").alias("row_count"),
                 _percent(F.col("final_count"), s).alias("ratio_percent")),
        F.struct(F.lit("rejected").alias("category"), F.col("rejected_count").alias("row_count"),
                 _percent(F.col("rejected_count"), s).alias("ratio_percent")),
    )).alias("r")).select("r.*")


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    return (rejected.groupBy("reject_reason").agg(F.count("*").alias("rejected_count"))
            .orderBy(F.desc("rejected_count"), "reject_reason"))


FILL_RATE_COLUMNS = ("age", "city", "email", "full_name", "order_date", "phone")


def fill_rates(final: DataFrame, columns=FILL_RATE_COLUMNS) -> DataFrame:
    """Percent non-NULL per column in one scan, then unpivoted."""
    agg = final.agg(F.count("*").alias("_n"), *[F.count(c).alias(c) for c in columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _percent(F.col(c), F.col("_n")).alias("fill_rate"))
        for c in columns
    ])).alias("r")).select("r.*")


def clean_ratio(recon: DataFrame) -> DataFrame:
    return recon.select(
        F.col("final_count").alias("final_clean_rows"),
        _percent(F.col("final_count"), F.col("staging_count")).alias("clean_data_percent"),
    )


def source_file_quality(classified: DataFrame) -> DataFrame:
    """Per source file: rows, accepted, rejected, reject share and the top reason."""
    per_reason = classified.groupBy("source_file", "reject_reason").agg(F.count("*").alias("n"))
    top = (per_reason.where(F.col("reject_reason").isNotNull())
           .groupBy("source_file")
           .agg(F.min_by("reject_reason", F.struct(-F.col("n"), F.col("reject_reason"))).alias("_x")))
    totals = per_reason.groupBy("source_file").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("reject_reason").isNull(), F.col("n")).otherwise(0)).alias("accepted"),
        F.sum(F.when(F.col("reject_reason").isNotNull(), F.col("n")).otherwise(0)).alias("rejected"),
    )
    return totals.join(top, totals.source_file.eqNullSafe(top.source_file), "left").select(
        totals.source_file, F.col("row_count").cast("long"), F.col("accepted").cast("long"),
        F.col("rejected").cast("long"), _percent(F.col("rejected"), F.col("row_count")).alias("reject_percent"),
        F.col("_x").alias("top_reason"),
    )


def accepted_customer_summary(final: DataFrame) -> DataFrame:
    g = final.groupBy("city", "age_group", "customer_segment").agg(
        F.count("*").alias("customers"),
        F.sum("total_amount").cast("decimal(18,2)").alias("total_amount"),
    )
    return g.withColumn("avg_amount", F.round(F.col("total_amount") / F.col("customers"), 2).cast("decimal(18,2)"))
