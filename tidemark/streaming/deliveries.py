"""Delivery-by-delivery upsert of the customer feed, resumable after a stop.

Deliveries are the staging rows of one source file, taken in order of their
earliest ``loaded_at``.  The merge keeps, per cleaned (email, phone), the
best-ranked row seen so far (latest order date, unknown dates last, then higher
staging id) *whether or not it is valid*, because ranking precedes validation:
a newer invalid row still displaces an older valid one.  The published table is
the valid part of that state, so after the last delivery it holds exactly the
rows a full run accepts.

A call first cleans the staging rows whose ``staging_id`` no earlier call has seen, of new
files and of known ones, and stores them by delivery.  A marker file per delivery then
makes its rows part of the table, all at once; :func:`current_customers` reads the table as
of the last marker at any time.  Stored deliveries are folded into a base table now and
then.  Nothing is overwritten or deleted: what a stop leaves unfinished is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators.ordering import number_rows
from ..plans import customer_etl as E
from ..sources.tables import committed_attempt, list_dir, write_attempt, write_text_file

RANK_ORDER = ("order_date", "staging_id")
STATE_COLUMNS = ("email", "phone", "staging_id", "order_date", "valid", "full_name", "age", "age_group",
                 "customer_segment", "city", "country_code", "product_id", "quantity", "unit_price")
STATE_SCHEMA = ("email string, phone string, staging_id long, order_date date, valid boolean, full_name string, age int, "
                "age_group string, customer_segment string, city string, country_code string, product_id int, quantity int, "
                "unit_price decimal(12,2)")
STORED_SCHEMA = STATE_SCHEMA + ", pos long"


def _ranked_best(df: DataFrame) -> DataFrame:
    """Per (email, phone): the best-ranked row.  Rows without either take no part."""
    rank = F.struct(F.col("order_date").isNotNull(), F.col("order_date"), F.col("staging_id"))
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS if c not in ("email", "phone")])
    return df.where("email is not null and phone is not null").groupBy("email", "phone").agg(F.max_by(row, rank).alias("r")) \
        .select("email", "phone", *[F.col("r." + c).alias(c) for c in STATE_COLUMNS if c not in ("email", "phone")])


def delivery_candidates(rows: DataFrame, aliases: DataFrame, extra=()) -> DataFrame:
    """Every row cleaned, also those without an email or phone."""
    c = C.standardize_city(E.cleaned_fields(rows), "city_raw", aliases)
    valid = E.reject_reason(duplicates=False).isNull()
    return c.withColumn("valid", valid).select(*STATE_COLUMNS, *extra)


def published(state: DataFrame) -> DataFrame:
    t = state.where("valid")
    return t.select(
        F.col("staging_id").alias("source_staging_id"), "full_name", "email", "phone", "age", "age_group",
        "customer_segment", "city", "country_code", "order_date", "product_id", "quantity", "unit_price",
        C.order_amount("quantity", "unit_price").cast("decimal(12,2)").alias("total_amount"),
        F.col("staging_id").alias("customer_id"),
        F.current_timestamp().alias("loaded_at"))


def _stored(spark: SparkSession, root: str) -> list[str]:
    """Folders of the finished batches of deliveries."""
    return [done for b in list_dir(spark, f"{root}/batches") if (done := committed_attempt(spark, f"{root}/batches/{b}/rows"))]


def store_new_deliveries(spark: SparkSession, staging: DataFrame, aliases: DataFrame, root: str) -> int:
    """Clean and store the rows not seen before; returns the number of deliveries so far.

    A row is known by its ``staging_id``, so rows of a known file are taken whatever their
    load time; they are a further delivery of it.  Deliveries are numbered by earliest load
    time, then file name, after those of earlier calls.
    """
    done, count = _stored(spark, root), _committed(spark, root)
    if done:
        seen = spark.read.schema(STORED_SCHEMA).parquet(*done)
        count = max(count, (seen.agg(F.max("pos")).first()[0] or 0) + 1)
        staging = staging.join(seen.select("staging_id"), "staging_id", "left_anti").select(staging.columns)
    firsts = staging.groupBy("source_file").agg(F.min("loaded_at").alias("first"))
    order = number_rows(firsts, [], [F.asc_nulls_last("first"), F.asc_nulls_last("source_file")], "pos", start=count - 1)
    new = order.count()
    if new:
        same = staging["source_file"].eqNullSafe(order["source_file"])
        rows = staging.join(order, same).select(staging["*"], "pos")
        write_attempt(delivery_candidates(rows, aliases, extra=["pos"]), f"{root}/batches/{len(done):08d}/rows")
    return count + new


def _committed(spark: SparkSession, root: str) -> int:
    """How many deliveries are part of the table."""
    return len([m for m in list_dir(spark, f"{root}/_commits") if m.isdigit()])


def _base(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """The newest base table and the number of deliveries folded into it."""
    folders = [n for n in list_dir(spark, f"{root}/base") if committed_attempt(spark, f"{root}/base/{n}")]
    return (committed_attempt(spark, f"{root}/base/{folders[-1]}"), int(folders[-1])) if folders else (None, 0)


def _state(spark: SparkSession, root: str) -> DataFrame:
    """The best-ranked row per key over the base and the deliveries committed after it."""
    base, folded = _base(spark, root)
    empty = spark.createDataFrame([], STATE_SCHEMA)
    state = spark.read.schema(STATE_SCHEMA).parquet(base) if base else empty
    rows = _stored(spark, root)
    if rows:
        later = (F.col("pos") >= folded) & (F.col("pos") < _committed(spark, root))
        state = state.unionByName(spark.read.schema(STORED_SCHEMA).parquet(*rows).where(later).drop("pos"))
    return _ranked_best(state)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer table as of the last committed delivery."""
    return published(_state(spark, root))


def upsert_deliveries(spark: SparkSession, staging: DataFrame, aliases: DataFrame, root: str,
                      stop_after: int | None = None, fold_after: int = 64) -> DataFrame:
    """Apply every delivery that is not part of the table yet, in order; returns the table.

    ``stop_after`` ends the call after that many deliveries.  ``fold_after`` is the number
    of deliveries from which on they are folded into a new base table.
    """
    total, done = store_new_deliveries(spark, staging, aliases, root), _committed(spark, root)
    for pos in range(done, total if stop_after is None else min(total, done + stop_after)):
        write_text_file(spark, f"{root}/_commits/{pos:08d}", str(pos))
    done = _committed(spark, root)
    if done - _base(spark, root)[1] >= fold_after:
        write_attempt(_state(spark, root), f"{root}/base/{done:08d}")
    return current_customers(spark, root)
