"""Integrity, maintenance and search jobs over the rental schema.

The table specs below state each table's identifying columns, keys, required
columns, value rules and references.  Each job takes (spark, source_dir) and
returns a DataFrame; jobs that change a table write its new version under a fresh
folder in the shared checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import integrity as I
from ..operators.search import search_lookup, search_vectors
from ..session import configure, work_dir
from ..sources.published import new_version, publish
from ..sources.tables import FEED_TABLES, RENTAL_TABLES, read_sized_tables, write_table
from .rental import current_rentals

#: Columns that identify a row in violation reports.
ID_COLUMNS = {
    "film": ["film_id"], "film_category": ["film_id", "category_id"], "actor": ["actor_id"],
    "film_actor": ["actor_id", "film_id"], "inventory": ["inventory_id"], "store": ["store_id"],
    "staff": ["staff_id"], "renter": ["customer_id"], "rental": ["rental_id", "last_update"],
    "payment": ["payment_id"], "city_aliases": ["city_alias"], "staging_customers": ["staging_id"],
}

#: Primary, unique and composite keys.  Rental keys are checked on current rentals.
UNIQUE_KEYS = [
    ("actor", ["actor_id"]), ("film", ["film_id"]), ("film_actor", ["actor_id", "film_id"]),
    ("film_category", ["film_id", "category_id"]), ("inventory", ["inventory_id"]),
    ("renter", ["customer_id"]), ("store", ["store_id"]), ("store", ["manager_staff_id"]),
    ("staff", ["staff_id"]), ("payment", ["payment_id"]), ("city_aliases", ["city_alias"]),
    ("staging_customers", ["staging_id"]),
    ("rental", ["rental_id"]), ("rental", ["rental_date", "inventory_id", "customer_id"]),
]

#: Required (NOT NULL) columns; None means every column of the table.
REQUIRED = {
    "film": ["title", "language_id", "rental_duration", "rental_rate", "replacement_cost", "last_update"],
    "actor": None, "film_actor": None, "film_category": None, "inventory": None, "payment": None,
    "renter": ["store_id", "first_name", "last_name", "address", "activebool", "create_date"],
    "rental": ["rental_date", "inventory_id", "customer_id", "staff_id", "last_update"],
    "staff": ["first_name", "last_name", "store_id", "active", "username", "last_update"],
    "store": ["manager_staff_id", "address", "last_update"],
}

#: Film ratings (enum, case-sensitive) and the release-year domain.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
YEAR_MIN, YEAR_MAX = 1901, 2155

#: References: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]


def _db(spark: SparkSession, source_dir: str, names=RENTAL_TABLES) -> dict[str, DataFrame]:
    configure(spark)
    return read_sized_tables(spark, source_dir, names)


def unique_violations(db: dict[str, DataFrame]) -> DataFrame:
    """Key violations of every table in ``db`` (rental keys on current rentals)."""
    out = None
    rental_columns = [c for table, key in UNIQUE_KEYS if table == "rental" for c in key]
    cur = current_rentals(db["rental"], list(dict.fromkeys(rental_columns))) if "rental" in db else None
    for table, key in UNIQUE_KEYS:
        if table not in db:
            continue
        df = cur if table == "rental" else db[table]
        v = I.check_unique(df, table, key)
        out = v if out is None else out.unionByName(v)
    return out


def value_violations(db: dict[str, DataFrame]) -> DataFrame:
    """Required-value, enum and domain violations of the rental tables."""
    out = None
    for table, required in REQUIRED.items():
        df = db[table]
        rules = {}
        if table == "film":
            rules = {
                "rating_enum": ("rating", F.col("rating").isin(list(RATINGS))),
                "year_domain": ("release_year", F.col("release_year").between(YEAR_MIN, YEAR_MAX)),
            }
        v = I.check_values(df, table, ID_COLUMNS[table], required or df.columns, rules, dedupe=False)
        out = v if out is None else out.unionByName(v)
    return out.distinct()


def reference_violations(db: dict[str, DataFrame]) -> DataFrame:
    """Orphan references of the rental tables."""
    out = None
    for child, col, parent, pcol in FOREIGN_KEYS:
        v = I.check_foreign_key(db[child], child, col, db[parent], parent, pcol, ID_COLUMNS[child], dedupe=False)
        out = v if out is None else out.unionByName(v)
    return out.distinct()


def check_unique_keys(spark, source_dir):
    """Repeated primary, unique and composite keys across the rental and feed tables."""
    return unique_violations(_db(spark, source_dir, RENTAL_TABLES + FEED_TABLES))


def check_value_rules(spark, source_dir):
    """Missing required values and values breaking enum or domain rules."""
    return value_violations(_db(spark, source_dir))


def check_foreign_keys(spark, source_dir):
    """Child rows whose reference names no parent row."""
    return reference_violations(_db(spark, source_dir))


def integrity_report(spark, source_dir, strict: bool = False):
    """Violations per (table, rule); with ``strict`` any violation raises."""
    db = _db(spark, source_dir, RENTAL_TABLES + FEED_TABLES)
    report = I.summarize(unique_violations(db), value_violations(db), reference_violations(db))
    return I.require_clean(report) if strict else report


FILM_CHILDREN = {"film_category": "film_id", "film_actor": "film_id", "inventory": "film_id"}


def cascade_film_keys(db: dict[str, DataFrame], key_map: DataFrame, out_dir: str) -> DataFrame:
    """Renumber films by ``key_map`` (old_id, new_id), write new versions of film
    and its children, and return one row per changed row."""
    new = I.cascade_key_update(db["film"], "film_id", {t: db[t] for t in FILM_CHILDREN}, key_map)
    for name, df in new.items():
        write_table(df, f"{out_dir}/{'film' if name == '__parent__' else name}")
    report = I.changed_rows(db["film"], "film", "film_id", ID_COLUMNS["film"], key_map)
    for t in FILM_CHILDREN:
        report = report.unionByName(I.changed_rows(db[t], t, "film_id", ID_COLUMNS[t], key_map))
    return report


def delete_inactive_renters(db: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Delete renters with ``activebool`` false unless rentals or payments name them."""
    requests = db["renter"].where(~F.col("activebool")).select("customer_id")
    decision = I.delete_with_references(db["renter"], "customer_id", requests, {
        "rentals": (db["rental"], "customer_id", "rental_id"),
        "payments": (db["payment"], "customer_id", "payment_id"),
    })
    gone = decision.where("deleted").select("customer_id")
    write_table(db["renter"].join(gone, "customer_id", "left_anti"), f"{out_dir}/renter")
    return decision


def delete_with_references(spark, source_dir):
    """Delete inactive renters unless rentals or payments name them; report blockers."""
    return delete_inactive_renters(_db(spark, source_dir), work_dir(spark, "delete_with_references"))


def film_search_vectors(spark, source_dir):
    """Lexemes with word positions per film, from title and description."""
    film = _db(spark, source_dir, ["film"])["film"]
    return search_vectors(film, "film_id", ["title", "description"])


def film_search_lookup(spark, source_dir, terms=("lighthouse", "locksmith")):
    """Films whose title or description contains every search term."""
    film = _db(spark, source_dir, ["film"])["film"]
    hits = search_lookup(search_vectors(film, "film_id", ["title", "description"]), "film_id", terms)
    return film.select("film_id", "title").join(hits, "film_id", "left_semi")


PAYMENT_CHECKS = (
    ("orphan_rental", "rental_id", "rental", "rental_id"),
    ("orphan_customer", "customer_id", "renter", "customer_id"),
    ("orphan_staff", "staff_id", "staff", "staff_id"),
)


def load_payment_facts(db: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Drop repeated deliveries, quarantine payments with broken references (first
    failing check wins), write both tables (full refresh) and return them."""
    pay = db["payment"].distinct()
    flagged = pay
    reasons = []
    for reason, col, parent, pcol in PAYMENT_CHECKS:
        keys = db[parent].select(F.col(pcol).alias(f"_{reason}")).distinct().withColumn(f"_{reason}_ok", F.lit(True))
        flagged = flagged.join(keys, flagged[col] == keys[f"_{reason}"], "left").drop(f"_{reason}")
        reasons.append((reason, f"_{reason}_ok"))
    why = None
    for reason, ok in reasons:
        cond = F.col(ok).isNull()
        why = F.when(cond, reason) if why is None else why.when(cond, reason)
    flagged = flagged.withColumn("reason", why).drop(*[ok for _, ok in reasons])
    flagged = write_table(flagged, f"{out_dir}/payment_checked")
    clean = write_table(flagged.where(F.col("reason").isNull()).select(*pay.columns), f"{out_dir}/payment_clean")
    quarantine = write_table(flagged.where(F.col("reason").isNotNull()), f"{out_dir}/payment_quarantine")
    return {"clean": clean, "quarantine": quarantine}


def payment_fact_load(spark, source_dir, place=None):
    """Validated payment facts: repeats dropped, broken references quarantined.  Both tables
    replace those published at ``place``, if one is given."""
    place = place or work_dir(spark, "payment_fact_load")
    version = new_version(place)
    tables = load_payment_facts(_db(spark, source_dir), version)
    publish(spark, place, version)
    return tables["clean"]


def snapshot_all_tables(spark, source_dir, database: str = "rental", label: str = "daily", now=None,
                        min_bytes: int = 1024):
    """Snapshot the twelve rental and feed tables; returns the manifest."""
    import datetime as dt

    from .snapshots import snapshot_tables

    db = _db(spark, source_dir, FEED_TABLES + RENTAL_TABLES)
    now = now or dt.datetime(2026, 10, 1)
    return snapshot_tables(spark, db, work_dir(spark, "snapshots"), database, label, now, min_bytes)
