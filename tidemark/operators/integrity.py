"""Whole-table integrity checks and table maintenance.

A database enforces keys and rules on every write; a data lake checks whole
tables after a load instead.  Each check returns violations as rows
``(table_name, rule_name, row_key, ...)`` so they can be stored, counted or used to
refuse publication.  ``row_key`` renders a row's identifying values as text joined
by ``|`` (timestamps as ``yyyy-MM-dd HH:mm:ss.ffffff``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import ts_text
from ..functions.times import moment


def value_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return ts_text(c)
    return c.cast("string")


def row_key(df: DataFrame, cols) -> Column:
    """Identifying values joined by '|' (NULL rendered as an empty string)."""
    return F.concat_ws("|", *[F.coalesce(value_text(df, c), F.lit("")) for c in cols])


def check_unique(df: DataFrame, table: str, key) -> DataFrame:
    """Key values held by more than one row; keys containing NULL are exempt.

    Output: table_name, rule_name ``unique(a,b)``, row_key, occurrences.
    """
    key = [key] if isinstance(key, str) else list(key)
    present = df.where(F.greatest(*[F.col(c).isNull().cast("int") for c in key]) == 0) if len(key) > 1 \
        else df.where(F.col(key[0]).isNotNull())
    counts = present.groupBy(*key).agg(F.count("*").alias("occurrences")).where(F.col("occurrences") > 1)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(f"unique({','.join(key)})").alias("rule_name"),
        row_key(counts, key).alias("row_key"),
        F.col("occurrences").cast("long").alias("occurrences"),
    )


def check_values(df: DataFrame, table: str, id_cols, required=(), rules=None, dedupe: bool = True) -> DataFrame:
    """Missing required values and failing rules, in one scan of ``df``.

    ``rules`` maps a rule name to ``(column, predicate)``; a NULL predicate result
    passes, as in a SQL CHECK constraint.  Output: table_name, rule_name, row_key,
    bad_value (NULL for ``not_null`` rules).  Exact repeated rows report once
    (``dedupe=False`` leaves that to the caller, e.g. once over several checks).
    """
    rules = rules or {}
    failures = [
        F.when(F.col(c).isNull(), F.struct(F.lit(f"not_null({c})").alias("rule_name"),
                                           F.lit(None).cast("string").alias("bad_value")))
        for c in required
    ] + [
        F.when(~F.coalesce(pred, F.lit(True)), F.struct(F.lit(name).alias("rule_name"),
                                                        value_text(df, col).alias("bad_value")))
        for name, (col, pred) in rules.items()
    ]
    if not failures:
        return df.sparkSession.createDataFrame([], "table_name string, rule_name string, row_key string, bad_value string")
    flagged = df.select(row_key(df, id_cols).alias("row_key"),
                        F.filter(F.array(*failures), lambda x: x.isNotNull()).alias("_f"))
    out = flagged.where(F.size("_f") > 0).select("row_key", F.explode("_f").alias("f"))
    out = out.select(F.lit(table).alias("table_name"), F.col("f.rule_name"), "row_key", F.col("f.bad_value"))
    return out.distinct() if dedupe else out


def check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_table: str,
                      parent_column: str, id_cols, dedupe: bool = True) -> DataFrame:
    """Child rows whose non-NULL reference names no parent row (a left anti join).

    Output: table_name, rule_name ``fk(col->parent.col)``, row_key, bad_value.
    """
    # An anti join only tests existence, so parent keys need no de-duplication
    # (which would cost a shuffle of the parent per rule).
    keys = parent.select(F.col(parent_column).alias("_pk"))
    refs = child.where(F.col(column).isNotNull()).select(row_key(child, id_cols).alias("row_key"),
                                                        F.col(column).alias("_fk"))
    orphans = refs.join(keys, refs["_fk"] == keys["_pk"], "left_anti")
    out = orphans.select(
        F.lit(table).alias("table_name"),
        F.lit(f"fk({column}->{parent_table}.{parent_column})").alias("rule_name"),
        "row_key", F.col("_fk").cast("long").alias("bad_value"),
    )
    return out.distinct() if dedupe else out


def summarize(unique: DataFrame, values: DataFrame, references: DataFrame) -> DataFrame:
    """One row per (table, rule) with violations: kind, count, smallest row key."""
    rows = (unique.select("table_name", "rule_name", "row_key", F.lit("unique").alias("check_kind"))
            .unionByName(values.select("table_name", "rule_name", "row_key", F.lit("value").alias("check_kind")))
            .unionByName(references.select("table_name", "rule_name", "row_key",
                                           F.lit("reference").alias("check_kind"))))
    return rows.groupBy("table_name", "rule_name", "check_kind").agg(
        F.count("*").alias("violations"), F.min("row_key").alias("example_key")) \
        .select("table_name", "rule_name", "check_kind", "violations", "example_key")


class IntegrityError(RuntimeError):
    """A strict load found violations."""


def require_clean(report: DataFrame) -> DataFrame:
    """Raise :class:`IntegrityError` when ``report`` has any row, else return it."""
    bad = report.limit(20).collect()
    if bad:
        raise IntegrityError("; ".join(f"{r.table_name} {r.rule_name}: {r.violations}" for r in bad))
    return report


def cascade_key_update(parent: DataFrame, key: str, children: dict[str, DataFrame], key_map: DataFrame):
    """Renumber ``key`` in ``parent`` and every child referring to it.

    ``key_map`` has columns ``old_id``, ``new_id``.  Returns the new versions of
    the parent and children (dict by name, parent under ``"__parent__"``) with the
    map applied by a left join and ``coalesce(new, old)``.
    """
    m = key_map.select(F.col("old_id"), F.col("new_id"))
    out = {}
    for name, df in {"__parent__": parent, **children}.items():
        j = df.join(m, df[key] == m["old_id"], "left")
        out[name] = j.withColumn(key, F.coalesce(F.col("new_id"), F.col(key))).drop("old_id", "new_id") \
            .select(*df.columns)
    return out


def follow_key_changes(child: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``child`` with its references following ``changes`` (``old_id`` unique, ``new_id``), and
    ``changed``: whether the row's did.  A NULL ``new_id`` empties the reference, as
    ON DELETE SET NULL does."""
    c = changes.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))
    hit = F.col("_old").isNotNull()
    return child.join(c, child[column] == c["_old"], "left").withColumn("changed", hit) \
        .withColumn(column, F.when(hit, F.col("_new")).otherwise(F.col(column))).select(*child.columns, "changed")


def renumber_keys(parent: DataFrame, key: str, requests: DataFrame, blockers: DataFrame) -> DataFrame:
    """Decide requests (``old_id``, ``new_id``) to renumber ``parent``: those whose old id is in
    ``blockers`` (``old_id`` and any counts) fail, each by itself.  One row per parent row
    with a request: ``old_id``, ``new_id`` (the old one if blocked), ``blocked`` and the counts."""
    asked = parent.select(F.col(key).alias("old_id")).join(requests, "old_id").join(blockers.withColumn("_blocks", F.lit(True)), "old_id", "left")
    blocked = F.col("_blocks").isNotNull()
    return asked.withColumns({"blocked": blocked, "new_id": F.when(blocked, F.col("old_id")).otherwise(F.col("new_id"))}).drop("_blocks")


def changed_rows(df: DataFrame, table: str, key: str, id_cols, key_map: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in ``key_map``: table_name, row_key (old values), old and new id."""
    j = df.join(key_map, df[key] == key_map["old_id"], "inner")
    return j.select(F.lit(table).alias("table_name"), row_key(df, id_cols).alias("row_key"),
                    F.col("old_id").cast("long").alias(f"old_{key}"),
                    F.col("new_id").cast("long").alias(f"new_{key}")).distinct()


def delete_with_references(parent: DataFrame, key: str, requests: DataFrame, referrers: dict) -> DataFrame:
    """Decide requested deletes under RESTRICT references.

    ``referrers`` maps a label to ``(child_df, child_key_column, counted_column)``;
    a request is blocked when any child row names it.  Returns one row per request:
    ``key``, ``blocking_<label>`` (distinct counted values) and ``deleted``.
    """
    req = requests.select(key).distinct()
    out = req
    labels = []
    for label, (child, child_col, counted) in referrers.items():
        c = child.select(F.col(child_col).alias(key), F.col(counted).alias("_v")).join(req, key, "left_semi")
        counts = c.groupBy(key).agg(F.count_distinct("_v").alias(f"blocking_{label}"))
        out = out.join(counts, key, "left")
        labels.append(f"blocking_{label}")
    out = out.select(key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in labels])
    deleted = F.lit(True)
    for c in labels:
        deleted = deleted & (F.col(c) == 0)
    return out.withColumn("deleted", deleted)


def apply_updates(df: DataFrame, updates: DataFrame, key: str, now, stamp_col: str = "last_update") -> DataFrame:
    """Apply ``updates`` (key plus new values) and stamp ``stamp_col`` with ``now``
    on every updated row, changed or not.  Adds boolean column ``updated``."""
    cols = [c for c in updates.columns if c != key]
    u = updates.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in cols], F.lit(True).alias("_hit"))
    j = df.join(u, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    j = j.withColumns({c: F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in cols})
    ts_type = df.schema[stamp_col].dataType.simpleString()
    j = j.withColumn(stamp_col, F.when(hit, moment(now).cast(ts_type)).otherwise(F.col(stamp_col)))
    return j.withColumn("updated", hit).select(*df.columns, "updated")
