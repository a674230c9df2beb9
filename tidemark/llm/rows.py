"""Helpers shared by the operators: stored intermediate tables and row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

WHITESPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared work folder, and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str | Column) -> Column:
    """64-bit content key of a text (null counts as empty)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text are in ``chosen`` (``id``, ``text_key``),
    with all their columns.  Of rows that repeat both, one stays."""
    keyed = docs.select(F.struct("*").alias("row"), F.struct(F.col(id_col)).alias("id"), text_key(F.col(text_col)).alias("key"))
    chosen = chosen.select(F.struct(F.col("id").alias(id_col)).alias("id"), F.col("text_key").alias("key"))
    return keyed.join(chosen, ["id", "key"], "left_semi").dropDuplicates(["id", "key"]).select("row.*")
