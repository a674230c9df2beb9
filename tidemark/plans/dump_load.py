"""Loading a multi-table dump into typed tables, then validating keys and references.

All tables are loaded (and written) before any check runs, as a database restore
adds constraints only after the data; the checks then run on the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.dump_text import read_dump_text
from ..session import size_shuffles
from ..sources.tables import path_size_bytes, write_table
from .maintenance import reference_violations, unique_violations


def load_dump(spark: SparkSession, dump_dir: str, schemas: dict[str, T.StructType], out_dir: str) -> DataFrame:
    """Read ``<dump_dir>/<table>`` for each table in ``schemas``, write typed tables
    to ``<out_dir>/<table>`` and return per table: row_count, unique_violations,
    orphan_rows."""
    db = {t: write_table(read_dump_text(spark, f"{dump_dir}/{t}", s), f"{out_dir}/{t}") for t, s in schemas.items()}
    size_shuffles(spark, sum(path_size_bytes(spark, f"{out_dir}/{t}") for t in schemas))
    uniq = unique_violations(db).groupBy("table_name").agg(F.count("*").alias("unique_violations"))
    refs = reference_violations(db).groupBy("table_name").agg(F.count("*").alias("orphan_rows"))
    counts = None
    for t, df in db.items():
        c = df.agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    out = counts.join(uniq, "table_name", "left").join(refs, "table_name", "left")
    return out.select("table_name", "row_count",
                      F.coalesce(F.col("unique_violations"), F.lit(0)).cast("long").alias("unique_violations"),
                      F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"))
