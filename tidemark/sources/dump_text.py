"""Tab-separated dump text: reading it back into typed tables.

Format: one line per row, fields separated by tabs, ``\\N`` for NULL, backslash
escapes for backslash, tab, newline and carriage return, booleans ``t``/``f``,
binary as ``\\x`` and hex, arrays as ``{a,"b c"}`` literals, and an end marker line
``\\.`` followed by blank lines.  Escaped newlines keep every row on one line, so
files split freely across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

END_MARKER = "\\."
NULL_TOKEN = "\\N"

# Array elements: a quoted element (with backslash escapes) or a bare one.
_ARRAY_ELEMENT = r'"(?:[^"\\]|\\.)*"|[^,{}]+'


def unescape(field: Column) -> Column:
    """Undo backslash escapes.  Splitting on an escaped backslash first keeps
    ``\\\\t`` (a backslash followed by ``t``) from turning into a tab."""
    pieces = F.split(field, r"\\\\")
    fixed = F.transform(
        pieces,
        lambda p: F.regexp_replace(F.regexp_replace(F.regexp_replace(p, r"\\t", "\t"), r"\\n", "\n"), r"\\r", "\r"),
    )
    return F.array_join(fixed, "\\")


def _array_value(text: Column) -> Column:
    tokens = F.regexp_extract_all(text, F.lit(_ARRAY_ELEMENT), 0)

    def element(t):
        quoted = t.startswith('"')
        inner = F.regexp_replace(F.regexp_replace(F.substring(t, 2, 1 << 30), r'"\z', ""), r'\\(.)', "$1")
        return F.when(quoted, inner).when(t == "NULL", F.lit(None).cast("string")).otherwise(t)

    return F.transform(tokens, element)


def typed_field(text: Column, dtype: T.DataType) -> Column:
    """Cast one unescaped field to ``dtype``."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BinaryType):
        return F.unhex(F.regexp_replace(text, r"\A\\x", ""))
    if isinstance(dtype, T.BooleanType):
        return F.when(text == "t", True).when(text == "f", False)
    if isinstance(dtype, T.ArrayType):
        return _array_value(text)
    return text.cast(dtype)


def read_dump_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one table's dump text under its declared ``schema``."""
    lines = spark.read.text(path, wholetext=False)
    data = lines.where((F.col("value") != END_MARKER) & (F.col("value") != ""))
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = fields[i]
        cols.append(F.when(raw == NULL_TOKEN, F.lit(None)).otherwise(typed_field(unescape(raw), f.dataType))
                    .cast(f.dataType).alias(f.name))
    bad = F.size(fields) != len(schema.fields)
    checked = data.where(F.when(bad, F.raise_error(F.concat(F.lit("malformed dump line: "), F.col("value"))))
                         .isNull())
    return checked.select(*cols)
