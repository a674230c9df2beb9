"""Text helpers built from Spark's JVM string functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and newlines are kept."""
    return F.trim(col_(c))


def blank_to_null(c) -> Column:
    """NULL for NULL or an empty string, else the value."""
    c = col_(c)
    return F.when(c != "", c)


def digits_only(c) -> Column:
    """Keep ASCII digits only; NULL counts as the empty string."""
    return F.regexp_replace(F.coalesce(col_(c), F.lit("")), "[^0-9]", "")


def capitalize_words(c) -> Column:
    """Lower-case, then capitalise the first character of every run of letters/digits.

    ``anne-marie o'neil`` becomes ``Anne-Marie O'Neil``: a new word starts after any
    character that is neither a letter nor a digit.  ``initcap`` alone only starts
    words after a space, so a space is put after every such character, ``initcap``
    runs, and the added spaces are taken out again -- all JVM-side string
    functions, no per-element lambdas.  ``initcap`` gives digraph letters such as ``ǆ``
    a title case of their own, which becomes upper case.
    """
    spaced = F.regexp_replace(F.lower(col_(c)), r"([^\p{L}\p{N}])", "$1 ")
    return F.translate(F.regexp_replace(F.initcap(spaced), r"([^\p{L}\p{N}]) ", "$1"), "ǅǈǋǲ", "ǄǇǊǱ")


def capitalize_first(c) -> Column:
    """First character upper-cased and the rest lower-cased."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings sorted in binary order; NULL for an empty array."""
    return F.when(F.size(values) > 0, F.array_join(F.array_sort(values), sep))


def ts_text(c) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff`` (fixed six fraction digits)."""
    return F.date_format(col_(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def group_concat(c, sep: str = ", ") -> Column:
    """Aggregate: non-NULL strings of a group sorted in binary order and joined by
    ``sep``; NULL when the group has none."""
    return sorted_join(F.collect_list(col_(c)), sep)


def group_concat_distinct(c, sep: str = ", ") -> Column:
    """Aggregate: like :func:`group_concat` over the distinct values."""
    return sorted_join(F.collect_set(col_(c)), sep)
