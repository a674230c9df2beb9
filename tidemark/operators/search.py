"""Text search vectors: lexemes with word positions, and an all-terms lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words dropped from search vectors (their positions still count).
STOP_WORDS = ("a", "an", "and", "in", "must", "near", "of", "the", "to", "who")


def search_vectors(df: DataFrame, key: str, text_cols, stop_words=STOP_WORDS) -> DataFrame:
    """One row per (key, lexeme) with the ascending 1-based positions of the lexeme.

    The text is the columns in order (NULL adds nothing), lower-cased; tokens are
    maximal runs of Unicode letters and digits.  No stemming.
    """
    text = F.lower(F.concat_ws(" ", *[F.col(c) for c in text_cols]))
    tokens = df.select(F.col(key), F.posexplode(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0))
                       .alias("pos", "lexeme"))
    kept = tokens.where(~F.col("lexeme").isin(list(stop_words)))
    return kept.groupBy(key, "lexeme").agg(
        F.array_sort(F.collect_list((F.col("pos") + 1).cast("int"))).alias("positions"))


def search_lookup(vectors: DataFrame, key: str, terms) -> DataFrame:
    """Keys whose lexemes include every term (terms are lower-cased)."""
    terms = sorted({t.lower() for t in terms})
    if not terms:
        raise ValueError("at least one search term is required")
    hits = vectors.where(F.col("lexeme").isin(terms)).groupBy(key).agg(F.count_distinct("lexeme").alias("_n"))
    return hits.where(F.col("_n") == len(terms)).select(key)
