"""License notices in texts, found by voting for diagonals.

Every run of five words, and of two for templates with fewer than five, is hashed and joined
with the same runs of the templates.  A match at word p of the text and word t of a template votes for the
diagonal p - t.  Words that were added to a notice or left out move the rest of it to another
diagonal close by, so neighbouring diagonals are merged.  What they cover together must be most
of the template's words.

Only matches are shuffled.  The templates are a small table that every task gets.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .rows import text_key

#: Base labels: phrases whose every occurrence counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Wordings of well-known license notices, by label.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
]
#: Words in a run: the larger number for every template that has so many.
RUN_SIZES = (2, 5)
#: The share of a template's words to be found, and how far merged diagonals are apart, per word of the template.
LEAST_SHARE = 0.8
SHIFT = 0.125
#: What stands between words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN), "")


def _runs(rows: DataFrame) -> DataFrame:
    """The runs of words in the texts of ``rows``: run (its words, joined by spaces), run_words
    (its size), place and hash, with the other columns.  The last runs of a text are cut short."""
    def of_size(n: int) -> Column:
        return F.transform("words", lambda word, k: F.struct(F.lit(n).alias("run_words"), k.alias("place"), F.concat_ws(
            " ", word, *(F.get("words", k + j) for j in range(1, n))).alias("run")))

    others = [c for c in rows.columns if c != "text"]
    return rows.withColumn("words", _words(F.translate("text", ascii_uppercase, ascii_lowercase))) \
        .select(*others, F.explode(F.concat(*map(of_size, RUN_SIZES))).alias("r")) \
        .select(*others, "r.*", F.xxhash64("r.run_words", "r.run").alias("hash"))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]]) -> DataFrame:
    """One row per run of a template (two words at least)."""
    rows = [(k, label, k < len(phrases), text) for k, (label, text) in enumerate([*((v, k) for k, v in phrases.items()), *notices])]
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, text string").withColumn("size", F.size(_words(F.col("text"))))
    runs = _runs(table).where((F.col("run_words") == F.when(F.col("size") < RUN_SIZES[1], RUN_SIZES[0]).otherwise(RUN_SIZES[1]))
                              & (F.col("place") + F.col("run_words") <= F.col("size")))
    return runs.select("template", "label", "phrase", "size", "hash", F.col("run").alias("wanted"), F.col("place").alias("at"))


def find_spans(rows: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Where the texts of ``rows`` (``key``, ``text``) hold a template: key, label, phrase (whether
    it is one), place (of its first word, from 0) and share (of the template's words found)."""
    templates = _templates(rows.sparkSession, phrases, notices)
    votes = _runs(rows).join(F.broadcast(templates), "hash").where("run = wanted") \
        .groupBy("key", "template", "label", "phrase", "size", "run_words", (F.col("place") - F.col("at")).alias("diagonal")) \
        .agg(F.min("place").alias("place"), F.collect_set("at").alias("found"))
    order = Window.partitionBy("key", "template").orderBy("diagonal")
    step = F.col("diagonal") - F.lag("diagonal").over(order)
    apart = votes.withColumn("new", F.coalesce(step > F.floor(F.col("size") * SHIFT), F.lit(True)).cast("int")) \
        .withColumn("span", F.sum("new").over(order))
    spans = apart.groupBy("key", "template", "label", "phrase", "size", "run_words", "span") \
        .agg(F.min("place").alias("place"), F.flatten(F.collect_list("found")).alias("found"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("found", lambda t: F.sequence(t, t + F.col("run_words") - 1)))))
    return spans.select("key", "label", "phrase", "place", (covered / F.col("size")).alias("share")) \
        .where(F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(LEAST_SHARE))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] = PHRASES,
         notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The license notices of every row of ``docs``: id, n_words, n_base (places of phrases),
    first_word and last_word (the first and last of these places, null if there are none),
    base_labels and labels (of the phrases, and of all templates; sorted, joined by commas, empty
    if there are none) and score (the largest share of a template's words that was found).

    Words are runs of letters, digits and non-ASCII characters; of the letters, A to Z match in
    either case.  A null text is empty.  Rows may repeat, and ids may be null.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")) \
        .withColumn("key", F.struct("id", text_key("text").alias("text_key")))
    labels = lambda chosen: F.array_join(F.array_sort(F.collect_set(chosen)), ",")
    place = F.when(F.col("phrase"), F.col("place"))
    found = find_spans(rows.select("key", "text"), phrases, notices).groupBy("key").agg(
        F.count_distinct(place).alias("n_base"), F.min(place).alias("first_word"), F.max(place).alias("last_word"),
        labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return rows.select("id", "key", F.size(_words(F.col("text"))).cast("long").alias("n_words")).join(found, "key", "left") \
        .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
                *(F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")), F.coalesce("score", F.lit(0.0)).alias("score"))
