import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from tidemark.llm import licenses, queries

# texts made up for the test
TEXTS = [
    None, "", "...", "mit", "MIT License", "x MIT-license\nmit license, Apache LICENSE", "mit license mit license", "mit licenses", "mİt license",
    "GNU General Public License general public", "general public license " * 3000, "word " * 20_000 + "Released under the MIT License.",
    "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-NC-SA 4.0.", "MIT License", "MIT License",
    "Permission is hereby granted, free of charge, to any person obtaining one more copy of this software and associated documentation files",
    "Redistribution and use in source and binary forms, with or without modification, are forbidden in all conditions",
]


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)))
    places = [(k, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
              for k in range(len(words)) if words[k:k + len(p)] == p]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def frame(spark, texts):
    return spark.createDataFrame([(k if k else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, key string")


def test_phrases_match_brute_force(spark):
    rows = licenses.scan(frame(spark, TEXTS).repartition(3)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(TEXTS[r.doc_id or 0]), r


def test_notices_with_changed_words(spark):
    found = {r.doc_id: r for r in licenses.scan(frame(spark, TEXTS)).collect()}
    assert (found[12].labels, found[12].score) == ("cc-by-nc", 1.0)
    assert found[13].labels == "" and found[17].labels == ""
    assert found[16].labels == "mit" and 0.8 <= found[16].score < 1
    assert found[11].labels == "mit" and found[11].base_labels == "mit"


def test_repeated_rows_and_no_python(spark):
    df = frame(spark, TEXTS)
    rows = licenses.scan(df.unionByName(df)).collect()
    assert len(rows) == 2 * len(TEXTS) and {r.n_base for r in rows if r.doc_id == 4} == {1}
    plan = licenses.scan(df.select("doc_id", F.upper("text").alias("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert licenses.scan(frame(spark, TEXTS).limit(0)).count() == 0


def test_whole_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = queries.license_labels(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(texts[r.doc_id])
