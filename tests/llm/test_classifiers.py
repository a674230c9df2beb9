"""Held-out accuracy on the test tables, and the defined results for odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, quality, queries, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_languages_of_held_out_documents(spark, folder):
    found = queries.languages(spark, folder).join(table(spark, folder, "documents").select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99


@pytest.mark.parametrize("label, query, recall", [("toxic", queries.toxicity_scores, 0.85), ("quality", queries.quality_scores, 0.98)])
def test_labels_of_held_out_documents(spark, folder, label, query, recall):
    found = query(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").groupBy(label, "predicted").count().collect()
    n = {(r[label], r.predicted): r["count"] for r in found}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > recall
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) > 0.95


def odd(spark):
    return spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "1234 --", "x"), (3, "word " * 40_000, "x")],
                                 "doc_id long, text string, score string")


def test_languages_of_odd_texts(spark):
    known = spark.createDataFrame([("the thing and the other thing", "en"), ("der die das und nicht", "de"), ("text", None), (None, "fr")],
                                  "text string, lang string")
    profiles = language.train(known)
    assert sorted(profiles) == ["de", "en"]
    got = language.predict(odd(spark), profiles).select("doc_id", "score", "prediction.*").collect()
    assert [r.lang for r in got[:4]] == ["und"] * 4 and got[4].lang in profiles
    assert {r.lang for r in language.predict(odd(spark), {}).select("prediction.lang").collect()} == {"und"}


def test_scores_of_odd_texts(spark):
    docs = odd(spark)
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (3, 1, 1), (None, 1, 1), (9, None, None)], "doc_id long, toxic int, quality int")
    for some in (labels, labels.where("toxic = 1"), labels.limit(0)):
        scored = toxicity.with_scores(docs, toxicity.train(docs, some), score_col="_score").collect()
        assert len(scored) == 5 and all(0 <= r._score <= 1 for r in scored)
        stats = quality.with_statistics(docs, "doc_id", "text")
        scored = quality.with_scores(stats, quality.train(stats, some)).collect()
        assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)


def test_isotonic_curve_pools_what_falls():
    edges, chances = quality.isotonic(np.array([0.1, 0.2, 0.3, 0.4]), np.array([0, 2, 1, 4]), np.array([4, 4, 4, 4]))
    assert edges.tolist() == [0.1, 0.1, 0.2, 0.3, 0.4, 0.4] and chances.tolist() == [0, 0, 0.375, 0.375, 1, 1]
