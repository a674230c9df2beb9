import os

from corpus_pipeline import STAGES


def test_stages_on_odd_rows(spark, small_dir):
    """Every stage keeps the columns and leaves documents alone that nothing speaks against."""
    real = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "en", "s", 0), (-1, "", "en", "s", 0), (-2, "a lone text", None, "s", 11)],
                                real.schema)
    for docs in (real.unionByName(odd), real.limit(0)):
        for _, stage in STAGES[:-1]:
            kept = stage(spark, docs, small_dir)
            assert kept.schema.simpleString() == real.schema.simpleString()
            kept = spark.createDataFrame(kept.collect(), real.schema)
            assert kept.count() <= docs.count()
            docs = kept
        ids = {r.doc_id for r in docs.collect()}
        packed = STAGES[-1][1](spark, docs, small_dir).collect()
        assert {r.doc_id for r in packed} == ids and (not packed or -2 in ids)


def test_extra_columns_stay_whatever_their_names(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).limit(60)
    extra = ["_id", "_key", "_score", "score", "row", "id", "key", "text_key", "whole", "parts", "_whole", "_parts", "fingerprint", "root"]
    docs = docs.selectExpr("*", *(f"doc_id as {name}" for name in extra)).cache()
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[name] == r.doc_id for r in rows for name in extra)
    assert STAGES[-1][1](spark, docs, small_dir).count() >= docs.count()
