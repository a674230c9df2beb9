"""The operators applied to whole tables: each takes the session and a data folder."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_dedup, hard_negatives, language, licenses, neighbours, packing, quality, repeated_bytes, repeated_words, \
    sentencepiece, simhash, toxicity, vector_codes
from .rows import stored
from .vectors import integer_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays (see :mod:`.exact_dedup`)."""
    return exact_dedup.find_duplicates(_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group (see :mod:`.simhash`)."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _fold(id_col: str, folds: int):
    """A document's fold: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside fold 2 of 4."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)))
    profiles = language.train(docs.where("not held_out"))
    return language.predict(docs.select("doc_id", "held_out", "text"), profiles) \
        .select("doc_id", "held_out", F.col("prediction.lang").alias("lang_pred"), F.col("prediction.score").alias("score"))


def _decided(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside fold 1 of 3."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(_fold("doc_id", 3) != 1))
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return _decided(toxicity.with_scores(docs.select("doc_id", held_out, "text"), model))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from labels outside fold 2 of 4."""
    stats = stored(quality.with_statistics(_table(spark, folder, "documents"), "doc_id", "text"), "document-statistics")
    model = quality.train(stats, _table(spark, folder, "labels").where(_fold("doc_id", 4) != 2))
    scored = quality.with_scores(stats, model).withColumnRenamed("id", "doc_id")
    return _decided(scored.withColumn("held_out", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by Euclidean distance."""
    rows = stored(neighbours.usable(_table(spark, folder, "embeddings"), "vec_id", "embedding"), "vectors")
    found = neighbours.nearest(rows.where("id % 100 = 0"), neighbours.build_index(rows))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; a checksum stands for the ids.
    ``tokenizers`` is the folder of the vocabulary files, by default ``TOKENIZER_DIR``."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return packing.pack_documents(_table(spark, folder, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sentencepiece_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text."""
    path = f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encoded = sentencepiece.encode(_table(spark, folder, "documents").select("doc_id", "text"), path)
    decoded = sentencepiece.decode(encoded, path, text_col="_decoded")
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"),
                          (F.coalesce("text", F.lit("")) == F.col("_decoded")).alias("round_trip"))


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier document holds."""
    return repeated_words.remove_repeats(_table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without strings of 200 bytes that occur more than once."""
    return repeated_bytes.remove_repeats(_table(spark, folder, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh counts as the next label."""
    table = _table(spark, folder, "embeddings").where("label is not null")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    rows = stored(integer_vectors(table.select(F.col("vec_id").alias("id"), label, F.col("embedding").alias("vector")), "vector", 256), "integer-vectors")
    return hard_negatives.mine(rows, rows.where("id % 50 = 0"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding and its error; a checksum stands for the codebooks."""
    table = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    codes, books = vector_codes.encode(stored(integer_vectors(table, "vector", 4096, multiple=8), "integer-vectors"))
    by_label = stored(codes.groupBy(F.struct("label").alias("key")).agg(F.sum("error").alias("label_error")), "errors-by-label")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code")
    checksum = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.withColumn("key", F.struct("label")).join(by_label, "key") \
        .select(F.col("id").alias("vec_id"), code, "error", "label_error", F.lit(checksum).alias("codebooks_sha256"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of every document (see :mod:`.licenses`)."""
    return licenses.scan(_table(spark, folder, "documents"))
