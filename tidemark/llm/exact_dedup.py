"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical after every run of white space became one
space.  Each text hashes to a slot of a directory; a directory entry names a bucket.
A bucket holding too many distinct hashes is split by one more hash bit, and the
directory doubles when a split needs a bit it does not have yet.  Each task owns a
range of buckets and hashes and groups its rows by hash *and* full text, so different
texts with one hash stay apart as separate entries of a chain.  The finished index is a
Parquet table sorted by bucket and hash; documents find their entry in it through the
directory.

All of it is DataFrame work.  Each task that reads texts combines its copies first, so a
text held by a third of the rows reaches its owner as one row per task.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .rows import WHITESPACE, keep_rows, stored, text_key

#: Hash bits that a directory can use at most: 65,536 slots, whatever the input.
MAX_DEPTH = 16


def normalised(text: str | Column) -> Column:
    """The text with each run of white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE, " ")


def _slot(hashed: str) -> Column:
    return F.shiftrightunsigned(hashed, 64 - MAX_DEPTH)


def split_buckets(slots: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The first slot of every bucket, given the number of entries per slot.

    Starts with one bucket.  While a bucket holds more than ``capacity`` entries it is
    cut in half, which doubles the directory when the bucket is as deep as the
    directory.  A bucket of one slot stays whole.
    """
    before = [0, *accumulate(slots.get(k, 0) for k in range(1 << max_depth))]
    buckets, done = [(0, 0)], []
    while buckets:
        first, depth = buckets.pop()
        width = 1 << (max_depth - depth)
        if depth == max_depth or before[first + width] - before[first] <= capacity:
            done.append(first)
        else:
            buckets += [(first, depth + 1), (first + width // 2, depth + 1)]
    return sorted(done)


def _with_bucket(rows: DataFrame, firsts: list[int]) -> DataFrame:
    """Adds ``bucket``, through the directory (one row per slot, 2**MAX_DEPTH at most)."""
    ranges = zip(firsts, [*firsts[1:], 1 << MAX_DEPTH])
    buckets = rows.sparkSession.createDataFrame([(k, *r) for k, r in enumerate(ranges)], "bucket int, low int, high int")
    directory = buckets.select("bucket", F.explode(F.sequence("low", F.col("high") - 1)).alias("slot"))
    return rows.withColumn("slot", _slot("hash").cast("int")).join(F.broadcast(directory), "slot").drop("slot")


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                bucket_entries: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the index of all texts; returns ``(index, postings)``.

    ``index``: one row per distinct normalised text: bucket, hash, text_sha256, keep_id
    (smallest id, null if no row has one), group_size.  ``postings``: one row per
    input row: id, text_key (of the raw text), hash, text_sha256, bucket.
    ``bucket_entries`` is the most distinct hashes in a bucket, by default an equal share
    for each shuffle partition.
    """
    text = normalised(F.col(text_col))
    postings = stored(
        docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), text.alias("_text"))
        .select("id", "text_key", F.xxhash64("_text").alias("hash"), F.sha2("_text", 256).alias("text_sha256")),
        "exact-postings")
    slots = postings.select("hash").distinct().groupBy(_slot("hash").alias("slot")).count().collect()
    share = -(-sum(r["count"] for r in slots) // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    firsts = split_buckets({r["slot"]: r["count"] for r in slots}, bucket_entries or share)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("_text"), F.spark_partition_id().alias("_task"))
    combined = rows.groupBy("_task", "_text").agg(F.min("id").alias("id"), F.count("*").alias("n")) \
        .withColumn("hash", F.xxhash64("_text"))
    chains = _with_bucket(combined, firsts).repartitionByRange("bucket", "hash").groupBy("bucket", "hash", "_text") \
        .agg(F.min("id").alias("keep_id"), F.sum("n").alias("group_size")) \
        .select("bucket", "hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    return stored(chains.sortWithinPartitions("bucket", "hash"), "exact-index"), _with_bucket(postings, firsts)


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest id among the rows with an equal text.  A null text is
    empty; null ids count as larger than any other; rows repeating the smallest id are
    all marked as kept.  An empty table gives an empty result.
    """
    index, postings = build_index(docs, id_col, text_col)
    return postings.join(index, ["bucket", "hash", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), "text_sha256")


def first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of ``docs`` per distinct text: that with the smallest id, ties to
    the smallest ``text_key``."""
    index, postings = build_index(docs, id_col, text_col)
    firsts = postings.join(index, ["bucket", "hash", "text_sha256"]).where("id <=> keep_id") \
        .groupBy("hash", "text_sha256", "id").agg(F.min("text_key").alias("text_key"))
    return keep_rows(docs, firsts, id_col, text_col)
