import hashlib
import re

from tidemark.llm import exact_dedup

# texts made up for the test: white space variants, empty, null and a long text
ROWS = [(5, "a  b"), (2, "a\tb"), (9, "a b"), (3, None), (4, ""), (7, "x" * 50_000), (6, "x" * 50_000), (8, " a b"),
        (None, "a\n b"), (None, "only"), (1, "é"), (1, "é"), (10, "a b")]
SCHEMA = "doc_id long, text string, kept string, hash int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", k) for k, (i, t) in enumerate(rows)], SCHEMA)


def brute(rows):
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    out = []
    for (i, _), t in zip(rows, norm):
        ids = [j for (j, _), u in zip(rows, norm) if u == t]
        keep = min((j for j in ids if j is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(t.encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    assert sorted(map(tuple, exact_dedup.find_duplicates(frame(spark, ROWS)).collect()), key=str) == brute(ROWS)


def test_small_buckets_split(spark):
    rows = [(k, f"text {k % 300}") for k in range(900)]
    index, _ = exact_dedup.build_index(frame(spark, rows), bucket_entries=10)
    sizes = {r["bucket"]: r["count"] for r in index.groupBy("bucket").count().collect()}
    assert sum(sizes.values()) == 300 and max(sizes.values()) <= 10


def test_documents_find_their_entry_through_a_split_directory(spark):
    rows = [(k, f"text {k % 300}") for k in range(900)]
    index, postings = exact_dedup.build_index(frame(spark, rows))
    entries = {(r["bucket"], r["hash"]): r["group_size"] for r in index.collect()}
    assert len({bucket for bucket, _ in entries}) >= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [entries[r["bucket"], r["hash"]] for r in postings.collect()] == [3] * 900


def test_split_buckets_halves_only_full_ones():
    assert exact_dedup.split_buckets({0: 3, 1: 3, 7: 1}, 4, max_depth=3) == [0, 1, 2, 4]
    assert exact_dedup.split_buckets({5: 100}, 4, max_depth=3) == [0, 4, 5, 6]
    assert exact_dedup.split_buckets({}, 4, max_depth=3) == [0]


def test_one_whole_row_of_each_text_stays(spark):
    kept = exact_dedup.first_copies(frame(spark, ROWS))
    assert kept.columns == ["doc_id", "text", "kept", "hash"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["2", "3", "6", "8", "None", "1", "10"])


def test_empty_table(spark):
    assert exact_dedup.find_duplicates(frame(spark, [])).count() == 0
    assert exact_dedup.first_copies(frame(spark, [])).count() == 0
