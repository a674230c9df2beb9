import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np

from tidemark.llm import repeated_bytes


def brute(rows, n):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[k:k + n] for t in texts for k in range(len(t) - n + 1))
    out = []
    for (i, _), t in zip(rows, texts):
        gone = {j for k in range(len(t) - n + 1) if seen[t[k:k + n]] > 1 for j in range(k, k + n)}
        kept = bytes(c for k, c in enumerate(t) if k not in gone)
        spans = sum(removed for removed, _ in groupby(k in gone for k in range(len(t))))
        out.append((i, len(t), len(gone), spans, sha256(kept).hexdigest()))
    return sorted(out, key=str)


def texts(rng, count):
    """Made-up texts that share passages of various lengths."""
    chars = "abcdefgh é\n"
    passages = ["".join(rng.choices(chars, k=rng.randint(10, 200))) for _ in range(12)] + ["ab" * 50, "x" * 120]
    out = []
    for _ in range(count):
        text = ""
        for _ in range(rng.randint(0, 5)):
            text += "".join(rng.choices(chars, k=rng.randint(0, 40))) + rng.choice(passages)
            if rng.random() < 0.3:
                k = rng.randrange(len(text))
                text = text[:k] + "#" + text[k + 1:]
        out.append(text)
    return out


def test_transform_matches_brute_force():
    rng = random.Random(2)
    for n in (3, 30, 60):
        some = [t.encode() for t in texts(rng, 25)] + [b"", b"abc"]
        seen = Counter(t[k:k + n] for t in some for k in range(len(t) - n + 1))
        want = [k + n <= len(t) and seen[t[k:k + n]] > 1 for t in some for k in range(len(t) + 1)]
        assert np.array_equal(repeated_bytes.repeated_starts(some, n), want)


def test_removal_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    made = texts(rng, 150)
    rows = [(k * 3 % 151, t) for k, t in enumerate(made)] + [(None, made[0]), (None, "short"), (7, None), (7, made[9]), (7, made[9]), (8, "")]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, anchor string")
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for n, most in ((60, 2000), (60, 2), (33, 3)):
        monkeypatch.setattr(repeated_bytes, "MOST_FRAGMENTS", most)
        got = repeated_bytes.remove_repeats(df, length=n).select(columns).collect()
        assert sorted(map(tuple, got), key=str) == brute(rows, n)


def test_transform_counts_copies():
    some, n = [b"abcdef", b"xyz", b"cdefgh", b""], 4
    mask = repeated_starts_of(some, n, [2, 3, 1, 2])
    assert mask == [[0, 1, 2], [], [0], []]


def repeated_starts_of(texts, length, copies):
    mask, at, out = repeated_bytes.repeated_starts(texts, length, copies), 0, []
    for t in texts:
        out.append(np.flatnonzero(mask[at:at + len(t) + 1]).tolist())
        at += len(t) + 1
    return out


def test_every_repeated_fragment_goes_through_the_transform(spark, monkeypatch):
    rng = random.Random(4)
    copied = ["".join(rng.choices("abcdefgh ", k=150)) for _ in range(3)]  # made up for the test
    rows = [(k, copied[k % 3]) for k in range(9)] + [(9, "".join(rng.choices("abcdefgh ", k=150)))]
    monkeypatch.setattr(repeated_bytes, "repeated_starts", lambda texts, length, copies=None: np.zeros(sum(map(len, texts)) + len(texts), bool))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert repeated_bytes.remove_repeats(df, length=60).where("n_removed > 0").count() == 0


def test_empty_table(spark):
    assert repeated_bytes.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
