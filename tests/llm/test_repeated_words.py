import random
from hashlib import sha256

from tidemark.llm.repeated_words import levels, remove_repeats


def brute(rows, n):
    words = [(t or "").encode().split() for _, t in rows]
    ids = [2**63 if i is None else i for i, _ in rows]
    first = {}
    for i, w in zip(ids, words):
        for k in range(len(w) - n + 1):
            key = tuple(w[k:k + n])
            first[key] = min(i, first.get(key, i))
    out = []
    for (i, _), own, w in zip(rows, ids, words):
        gone = {j for k in range(len(w) - n + 1) if first[tuple(w[k:k + n])] < own for j in range(k, k + n)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        out.append((i, len(w), len(gone), kept.decode(), sha256(kept).hexdigest()))
    return sorted(out, key=str)


def texts(rng, count):
    """Made-up texts that share passages of various lengths, some with small changes."""
    words = [f"w{k}" for k in range(300)] + ["é", "Ünder"]
    passages = [rng.choices(words, k=rng.randint(5, 60)) for _ in range(12)] + [["la"] * 40]
    out = []
    for _ in range(count):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choices(words, k=rng.randint(0, 15)) + list(rng.choice(passages))
            if text and rng.random() < 0.3:
                text[rng.randrange(len(text))] = "changed"
        out.append(rng.choice([" ", "  ", "\n"]).join(text))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(1)
    made = texts(rng, 150)
    rows = [(k * 3 % 151, t) for k, t in enumerate(made)] + [(None, made[0]), (None, made[5]), (7, None), (7, made[9]), (7, made[9]), (8, "")]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, id int, anchor string")
    for n in (32, 20, 7):
        assert sorted(map(tuple, remove_repeats(df, length=n).collect()), key=str) == brute(rows, n)


def test_lengths_double_up_to_half_the_wanted_one():
    assert levels(50) == [13, 25] and levels(200) == [13, 25, 50, 100] and levels(7) == [4]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
