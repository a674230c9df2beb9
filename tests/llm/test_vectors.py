import hashlib
import math

import numpy as np
import pytest

from tidemark.llm import hard_negatives, queries, vector_codes
from tidemark.llm.vectors import LARGEST, integer_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, codes string"


def embeddings(count, size=16, seed=5):
    """Made-up vectors: close groups, exact repeats, zeros, and rows that cannot be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    rows = [(k, (centres[k % 6] + rng.normal(size=size) * 0.4).round(3).tolist(), int(rng.integers(0, 10)), "x") for k in range(count)]
    rows[3:6] = [(k, rows[0][1], 1, "x") for k in (3, 4, 5)]
    rows[7] = (7, [0.0] * size, 2, "x")
    rows[50] = (50, rows[50][1], None, "x")
    odd = [None, [1.0] * (size - 1) + [None], [float("nan")] * size, [float("inf")] * size]
    return rows + [(count + k, v, 1, "x") for k, v in enumerate(odd)]


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(embeddings(420), SCHEMA).repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path)


def test_integer_vectors(spark):
    rows = [(1, [-0.001, 0.5], 0, ""), (2, [1e30, -1e30, 1.0], 0, ""), (3, [], 0, ""), (4, None, 0, ""), (5, [None], 0, "")]
    found = integer_vectors(spark.createDataFrame(rows, SCHEMA), "embedding", 256, multiple=4).collect()
    assert {r.vec_id: r.embedding for r in found} == {1: [-1, 128, 0, 0], 2: [LARGEST, -LARGEST, 256, 0], 3: [0] * 4}


def lloyd(rows, scale=4096, parts=8, entries=16, rounds=6):
    """Every part compared with every entry, in every round."""
    cut = {i: [[math.floor(scale * x) for x in part] for part in np.array_split(v, parts)] for i, v, *_ in rows}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    for step in range(rounds + 1):
        away = {i: [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), k) for k, e in enumerate(books[p])) for p in range(parts)] for i, v in cut.items()}
        for p in range(parts if step < rounds else 0):
            for k in range(len(books[p])):
                if own := [cut[i][p] for i in cut if away[i][p][1] == k]:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own)]
    return away, books


def test_codes_match_full_comparison(spark, folder):
    rows = usable(embeddings(420))
    away, books = lloyd(rows)
    checksum = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    errors = {i: sum(d for d, _ in own) for i, own in away.items()}
    by_label = {label: sum(errors[i] for i, _, other, _ in rows if other == label) for *_, label, _ in rows}
    want = [(i, "".join(f"{k:02x}" for _, k in away[i]), errors[i], by_label[label], checksum) for i, _, label, _ in rows]
    assert sorted(map(tuple, queries.compressed_vectors(spark, folder).collect())) == want


def test_only_moved_entries_are_compared():
    rng = np.random.default_rng(2)
    vectors, book = rng.integers(-9, 9, (500, 2)), rng.integers(-9, 9, (16, 2))
    codes, away = vector_codes.nearest_entries(vectors, book, np.arange(16))
    moved = rng.random(16) < 0.3
    new = np.where(moved[:, None], rng.integers(-9, 9, (16, 2)), book)
    found = vector_codes.reassign(vectors, codes, away, new, moved)
    want = vector_codes.nearest_entries(vectors, new, np.arange(16))
    assert all((a == b).all() for a, b in zip(found, want))


def slow_negatives(rows):
    rows = {i: ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows if label is not None}
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1]))
    out = []
    for a in (i for i in rows if i % 50 == 0):
        near = sorted((-score(a, i), i) for i in rows if i != a)
        for s, p in [(-s, i) for s, i in near if rows[i][0] == rows[a][0]][:5]:
            fits = [(-t, i) for t, i in near if rows[i][0] != rows[a][0] and 50 * s <= -100 * t <= 95 * s][:3]
            out += [(a, p, rank, i, s, t) for rank, (t, i) in enumerate(fits, 1)]
    return sorted(out)


def test_hard_negatives_match_full_comparison(spark, folder, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 4)
    want = slow_negatives(usable(embeddings(420)))
    assert len(want) > 50
    assert sorted(map(tuple, queries.hard_negative_pairs(spark, folder).collect())) == want


def test_bounds_hold_for_equal_and_opposite_vectors():
    vectors = np.array([[3, 4, 0], [3, 4, 0], [-3, -4, 0], [0, 0, 7], [0, 0, 0]], float)
    norms = np.sqrt((vectors ** 2).sum(1))
    angles = np.arccos(np.clip(vectors @ np.eye(3) / np.maximum(norms, 1)[:, None], -1, 1))
    for k in range(5):
        least, most = hard_negatives.score_bounds(angles, norms, angles[k], norms[k])
        scores = vectors @ vectors[k]
        assert (least <= scores).all() and (scores <= most).all()


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.compressed_vectors(spark, str(tmp_path)).count() == 0
    assert queries.hard_negative_pairs(spark, str(tmp_path)).count() == 0
