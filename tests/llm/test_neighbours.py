import numpy as np

from tidemark.llm import neighbours


def brute(rows, queries, count):
    out = {}
    for i, v in queries:
        away = sorted((float(np.sqrt(((np.array(v) - np.array(w)) ** 2).sum())), j) for j, w in rows if j != i and len(v) == len(w))
        out[i] = away[:count]
    return out


def test_recall_ties_and_unusable_rows(spark):
    rng = np.random.default_rng(3)
    good = [(k, rng.normal(size=8).tolist()) for k in range(2000)] + [(k, [1.0] * 8) for k in range(2000, 2300)] + [(5000, [1.0, 2.0])]
    bad = [(3000, None), (3001, [0.0] * 8), (3002, [1.0] * 7 + [None]), (3003, [float("nan")] * 8), (3004, [float("inf")] * 8), (None, [1.0] * 8)]
    df = spark.createDataFrame(good + bad + good[:3], "vec_id long, embedding array<double>")
    rows = neighbours.usable(df, "vec_id", "embedding").cache()
    assert rows.count() == len(good)
    found = neighbours.nearest(rows.where("id % 100 = 0"), neighbours.build_index(rows, shard_rows=900)).collect()
    want = brute(good, [g for g in good if g[0] % 100 == 0], 10)
    hits = total = 0
    for i, near in want.items():
        own = sorted((r.rank, r.id, r.score) for r in found if r.query_id == i)
        assert [r for r, *_ in own] == list(range(1, len(near) + 1))
        hits += len({j for _, j, _ in own} & {j for _, j in near})
        total += len(near)
    assert hits / total > 0.97
    assert sorted(r.id for r in found if r.query_id == 2000) == list(range(2001, 2011))


def test_empty_table(spark):
    empty = neighbours.usable(spark.createDataFrame([], "vec_id long, embedding array<float>"), "vec_id", "embedding")
    assert neighbours.nearest(empty, neighbours.build_index(empty)).count() == 0
