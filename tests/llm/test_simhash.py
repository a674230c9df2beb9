import random

import numpy as np
from xxhash import xxh64_intdigest

from tidemark.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint int, root string"


def slow_fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(values, bits=4):
    """Connected values by brute force: position -> smallest connected position."""
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(40)] + ["Été", "ABC"]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 80, 400]))) for _ in range(60)]
    texts = base + [t.replace("w7", "w8", 1) for t in base] + [None, "", " \n", "ab c d", "AB  C\tD"]
    df = spark.createDataFrame([(1000 - k, t, 1, "x") for k, t in enumerate(texts)], SCHEMA)
    got = {r.id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicate_groups(df).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    values = {1000 - k: p for k, p in enumerate(prints)}
    ids = sorted(values)
    want = {i: (values[i], ids[r]) for i, r in zip(ids, roots([values[i] for i in ids]))}
    assert got == want
    assert len({c for _, c in got.values()}) < len(set(texts))


def test_links_connect_dense_groups(spark):
    """Random walks of few bits give large cells, chains and near misses."""
    rng = random.Random(5)
    values = {0, 2**64 - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(60):
            for _ in range(rng.choice([1, 2, 3, 4, 5, 6])):
                at ^= 1 << rng.randrange(64)
            values.add(at)
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    place = {v: k for k, v in enumerate(signed)}
    root = list(range(len(values)))
    for a, b in links:
        assert ((a ^ b) % 2**64).bit_count() <= 4
        x, y = root[place[a]], root[place[b]]
        root = [min(x, y) if r in (x, y) else r for r in root]
    assert root == roots(values)


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (None, "other words stand here now"), (7, None), (6, "")]
    kept = simhash.one_per_group(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint", "root"]
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "6", "None"]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
