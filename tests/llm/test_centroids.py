"""Clusters against a plain loop, on made-up vectors with odd rows."""

import hashlib
import math
import random

from tessera.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _expected(rows, k, rounds, dims):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()
    centres = [v for _, v in sorted((r for r in kept if r[0] is not None), key=key)[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else old
                   for i, old in enumerate(centres)]
    found = [(i, *nearest(v)) for i, v in kept]
    sums = {}
    for _, d, c in found:
        sums[c] = sums.get(c, 0) + d
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, c, d, sums[c], sum(sums.values()), sha[c]) for i, d, c in found), key=str)


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(9)
    rows = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)], "x") for i in range(80)]
    rows += [(80, rows[3][1], "x"), (80, rows[3][1], "x"), (None, rows[4][1], None),
             (82, None, "x"), (83, [0.5], "x"), (84, [], "x"), (85, [1.0, None, 0.0, 0.0], "x"),
             (86, [math.nan] * 4, "x"), (87, [math.inf, 0.0, 0.0, 0.0], "x"), (88, [-300000.5, 0.0, 1.0, 2.0], "x")]
    stored = spark.createDataFrame(rows, SCHEMA)
    rows = [tuple(r) for r in stored.collect()]  # components as the table holds them
    for k in (5, 90):
        got = centroids.cluster(stored.repartition(3), k=k, rounds=3, dims=4).collect()
        assert sorted(map(tuple, got), key=str) == _expected(rows, k, 3, 4)


def test_far_vectors_and_empty_tables(spark):
    far = spark.createDataFrame([(1, [3e38, -3e38], ""), (2, [-3e38, 3e38], ""), (3, [0.0, 0.0], "")], SCHEMA)
    got = {r.vec_id: r for r in centroids.cluster(far, k=1, dims=2).collect()}
    assert set(got) == {1, 2, 3} and got[1].distance > 0 and got[1].inertia >= got[1].distance
    assert centroids.cluster(far.limit(0), dims=2).count() == 0
