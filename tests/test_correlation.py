"""Correlations of column pairs against a plain loop over rows."""

import math

import numpy as np

from tessera.operators.profiling import correlation_matrix


def _plain(rows, i, j):
    pairs = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
    if len(pairs) < 2 or any(len(set(side)) == 1 for side in zip(*pairs)):
        return None
    return np.corrcoef(*zip(*pairs))[0, 1]


def test_correlations_with_missing_and_constant_values(spark):
    rng = np.random.default_rng(5)
    names = ["near", "far from.zero", "flat", "rare", "flat_where_rare", "nothing"]
    rows = []
    for i in range(500):
        x, rare = rng.normal(), i % 100 == 7
        rows.append((x, 1e6 + x + rng.normal(), 0.1, float(i) if rare else None, 0.3 if rare else x, None))
    table = spark.createDataFrame(rows, ", ".join(f"`{n}` double" for n in names)).repartition(4)
    renamed = table.toDF(*[n.replace(".", " ") for n in names])
    columns = renamed.columns
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(renamed, columns).collect()}
    assert len(got) == len(columns) ** 2
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            expected = _plain(rows, i, j)
            assert (got[a, b] is None) == (expected is None), (a, b)
            assert expected is None or math.isclose(got[a, b], expected, abs_tol=1e-9)


def test_odd_values_spoil_only_their_own_pairs(spark):
    rows = [(1.0, 2.0, math.nan), (2.0, 4.0, 1.0), (3.0, 6.0, None)]
    table = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(table, ["a", "b", "c"]).collect()}
    assert math.isclose(got["a", "b"], 1) and math.isnan(got["a", "c"]) and math.isnan(got["c", "c"])
    assert correlation_matrix(table.limit(0), ["a", "b"]).count() == 0
