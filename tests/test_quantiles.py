"""Exact quantiles by narrowing value ranges equal those of a sorted column."""

import math

import numpy as np

from tessera.operators import preprocessing as P
from tessera.operators.quantiles import exact_quantiles
from tessera.plans import houses

from .conftest import data_dir


def _columns():
    rng = np.random.default_rng(7)
    return {
        "even": rng.uniform(-1, 1, 20_000).tolist(),
        "skewed": np.exp(rng.normal(0, 20, 9_999)).tolist(),
        "mostly_one_value": rng.permutation([3.5] * 7_000 + rng.normal(3.5, 1, 3_001).tolist()).tolist(),
        "flags": [0.0] * 7_500 + [1.0] * 2_501,
        "single": [4.0],
        "pair": [1.0, 2.0],
        "nothing": [None] * 10,
        "with_nulls": [None] * 50 + list(map(float, range(1_234))),
    }


def test_narrowed_quantiles_equal_sorted_columns(spark):
    columns = _columns()
    rows = [(name, x) for name, values in columns.items() for x in values]
    values = spark.createDataFrame(rows, "column_name string, x double").repartition(8)
    probabilities = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    # Ten values at a time: several passes narrow the ranges first.
    got = {(r.column_name, r.probability): r.quantile
           for r in exact_quantiles(values, probabilities, many=10).collect()}
    filled = {name: [x for x in values if x is not None] for name, values in columns.items()}
    expected = {(name, p): np.quantile(values, p) for name, values in filled.items() if values for p in probabilities}
    assert got.keys() == expected.keys()
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in expected)


def test_no_values_have_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([], "column_name string, x double"), [0.5]).count() == 0


def test_scaling_statistics_are_the_same_either_way(spark):
    homes = houses.homes(spark, data_dir("sf0.01")).filter(houses.is_train())
    columns = ["lot_area", "lot_frontage", "pool_area", "year_built"]
    at_once = {r.column_name: (r.median, r.iqr) for r in P.fit_robust(homes, columns).collect()}
    narrowed = {r.column_name: (r.median, r.iqr) for r in P.fit_robust(homes, columns, many=20).collect()}
    assert at_once.keys() == narrowed.keys()
    assert all(np.allclose(at_once[c], narrowed[c], rtol=1e-12) for c in columns)
