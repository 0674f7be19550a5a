"""Checks around the models: what requests ask beyond training, a backtest, and misfit prices."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tessera.operators import coverage
from tessera.plans import energy, houses
from tessera.session import run_folder

from .conftest import data_dir


def test_uncovered_values(spark):
    nan, schema = float("nan"), "row_id long, use int, area double, wind double"
    train = spark.createDataFrame([(1, 1, 10.0, None), (2, 2, 20.0, nan), (3, None, nan, None)], schema)
    rows = spark.createDataFrame([(1, 2, 10.0, None), (2, 3, 20.5, 1.0), (3, None, nan, nan), (4, 3, 15.0, None),
                                  (5, 1, 9.9, None)], schema)
    sides = [coverage.known_values(x, ["use"], ["area", "wind"]) for x in (train, rows)]
    outside = coverage.uncovered(rows, sides[0], "row_id", ["use"], ["area", "wind"])
    assert {r.row_id: r.features for r in outside.collect()} == {2: ["area", "use", "wind"], 4: ["use"], 5: ["area"]}
    report = coverage.coverage_report(*sides, outside, ["use", "area", "wind", "absent"]).collect()
    assert [tuple(r) for r in report] == [
        ("area", 1, 1, 2), ("use", 1, 1, 2), ("wind", 3, 4, 1), ("absent", 0, 0, 0)]
    nothing = coverage.known_values(train.limit(0), ["use"], ["area", "wind"])
    assert coverage.uncovered(rows, nothing, "row_id", ["use"], ["area", "wind"]).count() == 4


def test_request_coverage_names_every_feature(spark):
    report = energy.forecast_request_coverage(spark, data_dir("sf0.001")).collect()
    assert {r.feature for r in report} == {"building_id", "meter", *energy.FEATURES}
    assert [r.outside for r in report] == sorted((r.outside for r in report), reverse=True)


def test_expected_price_ignores_the_own_price(spark):
    sold = houses.homes(spark, data_dir("sf0.01")).filter("sale_price > 0")
    odd_one = sold.agg(F.min("id")).first()[0]
    price = F.when(F.col("id") == odd_one, F.col("sale_price") * 50).otherwise(F.col("sale_price"))
    plain, changed = (
        {r.id: r for r in houses.price_outliers(h, run_folder(spark, "test-outliers"), groups=2).collect()}
        for h in (sold, sold.withColumn("sale_price", price)))
    assert len(plain) == sold.count() and sorted(r.misfit_rank for r in plain.values()) == list(range(1, len(plain) + 1))
    ranked = sorted(plain.values(), key=lambda r: r.misfit_rank)
    assert ranked == sorted(ranked, key=lambda r: (-abs(r.log_ratio), r.id))
    assert changed[odd_one].misfit_rank == 1
    assert math.isclose(changed[odd_one].expected_price, plain[odd_one].expected_price, rel_tol=1e-9)
    logs = {i: math.log(r.sale_price) for i, r in plain.items()}
    means = [sum(y for i, y in logs.items() if i % 2 != g) / sum(i % 2 != g for i in logs) for g in (0, 1)]
    assert sum(r.log_ratio ** 2 for r in plain.values()) < sum((y - means[i % 2]) ** 2 for i, y in logs.items())
    alone = houses.price_outliers(sold.filter(F.col("id") == odd_one), run_folder(spark, "test-outliers"))
    assert alone.count() == 0
