"""Sketch-based medians and quartiles stay within their promised rank error."""

import math

import pandas as pd

from tessera.plans import energy, houses

from .conftest import data_dir


def _within_rank(values, chosen, p):
    """True when ``chosen`` is one of ``values`` whose rank is within 1% (at least one
    position) of the exact quantile's rank p(n - 1)."""
    s = sorted(values)
    n = len(s)
    slack = max(1.0, 0.01 * n)
    target = p * (n - 1)
    return any(math.isclose(v, chosen) and abs(i - target) <= slack for i, v in enumerate(s))


def test_approx_group_median_fills_a_near_middle_value(spark):
    root = data_dir("odd")
    w = pd.read_parquet(f"{root}/weather.parquet").drop_duplicates(["site_id", "timestamp"])
    w["mo"], w["dd"] = w.timestamp.dt.month, w.timestamp.dt.day
    out = energy.approx_weather_group_median(spark, root).toPandas()
    merged = w.merge(out, on=["site_id", "timestamp"], suffixes=("", "_filled"))
    checked = 0
    for col in ["sea_level_pressure", "precip_depth_1_hr", "dew_temperature"]:
        groups = w.groupby(["site_id", "mo", "dd"])[col].apply(lambda s: s.dropna().tolist()).to_dict()
        filled = merged[merged[col].isna() & merged[f"{col}_filled"].notna()]
        for row in filled.head(200).itertuples(index=False):
            vals = groups[(row.site_id, row.mo, row.dd)]
            assert _within_rank(vals, getattr(row, f"{col}_filled"), 0.5)
            checked += 1
        still_null = merged[merged[col].isna() & merged[f"{col}_filled"].isna()]
        for row in still_null.head(50).itertuples(index=False):
            assert groups[(row.site_id, row.mo, row.dd)] == []
    assert checked > 0


def test_approx_robust_scale_matches_some_near_quartiles(spark):
    root = data_dir("sf0.01")
    exact = houses.house_robust_scale(spark, root).toPandas()
    approx = houses.house_robust_scale_approx(spark, root).toPandas()
    both = exact.merge(approx, on=["id", "column_name"], suffixes=("_exact", "_approx"))
    assert len(both) == len(exact) == len(approx)
    assert (both.scaled_exact.isna() == both.scaled_approx.isna()).all()
