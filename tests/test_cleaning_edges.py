"""Hand-computed cleaning cases, including runs that cross chunk edges."""

import datetime as dt

from tessera.operators import cleaning as C

SCHEMA = "building_id long, meter int, timestamp timestamp_ntz, meter_reading double"
RULES = ("rule_id long, building_id long, meter int, kind string, lt double, le double, "
         "eq double, gt double, ts_after timestamp_ntz, ts_before timestamp_ntz, "
         "min_length int, after_bounds boolean")


def series(spark, values, hours_apart=1, start=dt.datetime(2025, 1, 1)):
    rows = [(1, 0, start + dt.timedelta(hours=i * hours_apart), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def rules(spark, *rows):
    full = []
    for i, r in enumerate(rows):
        base = dict(rule_id=i, building_id=1, meter=0, kind="run", lt=None, le=None, eq=None,
                    gt=None, ts_after=None, ts_before=None, min_length=None, after_bounds=None)
        base.update(r)
        full.append(tuple(base[k] for k in ["rule_id", "building_id", "meter", "kind", "lt", "le",
                                            "eq", "gt", "ts_after", "ts_before", "min_length",
                                            "after_bounds"]))
    return spark.createDataFrame(full, RULES)


def flags(df, col):
    return [r[col] for r in df.orderBy("timestamp").collect()]


def test_only_the_longer_run_is_flagged(spark):
    df = series(spark, [5.0, 5.0, 7.0, 7.0, 7.0])
    th = C.run_thresholds(rules(spark, dict(min_length=2)))
    assert flags(C.flag_runs(df, th), "run_flag") == [0, 0, 1, 1, 1]


def test_nulls_never_form_runs(spark):
    df = series(spark, [5.0, None, None, None, 5.0])
    th = C.run_thresholds(rules(spark, dict(min_length=1)))
    assert flags(C.flag_runs(df, th), "run_flag") == [0, 0, 0, 0, 0]


def test_runs_stitch_across_many_chunks(spark):
    # 100 equal hourly values span five one-day chunks; chunking must not split the run.
    values = [1.0] * 3 + [2.0] * 100 + [3.0]
    runs = C.constant_runs(series(spark, values)).collect()
    assert sorted((r.value, r.run_length) for r in runs) == [(1.0, 3), (2.0, 100)]
    for chunk in (1, 5, 24, 1000):
        seg = C.run_segments(series(spark, values), chunk_hours=chunk)
        lengths = [r.run_length for r in seg.orderBy("timestamp").collect()]
        assert lengths == [3] * 3 + [100] * 100 + [1]


def test_dense_series_get_narrow_chunks_and_same_runs(spark):
    # Readings every 10 seconds (360 per hour); a 2-row chunk target cuts them
    # into 20-second chunks, while a sparse series keeps whole-day chunks.
    values = [1.0] * 50 + [2.0] * 700 + [None] + [2.0] * 40 + [3.0] * 9
    dense = series(spark, values, hours_apart=10 / 3600)
    sparse = spark.createDataFrame(
        [(2, 0, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), 4.0) for i in range(30)], SCHEMA)
    both = dense.unionByName(sparse)
    widths = {(r.building_id, r.meter): r._width
              for r in C.chunk_widths(both, C.SERIES, "timestamp", 24, 2).collect()}
    assert widths[(1, 0)] == 20_000_000
    assert widths[(2, 0)] == 2 * C.HOUR_MICROS
    wide = C.chunk_widths(both, C.SERIES, "timestamp", 24, 10**6).collect()
    assert {r._width for r in wide} == {24 * C.HOUR_MICROS}
    for rows_per_chunk in (2, 7, 10**6):
        seg = C.run_segments(both, chunk_rows=rows_per_chunk)
        got = [(r.building_id, r.run_id, r.run_length)
               for r in seg.orderBy("building_id", "timestamp").collect()]
        expected = ([(1, 0, 50)] * 50 + [(1, 1, 700)] * 700 + [(1, 2, 1)]
                    + [(1, 3, 40)] * 40 + [(1, 4, 9)] * 9 + [(2, 0, 30)] * 30)
        assert got == expected


def test_smallest_threshold_decides(spark):
    df = series(spark, [4.0, 4.0, 4.0, 4.0])
    th = C.run_thresholds(rules(spark, dict(min_length=10), dict(min_length=3)))
    assert flags(C.flag_runs(df, th), "run_flag") == [1, 1, 1, 1]


def test_bound_edges_are_strict(spark):
    t0 = dt.datetime(2025, 1, 1)
    df = series(spark, [100.0, 101.0, 101.0])
    r = rules(spark, dict(kind="bound", gt=100.0, ts_after=t0))
    assert flags(C.flag_bounds(df, r), "bound_flag") == [0, 1, 1]


def test_overlapping_bound_rules_give_one_row(spark):
    df = series(spark, [500.0])
    r = rules(spark, dict(kind="bound", gt=100.0), dict(kind="bound", gt=200.0))
    out = C.flag_bounds(df, r).collect()
    assert len(out) == 1 and out[0].bound_flag == 1


def test_after_bounds_merges_runs_around_a_spike(spark):
    df = series(spark, [5.0, 5.0, 999.0, 5.0, 5.0])
    buildings = spark.createDataFrame([(1, 1, "Office", 1.0, None, None)],
                                      "building_id long, site_id long, primary_use string, "
                                      "square_feet double, year_built double, floor_count double")
    sites = spark.createDataFrame([(1, "US", 0, None)], "site_id long, country string, "
                                  "utc_offset_hours int, zero_until timestamp_ntz")
    plain = rules(spark, dict(kind="bound", gt=100.0), dict(min_length=3, after_bounds=False))
    after = rules(spark, dict(kind="bound", gt=100.0), dict(min_length=3, after_bounds=True))
    kept_plain = C.flag_readings(df, plain, buildings, sites).filter(
        ~C.any_flag("zero_flag", "bound_flag", "run_flag")).count()
    kept_after = C.flag_readings(df, after, buildings, sites).filter(
        ~C.any_flag("zero_flag", "bound_flag", "run_flag")).count()
    assert kept_plain == 4 and kept_after == 0
