"""Rule-driven cleaning of meter series: bounds, commissioning zeros and stuck runs.

Rules are data. Bound rules and run rules arrive as small per-series tables,
are gathered into one row per series and joined to the readings, so the cost
does not grow with the number of rules. Runs of equal consecutive values are
found in time chunks of each series and stitched across chunk edges through
a chunk-summary table, so one very long or very dense series is spread over
many tasks instead of landing in one. A series' chunk width shrinks with its
busiest hour, so a chunk holds about a bounded number of rows however hot the
series is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.readings import SERIES
from tessera.session import settled, tasks_for

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


# --------------------------------------------------------------------------
# Bound rules
# --------------------------------------------------------------------------

def bound_rule_sets(rules: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """One row per series with the array of its bound rules."""
    rule = F.struct("lt", "le", "eq", "gt", "ts_after", "ts_before")
    return (rules.filter(F.col("kind") == "bound")
            .groupBy(*keys).agg(F.collect_list(rule).alias("_bounds")))


def rule_matches(r: Column, ts: Column, v: Column) -> Column:
    value_test = (F.coalesce(v < r["lt"], F.lit(False))
                  | F.coalesce(v <= r["le"], F.lit(False))
                  | F.coalesce(v == r["eq"], F.lit(False))
                  | F.coalesce(v > r["gt"], F.lit(False)))
    in_time = ((r["ts_after"].isNull() | (ts > r["ts_after"]))
               & (r["ts_before"].isNull() | (ts < r["ts_before"])))
    return value_test & in_time


def flag_bounds(df: DataFrame, rules: DataFrame, keys: list[str] = SERIES,
                ts: str = "timestamp", value: str = "meter_reading",
                flag: str = "bound_flag") -> DataFrame:
    """Add ``flag`` = 1 when any bound rule of the row's series matches.

    A rule matches when one of its non-NULL value tests holds and the time is
    strictly inside its non-NULL limits. Rules combine by OR, so a reading
    matched by several rules is still one row. NULL values match nothing.
    """
    sets = bound_rule_sets(rules, keys)
    tsc, v = F.col(ts), F.col(value)
    hit = F.exists(F.col("_bounds"), lambda r: rule_matches(r, tsc, v))
    return (df.join(sets, keys, "left")
            .withColumn(flag, F.coalesce(hit, F.lit(False)).cast("int"))
            .drop("_bounds"))


# --------------------------------------------------------------------------
# Run rules
# --------------------------------------------------------------------------

def run_thresholds(rules: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """Per series: the smallest ``min_length`` and whether runs are found after bounds."""
    return (rules.filter((F.col("kind") == "run") & F.col("min_length").isNotNull())
            .groupBy(*keys)
            .agg(F.min("min_length").alias("run_threshold"),
                 F.coalesce(F.max(F.col("after_bounds").cast("int")), F.lit(0))
                 .cast("boolean").alias("after_bounds")))


HOUR_MICROS = 3_600_000_000


def chunk_widths(df: DataFrame, keys: list[str], ts: str, chunk_hours: int,
                 chunk_rows: int, tasks: int | None = None) -> DataFrame:
    """Per series: the chunk width in microseconds, and its number of rows.

    A series whose busiest hour holds ``b`` rows gets chunks of
    ``min(chunk_hours, chunk_rows / b)`` hours, so no chunk holds much more
    than ``chunk_rows`` rows unless the rows bunch within an hour. Hours are
    dealt to ``tasks`` tasks, if given, before they are counted: most hold one
    row, so counting first would save nothing. The result has one row per series.
    """
    hour = F.expr(f"timestampdiff(HOUR, {EPOCH}, `{ts}`)")
    hours = df.select(*keys, hour.alias("_hour"))
    if tasks:
        hours = hours.repartition(tasks, *keys, "_hour")
    busiest = (hours.groupBy(*keys, "_hour").count()
               .groupBy(*keys).agg(F.max("count").alias("_busiest"), F.sum("count").alias("_rows")))
    full = F.lit(chunk_hours * HOUR_MICROS).cast("long")
    narrow = F.greatest(F.lit(1).cast("long"),
                        F.floor(F.lit(float(HOUR_MICROS * chunk_rows)) / F.col("_busiest"))
                        .cast("long"))
    return busiest.select(*keys, F.least(full, narrow).alias("_width"), "_rows")


def _with_chunk(df: DataFrame, keys: list[str], ts: str, widths: DataFrame) -> DataFrame:
    # Integer division keeps chunk numbers monotone in time, which is all the
    # stitching needs; series missing from ``widths`` get day-long chunks.
    micros = f"timestampdiff(MICROSECOND, {EPOCH}, `{ts}`)"
    return (df.join(widths.select(*keys, "_width"), keys, "left")
            .withColumn("_chunk", F.expr(f"{micros} div coalesce(_width, {24 * HOUR_MICROS})"))
            .drop("_width"))


def _dealt_join(left: DataFrame, right: DataFrame, on: list[str], how: str, tasks: int) -> DataFrame:
    """Join two tables, each dealt to ``tasks`` tasks by the join's columns."""
    return left.repartition(tasks, *on).join(right.repartition(tasks, *on), on, how)


def run_segments(df: DataFrame, keys: list[str] = SERIES, ts: str = "timestamp",
                 value: str = "meter_reading", chunk_hours: int = 24,
                 chunk_rows: int = 1_000_000, widths: DataFrame | None = None) -> DataFrame:
    """Label every row with its maximal run of equal consecutive values.

    Adds ``run_id`` (0-based, per series, in time order) and ``run_length``
    (rows in the run). A NULL value is a run of its own and equals nothing;
    a time gap does not end a run. The input must hold one row per
    (series, time).

    Plan: each series is cut into time chunks of at most ``chunk_hours``,
    narrower for dense series (see ``chunk_widths``). Rows are
    hash-partitioned by (series, chunk) and numbered into local runs with one
    window; only the first and last local run of a chunk can continue across
    an edge, so a table with one row per chunk decides the merges and the
    lengths of the runs that span chunks. That table is joined back on
    (series, chunk). Rows and chunks are dealt to tasks by the number of rows
    each time, as Spark would merge partitions that compress well.

    ``widths`` (from ``chunk_widths``) may be computed from any superset of
    the rows, such as the raw readings before deduplication: widths only size
    the chunks and tasks and never change the result.
    """
    cw = keys + ["_chunk"]
    if widths is None:
        widths = chunk_widths(df, keys, ts, chunk_hours, chunk_rows)
    widths = settled(widths)
    tasks = tasks_for(df.sparkSession, widths.agg(F.sum("_rows")).first()[0] or 0)
    rows = _with_chunk(df, keys, ts, widths).repartition(tasks, *cw)
    w = Window.partitionBy(*cw).orderBy(ts)
    v = F.col(value)
    prev = F.lag(value).over(w)
    starts = F.when(v.isNull() | prev.isNull() | (v != prev), 1).otherwise(0)
    rows = rows.withColumn("_start", starts)
    rows = rows.withColumn(
        "_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rows = settled(
        rows.withColumn("_local_len", F.count(F.lit(1)).over(Window.partitionBy(*cw, "_local")))
        .withColumn("_n_runs", F.max("_local").over(Window.partitionBy(*cw)))
        .drop("_start"))

    chunks = rows.groupBy(*cw).agg(
        F.max("_n_runs").alias("_n_runs"),
        F.min_by(value, ts).alias("_first_v"),
        F.max_by(value, ts).alias("_last_v"),
        F.sum(F.when(F.col("_local") == 1, 1).otherwise(0)).alias("_first_len"),
        F.sum(F.when(F.col("_local") == F.col("_n_runs"), 1).otherwise(0)).alias("_last_len"))
    chunks = chunks.repartition(tasks, *keys)
    sw = Window.partitionBy(*keys).orderBy("_chunk")
    prev_last = F.lag("_last_v").over(sw)
    merge = F.when(prev_last.isNotNull() & F.col("_first_v").isNotNull()
                   & (prev_last == F.col("_first_v")), 1).otherwise(0)
    chunks = chunks.withColumn("_merge", merge)
    chunks = chunks.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_n_runs") - F.col("_merge")).over(
            sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chunks = (chunks
              .withColumn("_g_first", F.col("_offset") - F.col("_merge"))
              .withColumn("_g_last", F.col("_offset") + F.col("_n_runs") - 1 - F.col("_merge")))

    # Only runs touching a chunk edge can span chunks; sum their pieces.
    pieces = chunks.select(
        *keys,
        F.explode(F.when(
            F.col("_n_runs") == 1,
            F.array(F.struct(F.col("_g_first").alias("g"), F.col("_first_len").alias("n"))))
            .otherwise(F.array(
                F.struct(F.col("_g_first").alias("g"), F.col("_first_len").alias("n")),
                F.struct(F.col("_g_last").alias("g"), F.col("_last_len").alias("n")))))
        .alias("_p"))
    spans = (pieces.groupBy(*keys, F.col("_p.g").alias("_g"))
             .agg(F.sum("_p.n").alias("_total")))
    first_tot = spans.select(*keys, F.col("_g").alias("_g_first"),
                             F.col("_total").alias("_first_total"))
    last_tot = spans.select(*keys, F.col("_g").alias("_g_last"),
                            F.col("_total").alias("_last_total"))
    chunks = _dealt_join(chunks, first_tot, keys + ["_g_first"], "left", tasks)
    chunks = (_dealt_join(chunks, last_tot, keys + ["_g_last"], "left", tasks)
              .select(*cw, "_merge", "_offset", "_first_total", "_last_total"))

    out = _dealt_join(rows, chunks, cw, "inner", tasks)
    run_length = (F.when(F.col("_local") == 1, F.col("_first_total"))
                  .when(F.col("_local") == F.col("_n_runs"), F.col("_last_total"))
                  .otherwise(F.col("_local_len")))
    run_id = F.col("_offset") + F.col("_local") - 1 - F.col("_merge")
    return (out.withColumn("run_id", run_id.cast("long"))
            .withColumn("run_length", run_length.cast("long"))
            .drop("_chunk", "_local", "_local_len", "_n_runs", "_merge", "_offset",
                  "_first_total", "_last_total"))


def constant_runs(df: DataFrame, keys: list[str] = SERIES, ts: str = "timestamp",
                  value: str = "meter_reading", min_rows: int = 2,
                  chunk_hours: int = 24, chunk_rows: int = 1_000_000,
                  widths: DataFrame | None = None) -> DataFrame:
    """Maximal runs of at least ``min_rows`` equal consecutive non-NULL values.

    One row per run: ``run_start``, ``run_end``, ``run_length`` and ``value``.
    """
    seg = run_segments(df.select(*keys, ts, value), keys, ts, value, chunk_hours, chunk_rows,
                       widths)
    return (seg.filter(F.col(value).isNotNull() & (F.col("run_length") >= min_rows))
            .groupBy(*keys, "run_id")
            .agg(F.min(ts).alias("run_start"), F.max(ts).alias("run_end"),
                 F.count(F.lit(1)).alias("run_length"), F.first(value).alias("value"))
            .drop("run_id"))


def flag_runs(df: DataFrame, thresholds: DataFrame, keys: list[str] = SERIES,
              ts: str = "timestamp", value: str = "meter_reading",
              flag: str = "run_flag", chunk_hours: int = 24,
              chunk_rows: int = 1_000_000, widths: DataFrame | None = None) -> DataFrame:
    """Add ``flag`` = 1 to rows of a run strictly longer than the series' threshold.

    ``thresholds`` holds ``run_threshold`` per series (see ``run_thresholds``).
    Series without a threshold and NULL values get 0.
    """
    seg = run_segments(df, keys, ts, value, chunk_hours, chunk_rows, widths)
    th = thresholds.select(*keys, "run_threshold")
    hit = F.col(value).isNotNull() & (F.col("run_length") > F.col("run_threshold"))
    return (seg.join(th, keys, "left")
            .withColumn(flag, F.coalesce(hit, F.lit(False)).cast("int"))
            .drop("run_id", "run_length", "run_threshold"))


# --------------------------------------------------------------------------
# Commissioning zeros
# --------------------------------------------------------------------------

def site_zero_dates(buildings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per building: its site's ``zero_until`` (only buildings whose site has one)."""
    return (buildings.select("building_id", "site_id")
            .join(sites.select("site_id", "zero_until")
                  .filter(F.col("zero_until").isNotNull()), "site_id")
            .select("building_id", "zero_until"))


def last_zero_before(df: DataFrame, zero_dates: DataFrame, ts: str = "timestamp",
                     value: str = "meter_reading") -> DataFrame:
    """Per building: the latest time before its zero date at which any meter reads 0."""
    return (df.filter(F.col(value) == 0)
            .join(zero_dates, "building_id")
            .filter(F.col(ts) < F.col("zero_until"))
            .groupBy("building_id").agg(F.max(ts).alias("last_zero")))


def flag_until_last_zero(df: DataFrame, zero_dates: DataFrame, target_meter: int = 0,
                         ts: str = "timestamp", value: str = "meter_reading",
                         flag: str = "zero_flag") -> DataFrame:
    """Flag the target meter's rows at or before the building's last zero.

    The last zero is looked for on every meter of the building; buildings
    without one get no flags.
    """
    # Dealt out on its own, the table of last zeros shows Spark its size: if it is small, no readings are sorted to join it.
    cut = last_zero_before(df, zero_dates, ts, value).repartition("last_zero", "building_id")
    hit = (F.col("meter") == target_meter) & (F.col(ts) <= F.col("last_zero"))
    return (df.join(cut, "building_id", "left")
            .withColumn(flag, F.coalesce(hit, F.lit(False)).cast("int"))
            .drop("last_zero"))


def exclude_before_zero_date(df: DataFrame, zero_dates: DataFrame, target_meter: int = 0,
                             ts: str = "timestamp") -> DataFrame:
    """Drop the target meter's rows before the site's zero date; unknown sites stay."""
    drop = (F.col("meter") == target_meter) & (F.col(ts) < F.col("zero_until"))
    return (df.join(zero_dates, "building_id", "left")
            .filter(~F.coalesce(drop, F.lit(False)))
            .drop("zero_until"))


# --------------------------------------------------------------------------
# All rules together
# --------------------------------------------------------------------------

def flag_readings(readings: DataFrame, rules: DataFrame, buildings: DataFrame,
                  sites: DataFrame, chunk_hours: int = 24,
                  chunk_rows: int = 1_000_000, widths: DataFrame | None = None) -> DataFrame:
    """Add ``zero_flag``, ``bound_flag`` and ``run_flag`` to deduplicated readings.

    Runs are found on the whole series, except in series whose run rules say
    ``after_bounds``: there bound-flagged rows are taken out first (and get
    run_flag 0), which can merge the runs on either side of them.
    """
    zero_dates = site_zero_dates(buildings, sites)
    flagged = flag_until_last_zero(readings, zero_dates)
    flagged = flag_bounds(flagged, rules)
    th = run_thresholds(rules)
    flagged = flagged.join(th.select(*SERIES, "after_bounds"), SERIES, "left")
    removed = F.coalesce(F.col("after_bounds"), F.lit(False)) & (F.col("bound_flag") == 1)
    # Both branches below read the bound-flagged rows.
    flagged = settled(flagged.withColumn("_removed", removed).drop("after_bounds"))
    kept = flag_runs(flagged.filter(~F.col("_removed")), th, chunk_hours=chunk_hours,
                     chunk_rows=chunk_rows, widths=widths)
    dropped = (flagged.filter(F.col("_removed"))
               .withColumn("run_flag", F.lit(0)))
    return kept.unionByName(dropped).drop("_removed")


def any_flag(*flags: str) -> Column:
    return F.greatest(*[F.col(f) for f in flags]) > 0
