"""Meter cleaning jobs: which readings break which rule, and what survives.

Each job takes a session and a dataset folder holding ``meter_readings``,
``cleaning_rules``, ``buildings`` and ``sites`` and returns a DataFrame.
Readings are first reduced to one row per (building_id, meter, timestamp),
the latest arrival winning, with NaN read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning as C
from tessera.operators.readings import READING_KEY, SERIES, latest_readings
from tessera.operators.rule_audit import audit_rules
from tessera.session import run_folder, tasks_for
from tessera.sources.tables import read_table


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """The deduplicated readings every cleaning job starts from.

    Readings are dealt out by key first. Few have a second version, so reducing
    them where they are read would only make those tasks sort all they read.
    """
    raw = read_table(spark, root, "meter_readings")
    return latest_readings(raw.repartition(tasks_for(spark, raw.count()), *READING_KEY)).drop("received_at")


def run_chunk_widths(spark: SparkSession, root: str) -> DataFrame:
    """Chunk widths for run detection, counted on the raw readings.

    Counting before deduplication needs only the key columns, with no shuffle
    of whole rows; repeats can only make chunks narrower, which never changes a
    result.
    """
    raw = read_table(spark, root, "meter_readings")
    return C.chunk_widths(raw, SERIES, "timestamp", 24, 1_000_000, tasks_for(spark, raw.count()))


def flagged_readings(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated readings with zero, bound and run flags."""
    return C.flag_readings(current_readings(spark, root),
                           read_table(spark, root, "cleaning_rules"),
                           read_table(spark, root, "buildings"),
                           read_table(spark, root, "sites"),
                           widths=run_chunk_widths(spark, root))


def flag_bound_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every deduplicated reading with bound_flag 1 when any bound rule of its series matches."""
    flagged = C.flag_bounds(current_readings(spark, root),
                            read_table(spark, root, "cleaning_rules"))
    return flagged.select(*READING_KEY, "bound_flag")


def constant_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal run of two or more equal consecutive readings per series."""
    runs = C.constant_runs(current_readings(spark, root), widths=run_chunk_widths(spark, root))
    return runs.select(*SERIES, "run_start", "run_end", "run_length", "value")


def flag_constant_runs(spark: SparkSession, root: str) -> DataFrame:
    """Readings in runs longer than their series' smallest run threshold (whole series)."""
    th = C.run_thresholds(read_table(spark, root, "cleaning_rules"))
    flagged = C.flag_runs(current_readings(spark, root), th, widths=run_chunk_widths(spark, root))
    return flagged.select(*READING_KEY, "run_flag")


def flag_until_last_zero(spark: SparkSession, root: str) -> DataFrame:
    """Per building with a site zero date: its last zero before it and the meter-0 rows it condemns."""
    readings = current_readings(spark, root)
    zero_dates = C.site_zero_dates(read_table(spark, root, "buildings"),
                                   read_table(spark, root, "sites"))
    cut = C.last_zero_before(readings, zero_dates)
    condemned = (readings.filter(F.col("meter") == 0).select("building_id", "timestamp")
                 .join(cut, "building_id")
                 .filter(F.col("timestamp") <= F.col("last_zero"))
                 .groupBy("building_id").agg(F.count(F.lit(1)).alias("flagged_rows")))
    return (cut.join(condemned, "building_id", "left")
            .select("building_id", "last_zero",
                    F.coalesce("flagged_rows", F.lit(0)).cast("long").alias("flagged_rows")))


def exclude_commissioning_period(spark: SparkSession, root: str) -> DataFrame:
    """Readings left after dropping meter-0 rows before the site's zero date."""
    zero_dates = C.site_zero_dates(read_table(spark, root, "buildings"),
                                   read_table(spark, root, "sites"))
    kept = C.exclude_before_zero_date(current_readings(spark, root), zero_dates)
    return kept.select(*READING_KEY, "meter_reading")


def write_cleaning(flagged: DataFrame, path: str) -> DataFrame:
    """Write flagged readings once, split into a clean and a quarantine part by ``status``.

    Returns the stored table. One job writes both parts: the split is a
    partition column, so the flags are computed once.
    """
    status = F.when(C.any_flag("zero_flag", "bound_flag", "run_flag"),
                    F.lit("quarantine")).otherwise(F.lit("clean"))
    split = flagged.withColumn("status", status)
    split.write.mode("errorifexists").partitionBy("status").parquet(path)
    # With its schema declared, a table without rows, or without one part, can be read too.
    return flagged.sparkSession.read.schema(split.schema).parquet(path)


def clean_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings that survive the zero, bound and run rules, stored as a table.

    Flagged rows go to a quarantine table beside it with their flags.
    """
    path = run_folder(spark, "meter-cleaning")
    stored = write_cleaning(flagged_readings(spark, root), path)
    return stored.filter("status = 'clean'").select(*READING_KEY, "meter_reading")


def meter_cleaning_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Readings removed by cleaning, with which rule kinds flagged each."""
    flagged = flagged_readings(spark, root)
    return (flagged.filter(C.any_flag("zero_flag", "bound_flag", "run_flag"))
            .select(*READING_KEY, "meter_reading", "zero_flag", "bound_flag", "run_flag"))


def meter_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per series: readings, NULL readings, rows flagged by each rule kind, rows kept."""
    flagged = flagged_readings(spark, root)
    kept = ~C.any_flag("zero_flag", "bound_flag", "run_flag")
    return (flagged.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("meter_reading").isNull()).alias("null_readings"),
        F.sum("zero_flag").cast("long").alias("zero_flagged"),
        F.sum("bound_flag").cast("long").alias("bound_flagged"),
        F.sum("run_flag").cast("long").alias("run_flagged"),
        F.count_if(kept).alias("kept")))


def cleaning_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: readings it hits, and what cleaning would release or condemn without it."""
    return audit_rules(current_readings(spark, root), read_table(spark, root, "cleaning_rules"),
                       read_table(spark, root, "buildings"), read_table(spark, root, "sites"),
                       run_chunk_widths(spark, root))
