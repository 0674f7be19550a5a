"""Loading raw meter readings: validation, quarantine and keyed merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.readings import READING_KEY, latest_readings, nan_to_null
from tessera.sources import stored

READING_COLUMNS = ["building_id", "meter", "timestamp", "meter_reading", "received_at"]

# Validation tests in the order they are applied; a row's reason is the first that fails.
REASONS = ["meter_out_of_range", "missing_time", "unknown_building", "negative_reading"]


def validate_readings(raw: DataFrame, buildings: DataFrame) -> DataFrame:
    """Distinct raw rows (NaN read as NULL) with ``reason`` NULL when valid.

    Invalid when the meter is not 0-3, a time is missing, the building is not
    in ``buildings`` or the reading is negative; the first failed test names
    the reason.
    """
    rows = (raw.select("building_id", "meter", "timestamp",
                       nan_to_null("meter_reading").alias("meter_reading"), "received_at")
            .distinct())
    known = buildings.select("building_id", F.lit(True).alias("_known")).distinct()
    rows = rows.join(known, "building_id", "left")
    reason = (F.when(F.col("meter").isNull() | ~F.col("meter").between(0, 3), F.lit(REASONS[0]))
              .when(F.col("timestamp").isNull() | F.col("received_at").isNull(), F.lit(REASONS[1]))
              .when(F.col("_known").isNull(), F.lit(REASONS[2]))
              .when(F.col("meter_reading") < 0, F.lit(REASONS[3])))
    return rows.withColumn("reason", reason).drop("_known")


def ingest_readings(spark: SparkSession, raw: DataFrame, buildings: DataFrame,
                    target: str) -> DataFrame:
    """Write valid rows and, with a reason, invalid ones, partitioned by ``status`` and reading date.

    Returns the stored table. Both parts come from one validated plan that is
    written once.
    """
    checked = validate_readings(raw, buildings)
    status = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    split = checked.withColumn("status", status).withColumn("reading_date", F.to_date("timestamp"))
    split.write.mode("errorifexists").partitionBy("status", "reading_date").parquet(target)
    # With its schema declared, a table without rows, or without one part, can be read too.
    return spark.read.schema(split.schema).parquet(target)


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Keyed merge: per reading key the row with the greatest received_at wins.

    The merge is idempotent and order-free, because it keeps a maximum.
    """
    rows = updates.select(*READING_COLUMNS)
    if current is not None:
        rows = current.select(*READING_COLUMNS).unionByName(rows)
    return latest_readings(rows).select(*READING_COLUMNS)


def upsert_readings(spark: SparkSession, target: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the keyed readings table at ``target`` and return it."""
    merged = merge_latest(stored.read_current(spark, target), updates)
    folder = stored.write_next(merged.withColumn("reading_date", F.to_date("timestamp")),
                               target, ["reading_date"])
    return spark.read.parquet(folder).select(*READING_COLUMNS)


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    current = stored.read_current(spark, target)
    if current is None:
        raise FileNotFoundError(f"no committed snapshot below {target}")
    return current.select(*READING_COLUMNS)


__all__ = ["READING_KEY", "ingest_readings", "merge_latest", "upsert_readings",
           "validate_readings", "read_keyed"]
