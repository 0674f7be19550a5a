"""Normalising raw meter readings into one current row per reading key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ["building_id", "meter"]
READING_KEY = ["building_id", "meter", "timestamp"]


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so comparisons and aggregates skip it."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def latest_readings(raw: DataFrame, keys: list[str] = READING_KEY,
                    value: str = "meter_reading",
                    arrival: str = "received_at") -> DataFrame:
    """One row per key: the value of the latest arrival, NaN read as NULL.

    The reduction is a plain aggregate (partial aggregation happens before the
    shuffle), keyed by the full reading key, so a series with many rows is
    spread over many tasks. Rows with a NULL key column are dropped.
    """
    rows = raw.select(*keys, nan_to_null(value).alias(value), arrival)
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    latest = F.max(F.struct(F.col(arrival), F.col(value))).alias("_latest")
    return (rows.groupBy(*keys).agg(latest)
            .select(*keys, F.col(f"_latest.{value}").alias(value),
                    F.col(f"_latest.{arrival}").alias(arrival)))
