"""Runs of equal consecutive values, kept as one small summary per day of each series.

A day's summary holds the day's first and last run, which may go on in the
neighbouring days, and those runs in between that are long enough to matter.
Summaries of different days merge into the runs of the whole series, so when
readings of one day change, only that day has to be summed up again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.readings import SERIES

RUN_COLUMNS = ["run_start", "run_end", "run_length", "value"]


def day_summaries(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per series and ``day``: its first run, its last run, and runs above the series' ``run_threshold``.

    ``readings`` holds whole days, one row per series and time. A NULL value
    is a run of its own. Series without a threshold give no rows.
    """
    day = [*SERIES, "day"]
    in_time = Window.partitionBy(*day).orderBy("timestamp")
    value = F.col("meter_reading")
    goes_on = F.coalesce(value == F.lag(value).over(in_time), F.lit(False))
    runs = (readings.join(thresholds.select(*SERIES, "run_threshold"), SERIES)
            .withColumn("_starts", (~goes_on).cast("int"))
            .withColumn("_run", F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*day, "run_threshold", "_run")
            .agg(F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
                 F.count(F.lit(1)).alias("run_length"), F.first("meter_reading").alias("value"))
            .withColumn("opens_day", F.col("_run") == 1)
            .withColumn("closes_day", F.col("_run") == F.max("_run").over(Window.partitionBy(*day))))
    return (runs.filter(F.col("opens_day") | F.col("closes_day") | (F.col("run_length") > F.col("run_threshold")))
            .select(*day, "opens_day", *RUN_COLUMNS))


def merged_runs(summaries: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Runs of whole series strictly longer than the series' threshold, from one summary per day.

    Only a day's first run can continue an earlier one, and the row before it
    is always the last run of the day before. The work grows with days, not
    with readings.
    """
    in_time = Window.partitionBy(*SERIES).orderBy("run_start")
    goes_on = F.coalesce(F.col("opens_day") & (F.col("value") == F.lag("value").over(in_time)), F.lit(False))
    return (summaries.withColumn("_starts", (~goes_on).cast("int"))
            .withColumn("_run", F.sum("_starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
            .filter(F.col("value").isNotNull())
            .groupBy(*SERIES, "_run")
            .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                 F.sum("run_length").alias("run_length"), F.first("value").alias("value"))
            .join(thresholds.select(*SERIES, "run_threshold"), SERIES)
            .filter(F.col("run_length") > F.col("run_threshold"))
            .select(*SERIES, *RUN_COLUMNS))
