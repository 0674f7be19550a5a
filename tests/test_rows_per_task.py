"""Rows that one task sorts or groups stay bounded, however large and compressible the table is."""

from pyspark.sql import functions as F

from tessera import session
from tessera.operators import cleaning as C
from tessera.plans.cleaning import current_readings
from tessera.session import run_folder


def _most_rows_in_a_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_readings_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    hour = F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz")
    readings = spark.range(10_000).select(
        F.lit(1).cast("long").alias("building_id"), F.lit(0).alias("meter"), hour.alias("timestamp"),
        hour.alias("received_at"), F.lit(5.0).alias("meter_reading"))
    folder = run_folder(spark, "test-rows-per-task")
    readings.write.parquet(f"{folder}/meter_readings.parquet")
    current = current_readings(spark, folder)
    assert _most_rows_in_a_task(current) < 400
    runs = C.run_segments(current)
    assert runs.agg(F.min("run_length"), F.max("run_length")).first()[:] == (10_000, 10_000)


def test_rows_with_their_runs_stay_dealt_out_where_they_are_joined(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 200)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a table of chunks too large to broadcast
    try:
        readings = spark.range(10_000).select(
            F.lit(1).cast("long").alias("building_id"), F.lit(0).alias("meter"), F.lit(5.0).alias("meter_reading"),
            F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("timestamp"))
        runs = C.run_segments(readings)
        assert _most_rows_in_a_task(runs) < 800
        assert runs.agg(F.min("run_length"), F.max("run_length"), F.count("run_id")).first()[:] == (10_000,) * 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
