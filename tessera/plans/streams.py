"""Streaming jobs over a dataset folder: each reads its table as a stream in file
order, processes every available micro-batch, and returns the resulting table.

State, progress and outputs live in a new folder below the session's shared
checkpoint folder, so a stopped job can be restarted from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_folder
from tessera.sources.tables import read_table, table_path
from tessera.streaming import events as SE
from tessera.streaming import readings as SR


def stream_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """The keyed current-state readings table built from the reading stream."""
    return SR.stream_readings(spark, SR.table_source(root), run_folder(spark, "reading-stream"))


def stream_bound_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The current set of streamed readings that break a bound rule."""
    return SR.stream_bound_alerts(spark, SR.table_source(root),
                                  read_table(spark, root, "cleaning_rules"),
                                  run_folder(spark, "bound-alert-stream"))


def stream_stuck_meter_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of equal streamed readings longer than their series' threshold, kept current."""
    return SR.stream_stuck_alerts(spark, SR.table_source(root),
                                  read_table(spark, root, "cleaning_rules"),
                                  run_folder(spark, "stuck-alert-stream"))


def radio_active_listeners_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-station listener counts maintained from the radio event stream."""
    return SE.stream_listeners(spark, table_path(root, "radio_events") + "*",
                               run_folder(spark, "listener-stream"))
