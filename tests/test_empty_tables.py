"""Cleaning and loading also work where no reading survives or none has come."""

import pytest

from tessera.plans import cleaning, energy
from tessera.session import run_folder

from .conftest import data_dir


@pytest.mark.parametrize("job", [cleaning.clean_meter_readings, energy.ingest_meter_readings])
def test_no_reading_is_left(spark, job):
    root, folder = data_dir("sf0.001"), run_folder(spark, "test-empty")
    for name in ("buildings", "sites", "cleaning_rules"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{root}/meter_readings.parquet").limit(0).write.parquet(f"{folder}/meter_readings.parquet")
    assert job(spark, folder).count() == 0


def test_only_quarantined_readings(spark):
    from tessera.sources.ingest import ingest_readings
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/meter_readings.parquet").limit(20)
    buildings = spark.createDataFrame([], "building_id long")
    stored = ingest_readings(spark, raw, buildings, run_folder(spark, "test-quarantine"))
    assert stored.filter("status = 'valid'").count() == 0 < stored.filter("status = 'quarantine'").count()
