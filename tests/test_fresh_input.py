"""Jobs describe the tables as they are when they run, not as an earlier run saw them."""

import os
import shutil

from tessera.plans.cleaning import constant_runs, meter_quality_report
from tests.conftest import data_dir


def test_changed_readings_are_seen(spark, tmp_path):
    root = shutil.copytree(data_dir("sf0.001"), tmp_path / "tables")
    os.chmod(root, 0o755)
    count = lambda: meter_quality_report(spark, str(root)).groupBy().sum("readings").first()[0]
    before, runs = count(), constant_runs(spark, str(root)).count()
    path = f"{root}/meter_readings.parquet"
    spark.read.parquet(path).filter("building_id % 2 = 0").write.parquet(f"{root}/half")
    os.rename(path, f"{root}/old")
    os.rename(f"{root}/half", path)
    assert 0 < count() < before
    assert 0 < constant_runs(spark, str(root)).count() < runs
    assert not spark.sparkContext._jsc.getPersistentRDDs()
