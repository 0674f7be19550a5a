"""Dropped columns, narrowed types and appended feature rows."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.preprocessing import narrow_type


def test_types_are_as_narrow_as_their_range_allows(spark):
    cases = [(-128, 127, True, "tinyint"), (0, 128, True, "smallint"), (-32769, 0, True, "int"),
             (0, 2 ** 31 - 1, True, "int"), (0, 2 ** 31, True, "bigint"), (0, 1, False, "float"),
             (None, None, None, "string")]
    table = spark.createDataFrame(cases, "low long, high long, whole boolean, expected string")
    chosen = narrow_type(F.col("low"), F.col("high"), F.col("whole"), "string")
    assert all(r.chosen == r.expected for r in table.withColumn("chosen", chosen).collect())
