"""Exact quantiles of columns that are too long for one task.

A quantile lies between two neighbours in the sorted column. Each pass over
the data narrows the range of values that holds them to about a
three-hundredth of its rows: a sketch proposes the range and an exact count
confirms it. The few values left at the end are sorted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import settled

STEPS = 1000  # places at which a sketch cuts a range
SHRINK = 300  # a range keeps at most about 3 of the STEPS
MANY = 1_000_000  # distinct values that one task may sort


def exact_quantiles(values: DataFrame, probabilities: list[float], many: int = MANY) -> DataFrame:
    """Per ``column_name`` and ``probability``: the quantile of the non-NULL ``x`` at p(n - 1).

    Values between two neighbours are interpolated; NaN counts as the largest
    value. Columns without values give no rows. The ranges, one row per column
    and probability, are the only thing sent to all tasks.
    """
    values = values.select("column_name", "x").filter(F.col("x").isNotNull())
    ranges = settled(
        values.groupBy("column_name")
        .agg(F.count("x").alias("inside"), F.min("x").alias("low"), F.max("x").alias("high"))
        .withColumn("probability", F.explode(F.array(*map(F.lit, probabilities))))
        .withColumn("position", F.col("probability") * (F.col("inside") - 1))
        .withColumn("below", F.lit(0).cast("long")))
    rows = ranges.agg(F.max("inside")).first()[0] or 0
    for _ in range(math.ceil(math.log(max(rows / many, 1), SHRINK))):
        ranges = settled(_narrowed(values, ranges))
    return _picked(values, ranges)


def _inside(values: DataFrame, ranges: DataFrame) -> DataFrame:
    return values.join(F.broadcast(ranges), "column_name").filter(F.col("x").between(F.col("low"), F.col("high")))


def _narrowed(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """Smaller ranges that still hold the neighbours of each position."""
    key = ["column_name", "probability"]
    cuts = F.percentile_approx("x", F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)]), 10 * STEPS)
    step = F.floor((F.col("position") - F.col("below")) / F.col("inside") * STEPS).cast("int")
    proposed = (_inside(values, ranges).groupBy(*key).agg(cuts.alias("cuts")).join(F.broadcast(ranges), key)
                .withColumn("new_low", F.coalesce(F.get("cuts", step - 1), "low"))
                .withColumn("new_high", F.coalesce(F.get("cuts", step + 2), "high"))
                .drop("cuts"))
    known = ["position", "below", "inside", "low", "high", "new_low", "new_high"]
    counted = (_inside(values, proposed).groupBy(*key, *known)
               .agg(F.count_if(F.col("x") < F.col("new_low")).alias("under"),
                    F.count_if(F.col("x").between(F.col("new_low"), F.col("new_high"))).alias("kept")))
    start = F.col("below") + F.col("under")
    holds = (start <= F.floor("position")) & (F.ceil("position") < start + F.col("kept"))

    def if_it_holds(new: Column, old: str) -> Column:
        return F.when(holds, new).otherwise(F.col(old)).alias(old)

    return counted.select(*key, "position", if_it_holds(start, "below"), if_it_holds(F.col("kept"), "inside"),
                          if_it_holds(F.col("new_low"), "low"), if_it_holds(F.col("new_high"), "high"))


def _picked(values: DataFrame, ranges: DataFrame) -> DataFrame:
    """The quantiles, from the counted distinct values of each range."""
    key = ["column_name", "probability"]
    up_to = Window.partitionBy(*key).orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    counts = (_inside(values, ranges).groupBy(*key, "position", "below", "x").count()
              .withColumn("ends", F.col("below") + F.sum("count").over(up_to)))
    lower, upper = (F.min(F.when(F.col("ends") > place, F.col("x"))) for place in (F.floor("position"), F.ceil("position")))
    part = F.col("position") - F.floor("position")
    return (counts.groupBy(*key, "position").agg(lower.alias("lower"), upper.alias("upper"))
            .select(*key, F.when(F.col("lower") == F.col("upper"), F.col("lower"))
                    .otherwise((1 - part) * F.col("lower") + part * F.col("upper")).alias("quantile")))
