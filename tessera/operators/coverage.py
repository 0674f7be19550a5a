"""Which values of new rows the training rows don't cover.

A category value is covered if any training row has it, a number if it lies
between the smallest and the largest of training. NULL and NaN are missing
values, which are counted apart. Where training has no value, none is covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_cells(rows: DataFrame, categories: list[str], numbers: list[str], keep: list[str] = []) -> DataFrame:
    """One row per row and feature: (feature, category, number), a category as text; both NULL if missing."""
    text, double = F.lit(None).cast("string"), F.lit(None).cast("double")
    cells = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"), double.alias("number"))
             for c in categories]
    cells += [F.struct(F.lit(c).alias("feature"), text.alias("category"),
                       F.nanvl(F.col(c).cast("double"), double).alias("number")) for c in numbers]
    return rows.select(*keep, F.inline(F.array(*cells)))


def known_values(rows: DataFrame, categories: list[str], numbers: list[str]) -> DataFrame:
    """Per feature and category value, or per number feature: missing values, and the range of numbers.

    Rows are summed up before they are exchanged, so the result and the exchange
    grow with the distinct category values only.
    """
    return feature_cells(rows, categories, numbers).groupBy("feature", "category").agg(
        F.count_if(F.col("category").isNull() & F.col("number").isNull()).alias("missing"),
        F.min("number").alias("low"), F.max("number").alias("high"))


def uncovered(rows: DataFrame, known: DataFrame, key: str, categories: list[str], numbers: list[str]) -> DataFrame:
    """``key`` and the sorted ``features`` of every row with a value that ``known`` doesn't cover."""
    given = feature_cells(rows, categories, numbers, [key])
    # One row per number feature, so the ranges are always small enough to broadcast.
    ranges = F.broadcast(known.filter(F.col("feature").isin(numbers)).select("feature", "low", "high"))
    inside = (given["feature"] == ranges["feature"]) & given["number"].between(ranges["low"], ranges["high"])
    beyond = given.filter("number IS NOT NULL").join(ranges, inside, "left_anti")
    unheard = given.filter("category IS NOT NULL").join(known, ["feature", "category"], "left_anti")
    return (beyond.select(key, "feature").union(unheard.select(key, "feature"))
            .groupBy(key).agg(F.sort_array(F.collect_list("feature")).alias("features")))


def coverage_report(train: DataFrame, rows: DataFrame, outside: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: values missing in training and in new rows, and new values outside training.

    ``train`` and ``rows`` are ``known_values`` of both sides, ``outside`` is what ``uncovered`` gives.
    """
    report = train.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    parts = {"train_missing": train.groupBy("feature").agg(F.sum("missing").alias("train_missing")),
             "request_missing": rows.groupBy("feature").agg(F.sum("missing").alias("request_missing")),
             "outside": outside.select(F.explode("features").alias("feature")).groupBy("feature")
                        .agg(F.count(F.lit(1)).alias("outside"))}
    for part in parts.values():
        report = report.join(part, "feature", "left")
    return report.fillna(0).select("feature", *parts).orderBy(F.desc("outside"), F.desc("request_missing"), "feature")
