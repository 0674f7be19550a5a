"""Imputation, transforms, encoding and scaling with statistics fitted on a chosen table.

Fitted statistics are one-row (or one-row-per-column) DataFrames, so they can
be saved and reapplied to new rows; only those bounded statistics ever leave
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import MANY, exact_quantiles


# --------------------------------------------------------------------------
# Imputation
# --------------------------------------------------------------------------

def fit_fill_stats(fit: DataFrame, mode_cols: list[str], mean_cols: list[str]) -> DataFrame:
    """One row: the mode (lowest value on ties) of ``mode_cols`` and mean of ``mean_cols``."""
    aggs = [F.mode(c, deterministic=True).alias(c) for c in mode_cols]
    aggs += [F.avg(c).alias(c) for c in mean_cols]
    return fit.agg(*aggs)


def apply_fill(df: DataFrame, constants: dict, stats: DataFrame | None = None) -> DataFrame:
    """Fill NULLs with constants, then with the fitted one-row ``stats``."""
    out = df.fillna(constants) if constants else df
    if stats is not None:
        out = out.withColumns({c: F.coalesce(F.col(c), stats.select(c).scalar())
                               for c in stats.columns})
    return out


# --------------------------------------------------------------------------
# Transforms
# --------------------------------------------------------------------------

def boxcox1p(col: str | Column, lam: float) -> Column:
    """((1 + x)^lam - 1) / lam, or log1p(x) for lam = 0; NULL where 1 + x <= 0."""
    x = F.col(col) if isinstance(col, str) else col
    y = F.log1p(x) if lam == 0 else (F.pow(F.lit(1.0) + x, F.lit(lam)) - 1) / F.lit(lam)
    return F.when(x > -1, y)


def presence_flag(col: str) -> Column:
    """1 when the value is positive, else 0 (NULL gives 0)."""
    return F.when(F.col(col) > 0, 1).otherwise(0).cast("int")


# --------------------------------------------------------------------------
# One-hot encoding
# --------------------------------------------------------------------------

def fit_one_hot(df: DataFrame, cols: list[str]) -> DataFrame:
    """Vocabulary: one row per (column, value) seen, with its indicator name and count.

    The values of all columns are exploded into one (column, value) stream and
    counted with one aggregate, so the cost grows with rows, not with columns.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    return (df.select(pairs.alias("_p")).select("_p.*").filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("ones"))
            .withColumn("indicator_name", F.concat_ws("_", "column_name", "value")))


def apply_one_hot(df: DataFrame, vocab_rows: list[tuple[str, str, str]],
                  keep: list[str]) -> DataFrame:
    """Add one 0/1 column per vocabulary entry (column, value, indicator name).

    ``vocab_rows`` is the collected vocabulary; its size is the number of
    categories, which a model matrix must hold anyway.
    """
    ind = [F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0)).alias(name)
           for c, v, name in vocab_rows]
    return df.select(*[F.col(k) for k in keep], *ind)


# --------------------------------------------------------------------------
# Robust scaling
# --------------------------------------------------------------------------

def fit_robust(fit: DataFrame, cols: list[str], approx: bool = False,
               accuracy: int = 10000, many: int = MANY) -> DataFrame:
    """Per column: median and interquartile range of the non-NULL ``fit`` values.

    Exact quartiles interpolate between order statistics at p(n - 1); the
    approximate form uses a quantile sketch. An IQR of 0 is taken as 1. The
    columns are unpivoted into (column, value) rows and reduced by one
    aggregate keyed by the column, so the plan stays small for wide tables.
    Above ``many`` rows that aggregate could hold too many distinct values of
    a column at once; exact quartiles are then found by narrowing value ranges.
    """
    probs = [0.25, 0.5, 0.75]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
        for c in cols]))
    long = fit.select(pairs.alias("_p")).select("_p.*")
    if not approx and fit.count() > many:
        found = exact_quantiles(long, probs, many)
        # Columns without values keep a row, with NULL statistics.
        names = fit.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        at = [F.max(F.when(F.col("probability") == p, F.col("quantile"))) for p in probs]
        stats = (names.join(found, "column_name", "left").groupBy("column_name").agg(F.array(*at).alias("q")))
    else:
        at = F.array(*map(F.lit, probs))
        q = F.percentile_approx("x", at, accuracy) if approx else F.percentile("x", at)
        stats = long.groupBy("column_name").agg(q.alias("q"))
    iqr = F.col("q")[2] - F.col("q")[0]
    return stats.select("column_name", F.col("q")[1].alias("median"),
                        F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def robust_scaled_long(df: DataFrame, key: str, cols: list[str], stats: DataFrame) -> DataFrame:
    """Long form (key, column_name, scaled) of (x - median) / iqr."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
        for c in cols]))
    long = df.select(key, pairs.alias("_p")).select(key, "_p.*")
    # One row per scaled column: bounded by the schema, so broadcast.
    return (long.join(F.broadcast(stats), "column_name")
            .select(key, "column_name", ((F.col("x") - F.col("median")) / F.col("iqr")).alias("scaled")))


def robust_scale_wide(df: DataFrame, stats_rows: list[tuple[str, float, float]]) -> DataFrame:
    """Scale columns in place from collected (column, median, iqr) statistics."""
    return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(r)
                           for c, m, r in stats_rows if m is not None})


# --------------------------------------------------------------------------
# Type narrowing
# --------------------------------------------------------------------------

INTEGER_RANGES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                  ("int", -2147483648, 2147483647),
                  ("bigint", -9223372036854775808, 9223372036854775807)]


def narrow_type(min_value: Column, max_value: Column, integral: Column, own: str) -> Column:
    """The narrowest integer type holding [min, max] when all values are whole, else float."""
    choice = F.lit("float")
    for name, lo, hi in reversed(INTEGER_RANGES):
        choice = F.when(integral & (min_value >= lo) & (max_value <= hi), F.lit(name)).otherwise(choice)
    return F.when(min_value.isNull(), F.lit(own)).otherwise(choice)
