"""Column profiles computed in one pass: ranges, missing values, skew, correlation.

Every profile is a single aggregate over all columns (one scan, partial
aggregation before the shuffle) followed by an unpivot of its one-row result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import ship_package

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """INT, BIGINT and DOUBLE columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unpivot(one_row: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row frame with columns ``{name}__{field}`` into one row per name."""
    structs = ", ".join(
        "named_struct('column_name', " + repr(n) + ", "
        + ", ".join(f"'{f}', {_q(n + '__' + f)}" for f in fields) + ")"
        for n in names)
    return one_row.selectExpr(f"inline(array({structs}))")


def numeric_profile(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per numeric column: row count, min, max, has-missing and all-whole flags."""
    cols = cols or numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min_value"), F.max(x).alias(f"{c}__max_value"),
                 (F.count_if(F.col(c).isNull()) > 0).alias(f"{c}__has_missing"),
                 F.coalesce(F.bool_and(F.when(x.isNotNull(), x == F.floor(x))), F.lit(True))
                 .alias(f"{c}__is_integral")]
    one = df.agg(*aggs)
    fields = ["min_value", "max_value", "has_missing", "is_integral"]
    return (_unpivot(one.withColumns({f"{c}__rows": F.col("__rows") for c in cols}),
                     cols, ["rows", *fields])
            .select("column_name", F.col("rows").cast("long"), *fields))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column with any NULL: its NULL count, fewest first."""
    one = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__nulls") for c in df.columns])
    return (_unpivot(one, df.columns, ["nulls"]).filter(F.col("nulls") > 0)
            .orderBy("nulls", "column_name"))


def skew_profile(df: DataFrame, cols: list[str], threshold: float = 0.5) -> DataFrame:
    """Population skewness m3 / m2^1.5 of columns with |skew| > threshold, highest first.

    Columns with no values or zero variance are left out.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.skewness(x).alias(f"{c}__skew"), F.var_pop(x).alias(f"{c}__var")]
    one = df.agg(*aggs)
    return (_unpivot(one, cols, ["skew", "var"])
            .filter(F.col("var").isNotNull() & (F.col("var") > 0) & (F.abs("skew") > threshold))
            .select("column_name", "skew").orderBy(F.desc("skew"), "column_name"))


PAIR_SUMS = ["n", "odd", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab"]


def _pair_sums(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over a partition's rows for every ordered pair of columns: one row per pair."""
    size = len(centre)
    sums = np.zeros((len(PAIR_SUMS), size, size))
    low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
    for batch in batches:
        there = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
        x = np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns]) - centre
        odd = there & ~np.isfinite(x)
        x = np.where(there & ~odd, x, 0)
        m, odd = there.astype(float), odd.astype(float)
        sums += [m.T @ m, odd.T @ m + m.T @ odd, x.T @ m, m.T @ x, (x * x).T @ m, m.T @ (x * x), x.T @ x]
        for j in range(size):
            both = there & there[:, j:j + 1]
            low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(0, initial=np.inf))
            high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(0, initial=-np.inf))
    if sums.any() or np.isfinite(low).any():
        i, j = (index.ravel().astype(np.int32) for index in np.indices((size, size)))
        values = [*sums, low, high, low.T, high.T]
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), *(pa.array(v.ravel()) for v in values)],
            ["i", "j", *PAIR_SUMS, "low_a", "high_a", "low_b", "high_b"])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair over rows where both are non-NULL.

    NULL when either column has only one value on those rows or fewer than two
    rows remain; NaN when one of them holds a NaN or infinite value. Each
    partition adds up products of whole columns, taken from the columns'
    means to keep their precision, so one row per pair and partition moves.
    """
    ship_package(df.sparkSession)
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    finite = [F.when(F.abs(c) < float("inf"), F.col(c)) for c in map(_q, cols)]
    means = values.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(finite)]).first()
    centre = np.array([m or 0.0 for m in means])
    schema = "i int, j int, " + ", ".join(
        f"{name} double" for name in [*PAIR_SUMS, "low_a", "high_a", "low_b", "high_b"])
    stats = (values.mapInArrow(lambda batches: _pair_sums(batches, centre), schema)
             .groupBy("i", "j").agg(*[F.sum(name).alias(name) for name in PAIR_SUMS],
                                    *[F.min(name).alias(name) for name in ("low_a", "low_b")],
                                    *[F.max(name).alias(name) for name in ("high_a", "high_b")]))
    covariance = F.expr("sum_ab - sum_a * sum_b / n")
    spread = F.expr("sqrt((sum_aa - sum_a * sum_a / n) * (sum_bb - sum_b * sum_b / n))")
    r = (F.when((F.col("n") >= 2) & (F.col("odd") > 0), F.lit(float("nan")))
         .when((F.col("n") >= 2) & (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b")),
               covariance / spread))
    names = F.array(*[F.lit(c) for c in cols])
    return stats.select(names[F.col("i")].alias("col_a"), names[F.col("j")].alias("col_b"), r.alias("r"))
