"""Global order, positions and fold assignment without a single-partition sort.

Rows are range-partitioned on the sort key (Spark samples the key, so a hot
value range is split), sorted inside each partition and numbered there. A
table with one row per partition carries each partition's offset, so the
global position is the offset plus the local number. Nothing but that small
table crosses partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def order_and_number(df: DataFrame, order: list[str | Column], pos: str = "pos",
                     partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Add ``pos``, the dense 0-based position of each row in ``order``.

    ``order`` must be a total order for the result to be unique. The sorted,
    numbered rows are checkpointed so both uses of them see identical ids.
    With ``total`` set, the row count is added as that column.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright("_mid", _LOCAL_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    everything = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_rows").over(everything), F.lit(0)))
    if total:
        offsets = offsets.withColumn(
            total, F.sum("_rows").over(Window.orderBy("_part").rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing)))
    # One row per partition: a proven bound, so the broadcast is safe.
    numbered = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (numbered.withColumn(pos, (F.col("_offset") + local).cast("long"))
            .drop("_mid", "_part", "_rows", "_offset"))


def fold_of(pos: Column, n: Column, k: int) -> Column:
    """Fold of a 0-based position when n rows are cut into k consecutive blocks.

    With q = n div k and r = n mod k the first r folds hold q + 1 rows.
    """
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return (F.when(pos < big, F.floor(pos / (q + 1)))
            .otherwise(r + F.floor((pos - big) / q))).cast("int")


def contiguous_folds(df: DataFrame, order: list[str | Column], k: int = 5,
                     fold: str = "fold") -> DataFrame:
    """Cut rows, in ``order``, into k consecutive folds; the first n mod k are one row larger."""
    if k < 1:
        raise ValueError("k must be positive")
    numbered = order_and_number(df, order, pos="_pos", total="_n")
    return (numbered.withColumn(fold, fold_of(F.col("_pos"), F.col("_n"), k))
            .drop("_pos", "_n"))


def half_split(df: DataFrame, order: list[str | Column], half: str = "half") -> DataFrame:
    """The first floor(n / 2) rows in ``order`` get half 0, the rest half 1."""
    numbered = order_and_number(df, order, pos="_pos", total="_n")
    first = F.col("_pos") < F.floor(F.col("_n") / 2)
    return (numbered.withColumn(half, F.when(first, 0).otherwise(1).cast("int"))
            .drop("_pos", "_n"))


def shuffled_folds(df: DataFrame, key: str, k: int = 6, seed: int = 7,
                   fold: str = "fold") -> DataFrame:
    """Balanced folds over a seeded pseudo-random order of ``key``.

    The order is the hash of (seed, key), then the key, so it depends only on
    the seed and the rows, not on partitioning or reruns.
    """
    shuffle_key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")))
    return contiguous_folds(df.withColumn("_shuffle", shuffle_key),
                            ["_shuffle", key], k, fold).drop("_shuffle")
