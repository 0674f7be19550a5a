"""Weather measures: humidity and fills for missing observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = ["air_temperature", "cloud_coverage", "dew_temperature", "precip_depth_1_hr",
            "sea_level_pressure", "wind_direction", "wind_speed"]


def vapour_pressure(t: Column) -> Column:
    """Saturation vapour pressure e(t) = 6.11 * 10^(7.5 t / (237.3 + t))."""
    return F.lit(6.11) * F.pow(F.lit(10.0), F.lit(7.5) * t / (F.lit(237.3) + t))


def relative_humidity(air: str = "air_temperature", dew: str = "dew_temperature") -> Column:
    """100 * e(dew) / e(air); NULL when either temperature is NULL."""
    return F.lit(100.0) * F.try_divide(vapour_pressure(F.col(dew)), vapour_pressure(F.col(air)))


def distinct_observations(weather: DataFrame, keys: list[str] = ["site_id", "timestamp"]) -> DataFrame:
    """One row per (site, time); repeated rows are equal, so any one is kept."""
    return weather.dropDuplicates(keys)


def below_min_sentinels(fit: DataFrame, cols: list[str]) -> DataFrame:
    """One row: for each column, its minimum over ``fit`` minus 1."""
    return fit.agg(*[(F.min(c) - 1).alias(c) for c in cols])


def fill_below_min(df: DataFrame, cols: list[str], fit: DataFrame) -> DataFrame:
    """Replace NULLs with min(fit) - 1 per column; columns without fit values stay NULL."""
    s = below_min_sentinels(fit, cols)
    return df.withColumns({c: F.coalesce(F.col(c), s.select(c).scalar()) for c in cols})


def group_medians(df: DataFrame, keys: list[str], cols: list[str], approx: bool = False,
                  accuracy: int = 10000) -> DataFrame:
    """Median of each column per group, over non-NULL values.

    Exact medians interpolate the two middle values; ``approx`` uses a
    quantile sketch whose rank error is at most n / accuracy.
    """
    if approx:
        aggs = [F.percentile_approx(c, 0.5, accuracy).alias(f"_med_{c}") for c in cols]
    else:
        aggs = [F.median(c).alias(f"_med_{c}") for c in cols]
    return df.groupBy(*keys).agg(*aggs)


def fill_group_median(df: DataFrame, keys: list[str], cols: list[str],
                      approx: bool = False) -> DataFrame:
    """Replace NULLs with the median of the row's group."""
    med = group_medians(df, keys, cols, approx)
    out = df.join(med, keys, "left")
    return (out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols})
            .drop(*[f"_med_{c}" for c in cols]))


def fill_group_median_forward(df: DataFrame, partition: list[str], order: list[str],
                              cols: list[str]) -> DataFrame:
    """As ``fill_group_median`` with groups ``partition + order``; a group without
    values takes the nearest earlier group's median within the same partition."""
    keys = partition + order
    med = group_medians(df, keys, cols)
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    med = med.withColumns({f"_med_{c}": F.last(f"_med_{c}", ignorenulls=True).over(w)
                           for c in cols})
    out = df.join(med, keys, "left")
    return (out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols})
            .drop(*[f"_med_{c}" for c in cols]))
