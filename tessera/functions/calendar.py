"""Calendar columns derived from zone-free timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_parts(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add hour, day (of month), weekday (Monday 0 .. Sunday 6) and month."""
    c = F.col(ts)
    return df.withColumns({
        "hour": F.hour(c).cast("int"),
        "day": F.dayofmonth(c).cast("int"),
        "weekday": F.weekday(c).cast("int"),
        "month": F.month(c).cast("int"),
    })


def holiday_dates(holidays: DataFrame, country: str | None = None) -> DataFrame:
    """Distinct holiday dates, of one country or with their country."""
    h = holidays
    if country is not None:
        h = h.filter(F.col("country") == country).select("holiday_date")
    else:
        h = h.select("country", "holiday_date")
    return h.distinct()


def holiday_flag(df: DataFrame, dates: DataFrame, ts: str = "timestamp",
                 flag: str = "is_holiday") -> DataFrame:
    """Add ``flag`` = 1 when the date of ``ts`` is one of ``dates.holiday_date``.

    A calendar holds a few dates per year, so it is broadcast.
    """
    d = dates.select(F.col("holiday_date").alias("_hd"), F.lit(1).alias("_hit"))
    return (df.join(F.broadcast(d), F.to_date(F.col(ts)) == F.col("_hd"), "left")
            .withColumn(flag, F.coalesce("_hit", F.lit(0)).cast("int"))
            .drop("_hd", "_hit"))


def regional_holiday_flag(df: DataFrame, site_countries: DataFrame, holidays: DataFrame,
                          ts: str = "timestamp", flag: str = "is_holiday") -> DataFrame:
    """Add ``flag`` = 1 when the date is a holiday of the row's site country."""
    cal = (holiday_dates(holidays)
           .select(F.col("country").alias("_hc"), F.col("holiday_date").alias("_hd"),
                   F.lit(1).alias("_hit")))
    with_country = df.join(site_countries.select("site_id", F.col("country").alias("_country")),
                           "site_id", "left")
    cond = (F.col("_country") == F.col("_hc")) & (F.to_date(F.col(ts)) == F.col("_hd"))
    return (with_country.join(F.broadcast(cal), cond, "left")
            .withColumn(flag, F.coalesce("_hit", F.lit(0)).cast("int"))
            .drop("_hc", "_hd", "_hit", "_country"))


def elapsed_time(df: DataFrame, ts: str = "timestamp", origin: Column | None = None) -> DataFrame:
    """Day of year and whole hours, days and weeks since ``origin``.

    ``origin`` defaults to the earliest ``ts`` of the table, evaluated once as
    a scalar subquery.
    """
    t0 = origin if origin is not None else df.select(F.min(ts)).scalar()
    hours = F.floor(F.timestamp_diff("SECOND", t0, F.col(ts)) / 3600).cast("long")
    return (df.withColumn("day_of_year", F.dayofyear(ts).cast("int"))
            .withColumn("hours_since", hours)
            .withColumn("days_since", F.floor(F.col("hours_since") / 24).cast("long"))
            .withColumn("weeks_since", F.floor(F.col("days_since") / 7).cast("long")))
