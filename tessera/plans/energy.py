"""Energy jobs: ordering and folds, enrichment, calendar and weather features, loading.

Each job takes a session and a dataset folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import calendar as cal
from tessera.functions import weather as wx
from tessera.operators import coverage as V
from tessera.operators import joins as J
from tessera.operators import ordering as O
from tessera.operators.readings import READING_KEY
from tessera.operators.cleaning import any_flag
from tessera.plans.cleaning import current_readings, flagged_readings
from tessera.session import run_folder, settled
from tessera.sources import ingest
from tessera.sources.tables import read_table

TIME_ORDER = ["timestamp", "building_id", "meter"]
MODEL_WEATHER = ["air_temperature", "dew_temperature", "precip_depth_1_hr"]


def _weather(spark: SparkSession, root: str) -> DataFrame:
    return wx.distinct_observations(read_table(spark, root, "weather"))


# --------------------------------------------------------------------------
# Order and folds
# --------------------------------------------------------------------------

def order_and_number(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's dense 0-based position in (timestamp, building_id, meter) order."""
    numbered = O.order_and_number(current_readings(spark, root).select(*READING_KEY), TIME_ORDER)
    return numbered.select(*READING_KEY, "pos")


def contiguous_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five consecutive time blocks of the non-NULL readings, for time-aware validation."""
    rows = current_readings(spark, root).filter(F.col("meter_reading").isNotNull())
    return O.contiguous_folds(rows.select(*READING_KEY), TIME_ORDER, k=5).select(*READING_KEY, "fold")


def half_split(spark: SparkSession, root: str) -> DataFrame:
    """The earlier and later half of the time-ordered non-NULL readings."""
    rows = current_readings(spark, root).filter(F.col("meter_reading").isNotNull())
    return O.half_split(rows.select(*READING_KEY), TIME_ORDER).select(*READING_KEY, "half")


# --------------------------------------------------------------------------
# Enrichment
# --------------------------------------------------------------------------

def join_building_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Readings with their building's site, raw primary use and floor area."""
    out = J.join_buildings(current_readings(spark, root), read_table(spark, root, "buildings"))
    return out.select(*READING_KEY, "meter_reading", "site_id", "primary_use", "square_feet")


def join_weather(spark: SparkSession, root: str) -> DataFrame:
    """Readings with the weather of their site at exactly their time."""
    rows = J.join_buildings(current_readings(spark, root).select(*READING_KEY),
                            read_table(spark, root, "buildings"), ["site_id"])
    out = J.join_weather(rows, _weather(spark, root), wx.MEASURES)
    return out.select(*READING_KEY, "site_id", *wx.MEASURES)


def regional_holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    """Weather hours flagged when their date is a holiday of the site's country."""
    hours = _weather(spark, root).select("site_id", "timestamp")
    out = cal.regional_holiday_flag(hours, read_table(spark, root, "sites"),
                                    read_table(spark, root, "holidays"))
    return out.select("site_id", "timestamp", "is_holiday")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Hour, day of month, weekday (Monday 0) and month of each forecast request."""
    req = read_table(spark, root, "forecast_requests").select("row_id", "timestamp")
    return cal.calendar_parts(req).select("row_id", "hour", "day", "weekday", "month")


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    """Forecast requests flagged when they fall on a US holiday, for every site alike."""
    req = read_table(spark, root, "forecast_requests").select("row_id", "timestamp")
    dates = cal.holiday_dates(read_table(spark, root, "holidays"), "US")
    return cal.holiday_flag(req, dates).select("row_id", "is_holiday")


def elapsed_time(spark: SparkSession, root: str) -> DataFrame:
    """Day of year and whole hours, days and weeks since the earliest forecast request."""
    req = read_table(spark, root, "forecast_requests").select("row_id", "timestamp")
    return cal.elapsed_time(req).select("row_id", "day_of_year", "hours_since", "days_since",
                                        "weeks_since")


def relative_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Relative humidity of each weather hour from air and dew-point temperature."""
    return _weather(spark, root).select("site_id", "timestamp",
                                        wx.relative_humidity().alias("relative_humidity"))


def relative_age(spark: SparkSession, root: str) -> DataFrame:
    """Each building's age relative to the newest building: max(year_built) - year_built + 1."""
    b = read_table(spark, root, "buildings")
    newest = b.select(F.max("year_built")).scalar()
    return b.select("building_id", (newest - F.col("year_built") + 1).cast("double").alias("age"))


def fill_weather_below_min(spark: SparkSession, root: str) -> DataFrame:
    """Weather with NULL measures replaced by one below the 2025 minimum of the measure."""
    w = _weather(spark, root)
    fit = w.filter(F.year("timestamp") == 2025)
    return wx.fill_below_min(w, wx.MEASURES, fit).select("site_id", "timestamp", *wx.MEASURES)


def weather_fill_report(spark: SparkSession, root: str) -> DataFrame:
    """Which measures ``fill_weather_below_min`` fills: sentinel and rows filled per measure."""
    w = _weather(spark, root)
    s = wx.below_min_sentinels(w.filter(F.year("timestamp") == 2025), wx.MEASURES)
    nulls = w.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in wx.MEASURES])
    stack = ", ".join(f"'{c}', `{c}`" for c in wx.MEASURES)
    s_long = s.selectExpr(f"stack({len(wx.MEASURES)}, {stack}) AS (measure, sentinel)")
    n_long = nulls.selectExpr(f"stack({len(wx.MEASURES)}, {stack}) AS (measure, null_rows)")
    return (s_long.join(n_long, "measure")
            .withColumn("filled_rows",
                        F.when(F.col("sentinel").isNotNull(), F.col("null_rows")).otherwise(0))
            .withColumn("filled", F.col("filled_rows") > 0))


_FILL3 = ["sea_level_pressure", "precip_depth_1_hr", "dew_temperature"]


def _by_calendar_day(w: DataFrame) -> DataFrame:
    return w.select("*", F.month("timestamp").alias("_month"),
                    F.dayofmonth("timestamp").alias("_day"))


def fill_weather_group_median(spark: SparkSession, root: str) -> DataFrame:
    """NULL pressure, precipitation and dew point filled with the site's calendar-day median."""
    w = _by_calendar_day(_weather(spark, root))
    out = wx.fill_group_median(w, ["site_id", "_month", "_day"], _FILL3)
    return out.select("site_id", "timestamp", *_FILL3)


def approx_weather_group_median(spark: SparkSession, root: str) -> DataFrame:
    """As ``fill_weather_group_median`` with sketch-based medians, for very large inputs."""
    w = _by_calendar_day(_weather(spark, root))
    out = wx.fill_group_median(w, ["site_id", "_month", "_day"], _FILL3, approx=True)
    return out.select("site_id", "timestamp", *_FILL3)


def fill_weather_median_forward(spark: SparkSession, root: str) -> DataFrame:
    """NULL pressure and precipitation filled with the calendar-day median, carried forward
    from the previous day within the site when a day has none."""
    cols = ["sea_level_pressure", "precip_depth_1_hr"]
    w = _by_calendar_day(_weather(spark, root))
    out = wx.fill_group_median_forward(w, ["site_id"], ["_month", "_day"], cols)
    return out.select("site_id", "timestamp", *cols)


def label_encode_primary_use(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of building primary use, in code-point order of the raw values.

    The vocabulary is saved beside the run so scoring uses the same codes.
    """
    b = read_table(spark, root, "buildings")
    vocab = J.label_codes(b, "primary_use")
    folder = run_folder(spark, "primary-use-vocabulary")
    vocab.write.parquet(folder)
    saved = spark.read.parquet(folder)
    return J.apply_codes(b.select("building_id", "primary_use"), saved, "primary_use").select(
        "building_id", "primary_use", "primary_use_code")


def group_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the number of readings taken at the same hour of day."""
    r = current_readings(spark, root).select(*READING_KEY).withColumn("_hour", F.hour("timestamp"))
    # At most 24 groups: a proven bound, so the counts are broadcast.
    counts = r.groupBy("_hour").agg(F.count(F.lit(1)).alias("hour_count"))
    return r.join(F.broadcast(counts), "_hour").select(*READING_KEY, "hour_count")


# --------------------------------------------------------------------------
# Loading
# --------------------------------------------------------------------------

def ingest_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """Validated raw readings: valid rows stored by reading date, invalid ones quarantined."""
    raw = read_table(spark, root, "meter_readings", declared=True)
    stored = ingest.ingest_readings(spark, raw, read_table(spark, root, "buildings"),
                                    run_folder(spark, "meter-ingest"))
    return stored.filter("status = 'valid'").select(*ingest.READING_COLUMNS)


def upsert_meter_readings(spark: SparkSession, root: str) -> DataFrame:
    """The keyed current-state readings table after merging every raw row."""
    raw = read_table(spark, root, "meter_readings", declared=True)
    return ingest.upsert_readings(spark, run_folder(spark, "meter-state"), raw)


# --------------------------------------------------------------------------
# Model inputs
# --------------------------------------------------------------------------

def model_features(rows: DataFrame, buildings: DataFrame, weather: DataFrame,
                   holidays: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """Building, weather and calendar features shared by training and scoring rows.

    ``vocab`` holds the codes of primary use; by default those of ``buildings``.
    """
    vocab = J.label_codes(buildings, "primary_use") if vocab is None else vocab
    b = J.apply_codes(buildings.select("building_id", "site_id", "primary_use", "square_feet"),
                      vocab, "primary_use")
    out = rows.join(b, "building_id", "left")
    out = J.join_weather(out, weather, MODEL_WEATHER)
    out = cal.calendar_parts(out)
    out = cal.holiday_flag(out, cal.holiday_dates(holidays, "US"))
    return out.withColumn("square_feet_log", F.log1p("square_feet"))


FEATURES = ["site_id", "primary_use_code", "square_feet_log", *MODEL_WEATHER,
            "hour", "day", "weekday", "month", "is_holiday"]


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings with model features and the log target."""
    clean = flagged_readings(spark, root).filter(~any_flag("zero_flag", "bound_flag", "run_flag"))
    out = model_features(clean.select(*READING_KEY, "meter_reading"),
                         read_table(spark, root, "buildings"), _weather(spark, root),
                         read_table(spark, root, "holidays"))
    return out.withColumn("target", F.log1p("meter_reading")).select(
        *READING_KEY, *FEATURES, "target")


def energy_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings with building, weather and calendar features and log target."""
    return training_features(spark, root)


def energy_scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast request with the same features as training."""
    return scoring_features(spark, root, read_table(spark, root, "forecast_requests"))


def scoring_features(spark: SparkSession, root: str, requests: DataFrame,
                     vocab: DataFrame | None = None) -> DataFrame:
    """Features of any requests, a stream of them too."""
    out = model_features(requests.select("row_id", "building_id", "meter", "timestamp"),
                         read_table(spark, root, "buildings"), _weather(spark, root),
                         read_table(spark, root, "holidays"), vocab)
    return out.select("row_id", "building_id", "meter", *FEATURES)


CATEGORIES = ["building_id", "site_id", "meter", "primary_use_code", "hour", "weekday", "month", "day"]


def request_coverage(train: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Per feature, what of the requests the training rows don't cover.

    The row_id of each request with a value outside training is stored in
    ``folder``, with the features concerned.
    """
    features = ["building_id", "meter", *FEATURES]
    numbers = [c for c in features if c not in CATEGORIES]
    known, requests = settled(V.known_values(train, CATEGORIES, numbers)), settled(requests)
    V.uncovered(requests, known, "row_id", CATEGORIES, numbers).write.parquet(folder)
    return V.coverage_report(known, V.known_values(requests, CATEGORIES, numbers),
                             train.sparkSession.read.parquet(folder), features)


def forecast_request_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Features of the forecast requests that the training data doesn't cover, most affected first."""
    return request_coverage(training_features(spark, root).filter("target IS NOT NULL"),
                            energy_scoring_features(spark, root), run_folder(spark, "uncovered-requests"))
