"""Named Parquet tables and their declared schemas.

A dataset folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Readers take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METER_READINGS_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("meter", T.IntegerType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("meter_reading", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CLEANING_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("meter", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("lt", T.DoubleType()),
    T.StructField("le", T.DoubleType()),
    T.StructField("eq", T.DoubleType()),
    T.StructField("gt", T.DoubleType()),
    T.StructField("ts_after", T.TimestampNTZType()),
    T.StructField("ts_before", T.TimestampNTZType()),
    T.StructField("min_length", T.IntegerType()),
    T.StructField("after_bounds", T.BooleanType()),
])

RADIO_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("station", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

BUTTON_PRESSES_SCHEMA = T.StructType([
    T.StructField("press_id", T.LongType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("player", T.IntegerType()),
    T.StructField("game_seconds", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

FORECAST_REQUESTS_SCHEMA = "row_id bigint, building_id bigint, meter int, timestamp timestamp_ntz"

BUILDINGS_SCHEMA = """building_id bigint, site_id bigint, primary_use string, square_feet double,
    year_built double, floor_count double"""

WEATHER_SCHEMA = """site_id bigint, timestamp timestamp_ntz, air_temperature double, cloud_coverage double,
    dew_temperature double, precip_depth_1_hr double, sea_level_pressure double, wind_direction double,
    wind_speed double"""

HOMES_SCHEMA = """id bigint, ms_sub_class int, ms_zoning string, exterior1st string, exterior2nd string,
    kitchen_qual string, sale_type string, functional string, lot_frontage double, lot_area int, street string,
    alley string, utilities string, mas_vnr_type string, bsmt_qual string, bsmt_cond string,
    bsmt_exposure string, bsmt_fin_type1 string, bsmt_fin_type2 string, electrical string, fireplace_qu string,
    garage_type string, garage_finish string, garage_qual string, garage_cond string, pool_qc string,
    fence string, misc_feature string, overall_qual int, overall_cond int, year_built int, year_remod_add int,
    first_flr_sf int, second_flr_sf int, low_qual_fin_sf int, gr_liv_area int, mas_vnr_area double,
    bsmt_fin_sf1 double, bsmt_fin_sf2 double, bsmt_unf_sf double, total_bsmt_sf double, bsmt_full_bath double,
    bsmt_half_bath double, full_bath int, half_bath int, kitchen_abv_gr int, tot_rms_abv_grd int,
    fireplaces int, garage_yr_blt double, garage_cars double, garage_area double, wood_deck_sf int,
    open_porch_sf int, enclosed_porch int, three_ssn_porch int, screen_porch int, pool_area int, misc_val int,
    mo_sold int, yr_sold int, sale_condition string, sale_price double"""

PLANT_FEATURES_SCHEMA = """sample_id bigint, greenMean double, redMean double, blueMean double, PDer double,
    PDeb double, PDvr double, PDvb double, FehOne double, FevOne double, FedOne double, FeaTwo double,
    FehTwo double, FevTwo double, FedTwo double, month int, day int, hour int, min int, sec int, entro double,
    contr double, energ double, dissi double, idmnc double, group int"""

DECLARED: dict[str, T.StructType | str] = {
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "buildings": BUILDINGS_SCHEMA,
    "weather": WEATHER_SCHEMA,
    "homes": HOMES_SCHEMA,
    "plant_features": PLANT_FEATURES_SCHEMA,
    "meter_readings": METER_READINGS_SCHEMA,
    "cleaning_rules": CLEANING_RULES_SCHEMA,
    "radio_events": RADIO_EVENTS_SCHEMA,
    "button_presses": BUTTON_PRESSES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               declared: bool = False) -> DataFrame:
    """Read one table of a dataset folder.

    With ``declared=True`` the table is read with its declared schema instead
    of the file's own, so a file with drifted types fails fast or is cast.
    """
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(root, name))


def table_state(spark: SparkSession, root: str, names: list[str]) -> str:
    """A digest of the files of some tables, by path, size and time of change.

    It tells whether a result kept from these tables is still current. Only the
    file listing is read, not the files.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(root, name) for name in names]))
    # A sum of hashes, as files come in any order.
    file = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(20,0)")
    return format(int(files.agg(F.sum(file)).first()[0] or 0) % (1 << 64), "016x")
