"""House-price jobs: profiles, imputation, derived features, encoding, scaling and a Lasso.

Homes with a sale price are the training rows; homes without one are to be
priced. Every statistic is fitted on training rows only, except the one-hot
vocabulary, which covers both so training and scoring get the same columns.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators import ordering as O
from tessera.operators import preprocessing as P
from tessera.operators import profiling as G
from tessera.session import run_folder
from tessera.sources import files
from tessera.sources.tables import read_table

KEY, TARGET = "id", "sale_price"

NONE_COLS = ["alley", "utilities", "mas_vnr_type", "bsmt_qual", "bsmt_cond", "bsmt_exposure",
             "bsmt_fin_type1", "bsmt_fin_type2", "electrical", "fireplace_qu", "garage_type",
             "garage_finish", "garage_qual", "garage_cond", "pool_qc", "fence", "misc_feature"]
ZERO_COLS = ["mas_vnr_area", "bsmt_fin_sf1", "bsmt_fin_sf2", "bsmt_unf_sf", "total_bsmt_sf",
             "bsmt_full_bath", "bsmt_half_bath", "garage_yr_blt", "garage_cars", "garage_area"]
MODE_COLS = ["ms_zoning", "exterior1st", "exterior2nd", "kitchen_qual", "sale_type", "functional"]
MEAN_COLS = ["lot_frontage"]

# Columns removed after the derived features are built.
DROPPED = ["utilities", "street", "pool_qc", "garage_area", "first_flr_sf", "tot_rms_abv_grd",
           "second_flr_sf", "alley", "fireplace_qu", "fence", "misc_feature"]

# The 24 skewed columns that get the Box-Cox transform, with its lambda.
BOXCOX_COLS = ["misc_val", "pool_area", "lot_area", "low_qual_fin_sf", "three_ssn_porch",
               "kitchen_abv_gr", "bsmt_fin_sf2", "enclosed_porch", "screen_porch",
               "bsmt_half_bath", "mas_vnr_area", "open_porch_sf", "wood_deck_sf", "lot_frontage",
               "gr_liv_area", "bsmt_fin_sf1", "bsmt_unf_sf", "fireplaces", "half_bath",
               "total_bsmt_sf", "bsmt_full_bath", "overall_cond", "year_built", "garage_yr_blt"]
BOXCOX_LAMBDA = 0.1

# Training positions (after the living-area filter, in id order) known to be outliers.
OUTLIER_POSITIONS = [30, 88, 462, 631, 1322]
LIVING_AREA_LIMIT = 4500

LASSO_FEATURES = ["overall_qual", "gr_liv_area", "year_built", "year_remod_add", "overall_cond",
                  "full_bath", "fireplaces", "lot_area", "total_bsmt_sf", "garage_cars"]
LASSO_ALPHA = 0.0005


def homes(spark: SparkSession, root: str) -> DataFrame:
    """The raw home listings."""
    return read_table(spark, root, "homes")


def is_train() -> F.Column:
    return F.col(TARGET).isNotNull()


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------

def house_numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, range, missing and all-whole flags of every numeric home column."""
    return G.numeric_profile(homes(spark, root))


def house_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every home column that has any, fewest first."""
    return G.null_profile(homes(spark, root))


def house_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    """Numeric home columns with population skew beyond 0.5, most positive first."""
    h = homes(spark, root)
    return G.skew_profile(h, G.numeric_columns(h, (KEY, TARGET)))


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest type of each numeric home column; homes are stored with those types."""
    h = homes(spark, root)
    prof = G.numeric_profile(h)
    own = {f.name: f.dataType.simpleString() for f in h.schema.fields}
    own_col = F.create_map(*[x for c in own for x in (F.lit(c), F.lit(own[c]))])
    chosen = prof.select("column_name", P.narrow_type(
        F.col("min_value"), F.col("max_value"), F.col("is_integral"),
        "double").alias("narrow_type"))
    chosen = chosen.withColumn("narrow_type", F.when(
        F.col("narrow_type") == "double", own_col[F.col("column_name")]).otherwise(F.col("narrow_type")))
    # One row per column: collect the choice and write the table once with it.
    types = dict(chosen.collect())
    narrowed = h.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                          for c in h.columns])
    narrowed.write.parquet(run_folder(spark, "homes-narrowed"))
    return chosen


# --------------------------------------------------------------------------
# Imputation and derived features
# --------------------------------------------------------------------------

def fill_constants() -> dict:
    out = {c: "None" for c in NONE_COLS}
    out.update({c: 0.0 for c in ZERO_COLS})
    return out


def fill_homes(h: DataFrame, stats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Filled homes and the training statistics used (modes and lot-frontage mean)."""
    if stats is None:
        stats = P.fit_fill_stats(h.filter(is_train()), MODE_COLS, MEAN_COLS)
    return P.apply_fill(h, fill_constants(), stats), stats


def house_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Homes with missing values filled; the fitted modes and mean are saved for new homes."""
    filled, stats = fill_homes(homes(spark, root))
    folder = run_folder(spark, "home-fill-statistics")
    stats.write.parquet(folder)
    filled, _ = fill_homes(homes(spark, root), spark.read.parquet(folder))
    return filled.select(KEY, *NONE_COLS, *MODE_COLS, *ZERO_COLS, *MEAN_COLS)


def derive_features(h: DataFrame) -> DataFrame:
    """Totals, bathroom count and presence flags."""
    c = F.col
    return h.withColumns({
        "YrBltAndRemod": (c("year_built") + c("year_remod_add")).cast("int"),
        "TotalSF": (c("total_bsmt_sf") + c("first_flr_sf") + c("second_flr_sf")).cast("double"),
        "Total_sqr_footage": (c("bsmt_fin_sf1") + c("bsmt_fin_sf2") + c("first_flr_sf")
                              + c("second_flr_sf")).cast("double"),
        "Total_Bathrooms": (c("full_bath") + 0.5 * c("half_bath") + c("bsmt_full_bath")
                            + 0.5 * c("bsmt_half_bath")).cast("double"),
        "Total_porch_sf": (c("open_porch_sf") + c("three_ssn_porch") + c("enclosed_porch")
                           + c("screen_porch") + c("wood_deck_sf")).cast("int"),
        "haspool": P.presence_flag("pool_area"),
        "has2ndfloor": P.presence_flag("second_flr_sf"),
        "hasgarage": P.presence_flag("garage_area"),
        "hasbsmt": P.presence_flag("total_bsmt_sf"),
        "hasfireplace": P.presence_flag("fireplaces"),
    })


DERIVED = ["YrBltAndRemod", "TotalSF", "Total_sqr_footage", "Total_Bathrooms", "Total_porch_sf",
           "haspool", "has2ndfloor", "hasgarage", "hasbsmt", "hasfireplace"]


def house_derived_features(spark: SparkSession, root: str) -> DataFrame:
    """Total areas, bathroom count and presence flags of every home."""
    filled, _ = fill_homes(homes(spark, root))
    return derive_features(filled).select(KEY, *DERIVED)


def house_boxcox(spark: SparkSession, root: str) -> DataFrame:
    """The one-plus Box-Cox transform (lambda 0.1) of the 24 skewed home columns."""
    filled, _ = fill_homes(homes(spark, root))
    return filled.select(KEY, *[P.boxcox1p(F.col(c).cast("double"), BOXCOX_LAMBDA).alias(c)
                                for c in BOXCOX_COLS])


def categorical_columns(h: DataFrame) -> list[str]:
    strings = [f.name for f in h.schema.fields if f.dataType.simpleString() == "string"]
    return strings + ["ms_sub_class"]


def house_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Indicator columns one-hot encoding creates, with the number of homes setting each.

    The vocabulary is saved so training and scoring rows get the same columns.
    """
    filled, _ = fill_homes(homes(spark, root))
    vocab = P.fit_one_hot(filled, categorical_columns(filled))
    folder = run_folder(spark, "home-one-hot-vocabulary")
    vocab.write.parquet(folder)
    return spark.read.parquet(folder).select("indicator_name", "ones")


# --------------------------------------------------------------------------
# Scaling, outliers and the Lasso
# --------------------------------------------------------------------------

def _robust(spark: SparkSession, root: str, approx: bool) -> DataFrame:
    h = homes(spark, root)
    cols = G.numeric_columns(h, (KEY, TARGET))
    stats = P.fit_robust(h.filter(is_train()), cols, approx=approx)
    folder = run_folder(spark, "home-robust-statistics")
    stats.write.parquet(folder)
    return P.robust_scaled_long(h, KEY, cols, spark.read.parquet(folder))


def house_robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric home value scaled by the training median and interquartile range."""
    return _robust(spark, root, approx=False)


def house_robust_scale_approx(spark: SparkSession, root: str) -> DataFrame:
    """As ``house_robust_scale`` with sketch-based quartiles for very large inputs."""
    return _robust(spark, root, approx=True)


def drop_outlier_positions(train: DataFrame, positions: list[int] = OUTLIER_POSITIONS) -> DataFrame:
    """Remove rows at known 0-based positions of the id order."""
    numbered = O.order_and_number(train, [KEY], pos="_pos")
    return numbered.filter(~F.col("_pos").isin(positions)).drop("_pos")


def outlier_filtered_train(h: DataFrame) -> DataFrame:
    train = h.filter(is_train() & (F.col("gr_liv_area") < LIVING_AREA_LIMIT))
    return drop_outlier_positions(train)


def house_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    """Training homes without very large living areas or the known outlier positions."""
    return outlier_filtered_train(homes(spark, root)).select(KEY, TARGET)


def house_lasso_fit(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (alpha 0.0005) of log sale price on ten robust-scaled home features."""
    h = homes(spark, root)
    stats = P.fit_robust(h.filter(is_train()), LASSO_FEATURES).collect()
    train = outlier_filtered_train(h)
    x = train.select(F.log(TARGET).alias("y"),
                     *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                       for c in LASSO_FEATURES])
    x = P.robust_scale_wide(x, [tuple(r) for r in stats])
    model = M.fit_lasso(x, LASSO_FEATURES, "y", LASSO_ALPHA)
    model.write().save(run_folder(spark, "home-lasso-model"))
    return M.coefficient_table(spark, model, LASSO_FEATURES)


# A fixed linear model on the log-price scale, used to price homes without fitting.
GIVEN_MODEL = {"intercept": 10.5, "overall_qual": 0.11, "gr_liv_area": 0.00042,
               "year_built_since_1970": 0.004, "garage_cars": 0.06}


def house_linear_predict(spark: SparkSession, root: str) -> DataFrame:
    """Prices of unsold homes from a given linear model on the log scale."""
    h = homes(spark, root).filter(~is_train())
    x = h.select(KEY, F.col("overall_qual").cast("double").alias("overall_qual"),
                 F.col("gr_liv_area").cast("double").alias("gr_liv_area"),
                 (F.col("year_built") - 1970).cast("double").alias("year_built_since_1970"),
                 F.coalesce(F.col("garage_cars"), F.lit(0.0)).alias("garage_cars"))
    coef = {k: v for k, v in GIVEN_MODEL.items() if k != "intercept"}
    return x.select(KEY, F.exp(M.linear_score(coef, GIVEN_MODEL["intercept"])).alias(TARGET))


# --------------------------------------------------------------------------
# The full price model
# --------------------------------------------------------------------------

def home_inputs(h: DataFrame, stats: DataFrame) -> DataFrame:
    """The model's inputs of each home, from its own fields and the fitted fill statistics."""
    filled, _ = fill_homes(h, stats)
    x = derive_features(filled).drop(*DROPPED)
    x = x.withColumn("ms_sub_class", F.col("ms_sub_class").cast("string"))
    return x.withColumns({c: P.boxcox1p(F.col(c).cast("double"), BOXCOX_LAMBDA) for c in BOXCOX_COLS})


FITTED_SCHEMA = "kind string, column_name string, value string, feature string, median double, iqr double"


def model_matrix(h: DataFrame, outliers: list[int] = OUTLIER_POSITIONS) -> tuple[DataFrame, list[str], list[tuple]]:
    """Scaled numeric feature matrix with ``is_train`` and log ``target``; returns it, its
    feature names and the fitted statistics (rows of ``FITTED_SCHEMA``).

    Steps: fill; derive and drop; keep training rows under the living-area
    limit; ms_sub_class as text; Box-Cox; log target; one-hot over all rows;
    drop the outlier positions and the ms_sub_class_150 indicator; robust
    scaling of every feature from training rows.
    """
    fill = P.fit_fill_stats(h.filter(is_train()), MODE_COLS, MEAN_COLS)
    fills = fill.first().asDict()
    x = home_inputs(h.filter(~is_train() | (F.col("gr_liv_area") < LIVING_AREA_LIMIT)), fill)
    x = x.withColumn("target", F.log(TARGET)).withColumn("is_train", is_train())
    cats = [f.name for f in x.schema.fields if f.dataType.simpleString() == "string"]
    nums = [f.name for f in x.schema.fields
            if f.name not in cats and f.name not in (KEY, TARGET, "target", "is_train")]
    vocab = P.fit_one_hot(x, cats).filter(F.col("indicator_name") != "ms_sub_class_150")
    vocab_rows = [tuple(r) for r in vocab.select("column_name", "value", "indicator_name")
                  .orderBy("column_name", "value").collect()]
    wide = P.apply_one_hot(x, vocab_rows, [KEY, "is_train", "target", *nums])
    wide = wide.withColumns({c: F.col(c).cast("double") for c in nums})
    train = wide.filter("is_train")
    if outliers:
        train = drop_outlier_positions(train, outliers)
    wide = train.unionByName(wide.filter(~F.col("is_train")))
    features = nums + [name for _, _, name in vocab_rows]
    stats = {c: (m, r) for c, m, r in P.fit_robust(wide.filter("is_train"), features).collect()}
    scaled = P.robust_scale_wide(wide, [(c, *stats[c]) for c in features])
    scaled = scaled.fillna(0.0, subset=features)
    fitted = [("fill", c, None if v is None else str(v), None, None, None) for c, v in fills.items()]
    fitted += [("number", c, None, c, *stats[c]) for c in nums]
    fitted += [("indicator", c, v, name, *stats[name]) for c, v, name in vocab_rows]
    return scaled, features, fitted


def house_model_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The scaled feature matrix and log target the price model trains and scores on."""
    matrix, _, _ = model_matrix(homes(spark, root))
    return matrix


def fit_price_model(h: DataFrame, folder: str, outliers: list[int] = OUTLIER_POSITIONS
                    ) -> tuple[DataFrame, list[str], LinearRegressionModel]:
    """Fit the price model on the sold homes of ``h`` and save all that pricing needs.

    ``folder``/state holds one table: the fill values, and for every feature
    its median, range and coefficient. Returns the stored feature matrix, its
    feature names and the fitted Lasso.
    """
    spark = h.sparkSession
    matrix, features, fitted = model_matrix(h, outliers)
    matrix.write.parquet(f"{folder}/matrix")
    matrix = spark.read.parquet(f"{folder}/matrix")
    model = M.fit_lasso(matrix.filter("is_train"), features, "target", LASSO_ALPHA)
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    state = [(*row, weights.get(row[3])) for row in fitted]
    state.append(("intercept", None, None, None, None, None, float(model.intercept)))
    spark.createDataFrame(state, f"{FITTED_SCHEMA}, weight double").coalesce(1).write.parquet(f"{folder}/state")
    return matrix, features, model


def price_homes(h: DataFrame, state: DataFrame) -> DataFrame:
    """id and price of each home, from its own fields and a saved price model alone.

    A value that is missing and has no fill counts as the median; a category
    value that the model has not seen sets no indicator.
    """
    spark, rows = h.sparkSession, state.collect()  # one row per feature
    fills = {r["column_name"]: r["value"] for r in rows if r["kind"] == "fill"}
    types = {c: "double" if c in MEAN_COLS else "string" for c in fills}
    fill = spark.range(1).select(*(F.lit(v).cast(types[c]).alias(c) for c, v in fills.items()))
    score = F.lit(next(r["weight"] for r in rows if r["kind"] == "intercept"))
    for r in rows:
        if r["weight"] and r["feature"] and r["median"] is not None:
            x = F.col(r["column_name"])
            x = (x.cast("double") if r["kind"] == "number"
                 else F.coalesce((x == r["value"]).cast("double"), F.lit(0.0)))
            scaled = (F.nanvl(x, F.lit(None).cast("double")) - r["median"]) / r["iqr"]
            score += F.coalesce(scaled, F.lit(0.0)) * r["weight"]
    return home_inputs(h, fill).select(KEY, F.exp(score).alias(TARGET))


def price_new_homes(spark: SparkSession, root: str) -> DataFrame:
    """Prices of unsold homes from a saved model that was fitted on sold homes only."""
    folder = run_folder(spark, "price-model")
    fit_price_model(homes(spark, root).filter(is_train()), folder)
    return price_homes(homes(spark, root).filter(~is_train()), spark.read.parquet(f"{folder}/state"))


def price_outliers(h: DataFrame, folder: str, groups: int = 5) -> DataFrame:
    """Sold homes ranked by how far their price lies from what homes of other groups suggest.

    Homes are grouped by id; each group is priced by a model fitted on the
    others. No home is left out of a fit by its position, since the ranking is
    there to find such homes. If no other group has a home to learn from, a group
    has no expected prices and is left out.
    """
    spark, group = h.sparkSession, F.pmod(F.col(KEY), F.lit(groups))
    sold = h.filter((F.col(TARGET) > 0) & ~F.isnan(TARGET))
    usable = {g for g, in sold.filter(F.col("gr_liv_area") < LIVING_AREA_LIMIT).select(group).distinct().collect()}

    def price(g: int) -> None:
        fit_price_model(sold.filter(group != g), f"{folder}/{g}", outliers=[])
        (price_homes(sold.filter(group == g), spark.read.parquet(f"{folder}/{g}/state"))
         .withColumnRenamed(TARGET, "expected_price").write.parquet(f"{folder}/expected/{g}"))

    priced = [g for g in range(groups) if usable - {g}]
    with ThreadPoolExecutor(groups) as pool:
        list(pool.map(price, priced))
    expected = spark.createDataFrame([], f"{KEY} bigint, expected_price double")
    if priced:
        expected = spark.read.schema(expected.schema).parquet(*(f"{folder}/expected/{g}" for g in priced))
    out = (sold.select(KEY, TARGET).join(expected, KEY)
           .withColumn("log_ratio", F.log(F.col(TARGET) / F.col("expected_price"))))
    ranked = O.order_and_number(out.withColumn("_closeness", -F.abs("log_ratio")), ["_closeness", KEY])
    return ranked.select(KEY, TARGET, "expected_price", "log_ratio", (F.col("pos") + 1).alias("misfit_rank"))


def house_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Sold homes whose price is furthest from what a model that never saw them expects, first."""
    return price_outliers(homes(spark, root), run_folder(spark, "price-outliers"))


def house_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Sale price of every unsold home from a Lasso on the full feature matrix.

    Prices are written as a headed CSV; the model and all fitted statistics
    are saved for reuse.
    """
    folder = run_folder(spark, "home-price-model")
    matrix, features, model = fit_price_model(homes(spark, root), folder)
    score = model.transform(
        VectorAssembler(inputCols=features, outputCol="_features").transform(
            matrix.filter(~F.col("is_train"))))
    prices = score.select(F.col(KEY), F.exp("prediction").alias(TARGET))
    files.write_predictions(prices, KEY, TARGET, f"{folder}/prices")
    return files.read_predictions(spark, f"{folder}/prices", "id bigint, sale_price double")


def holdout_rmse(spark: SparkSession, root: str, fold_mod: int = 5) -> tuple[float, float]:
    """Log-price RMSE of the model and of the mean, refitting on ids with id mod k != 0."""
    matrix, features, _ = model_matrix(homes(spark, root))
    train = matrix.filter("is_train")
    held = F.col(KEY) % fold_mod == 0
    model = M.fit_lasso(train.filter(~held), features, "target", LASSO_ALPHA)
    mean = train.filter(~held).select(F.avg("target")).first()[0]
    scored = model.transform(VectorAssembler(inputCols=features, outputCol="_features")
                             .transform(train.filter(held)))
    row = scored.select(F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2)),
                        F.sqrt(F.avg((F.lit(mean) - F.col("target")) ** 2))).first()
    return float(row[0]), float(row[1])
