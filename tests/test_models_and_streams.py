"""Model optimality, held-out quality, and streams that match their batch results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import preprocessing as P
from tessera.plans import houses

from .conftest import data_dir


def test_lasso_meets_optimality_conditions(spark):
    root = data_dir("sf0.01")
    coef = dict(houses.house_lasso_fit(spark, root).collect())
    h = houses.homes(spark, root)
    stats = [tuple(r) for r in P.fit_robust(h.filter(houses.is_train()), houses.LASSO_FEATURES).collect()]
    x = houses.outlier_filtered_train(h).select(
        F.log("sale_price").alias("y"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in houses.LASSO_FEATURES])
    pdf = P.robust_scale_wide(x, stats).toPandas()
    X, y = pdf[houses.LASSO_FEATURES].to_numpy(), pdf["y"].to_numpy()
    w = np.array([coef[c] for c in houses.LASSO_FEATURES])
    res = y - X @ w - coef["(intercept)"]
    g = X.T @ res / len(y)
    assert abs(res.mean()) < 1e-6
    for gj, wj in zip(g, w):
        if wj != 0:
            assert abs(gj - houses.LASSO_ALPHA * np.sign(wj)) < 1e-6
        else:
            assert abs(gj) <= houses.LASSO_ALPHA + 1e-6


def test_price_model_beats_the_mean_on_held_out_homes(spark):
    model_rmse, mean_rmse = houses.holdout_rmse(spark, data_dir("sf0.01"))
    assert model_rmse < mean_rmse


def _split_by_arrival(spark, root, table, parts, folder):
    df = spark.read.parquet(f"{root}/{table}.parquet")
    part = F.ntile(parts).over(Window.orderBy("received_at"))
    df.withColumn("part", part).write.partitionBy("part").parquet(folder)
    return f"{folder}/part=*/*.parquet"
