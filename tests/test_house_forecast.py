"""The house price forecast covers every unsold home and beats the mean price."""

import pandas as pd

from tessera.plans import houses

from .conftest import data_dir


def test_forecast_prices_every_unsold_home_once(spark):
    root = data_dir("sf0.01")
    homes = pd.read_parquet(f"{root}/homes.parquet")
    unsold = set(homes.loc[homes["sale_price"].isna(), "id"])
    out = houses.house_price_forecast(spark, root).toPandas()
    assert len(out) == len(unsold) and set(out["id"]) == unsold
    assert out["sale_price"].notna().all() and (out["sale_price"] > 0).all()


def test_refit_on_four_fifths_beats_the_mean(spark):
    model_rmse, mean_rmse = houses.holdout_rmse(spark, data_dir("sf0.01"))
    assert model_rmse < mean_rmse
