"""Homes priced from the saved model: as good on unseen homes, and each on its own fields alone."""

import math

from pyspark.sql import functions as F

from tessera.plans import houses
from tessera.session import run_folder

from .conftest import data_dir


def test_saved_model_prices_unseen_homes(spark):
    h = houses.homes(spark, data_dir("sf0.01")).filter(houses.is_train())
    held = F.col("id") % 5 == 0
    folder = run_folder(spark, "test-price-model")
    matrix, features, model = houses.fit_price_model(h.filter(~held), folder)
    state = spark.read.parquet(f"{folder}/state")
    actual = {r.id: math.log(r.sale_price) for r in h.filter(held).collect()}
    priced = {r.id: math.log(r.sale_price) for r in houses.price_homes(h.filter(held), state).collect()}
    mean = h.filter(~held).select(F.avg(F.log("sale_price"))).first()[0]
    rmse = lambda guess: math.sqrt(sum((guess(i) - y) ** 2 for i, y in actual.items()) / len(actual))
    assert priced.keys() == actual.keys()
    assert rmse(priced.get) < 0.7 * rmse(lambda i: mean)

    # The saved state gives what the model gives on its own feature matrix.
    from pyspark.ml.feature import VectorAssembler
    x = VectorAssembler(inputCols=features, outputCol="_features").transform(matrix)
    own = {r.id: r.prediction for r in model.transform(x).select("id", "prediction").collect()}
    again = houses.price_homes(h.filter(~held), state).collect()
    assert own and all(math.isclose(own[r.id], math.log(r.sale_price), rel_tol=1e-9) for r in again if r.id in own)

    # Alone, in company, and with every field but the id missing or unknown.
    some = h.filter(held).orderBy("id").limit(3)
    first = some.first().id
    alone = houses.price_homes(h.filter(F.col("id") == first), state).first()
    assert math.isclose(math.log(alone.sale_price), priced[first], rel_tol=1e-12)
    blank = some.select("id", *(F.lit(None).cast(h.schema[c].dataType).alias(c) for c in h.columns if c != "id"))
    odd = some.withColumns({"ms_zoning": F.lit("unheard of"), "lot_frontage": F.lit(float("nan"))})
    for rows in (blank, odd):
        assert all(r.sale_price > 0 for r in houses.price_homes(rows, state).collect())
