"""The tables that whole regression and forecast runs leave beside their result."""

from __future__ import annotations

import glob
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barbook.operators import regression as reg
from barbook.plans import forecast, regression
from barbook.session import checkpoint_dir
from barbook.sources import report_store as store


def _run_folders(spark, name):
    return set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/barbook-runs/{name}-*"))


def _run(spark, folder, job, name):
    """The job's rows, and the folder that it wrote them to."""
    before = _run_folders(spark, name)
    rows = job(spark, folder).toPandas()
    (made,) = _run_folders(spark, name) - before
    return rows, made


@pytest.mark.parametrize(
    "job,name,inside",
    [
        (regression.price_regression, "price-regression", ""),
        (regression.day_report_regression, "day-regression", "/regression"),
        (regression.since_report_regression, "since-regression", "/regression"),
    ],
)
def test_regression_runs(spark, sf001, job, name, inside):
    rows, made = _run(spark, sf001, job, name)
    table = lambda t: spark.read.parquet(f"{made}{inside}/{t}")
    test, train = rows[rows["split"] == "test"], rows[rows["split"] == "train"]
    told = table("test_r2").first()
    assert (told["n_train"], told["n_test"]) == (len(train), len(test)) and len(test) == math.ceil(round(0.3 * len(rows), 9))
    y, p = test["EndPrice_eur"], test["prediction"]
    assert math.isclose(told["r2"], 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel_tol=1e-6, abs_tol=1e-9)
    pairs = {(r["ISIN"], r["datetime"], r["EndPrice_eur"]) for r in table("train_pairs").collect()}
    assert pairs == set(zip(train["ISIN"], map(pd.Timestamp.to_pydatetime, train["datetime"]), train["EndPrice_eur"]))
    (guess,) = table("what_if").collect()
    assert {f: guess[f] for f in reg.FEATURES} == reg.WHAT_IF and math.isfinite(guess["prediction"])


def test_coefficients_give_the_what_if_price(spark, sf001):
    terms = {r["term"]: r["coefficient"] for r in regression.regression_fit(spark, sf001).collect()}
    assert len(terms) == 1 + len(reg.FEATURES) + len(reg.term_pairs())
    x = [float(reg.WHAT_IF[f]) for f in reg.FEATURES]
    values = [1.0, *x, *(x[i] * x[j] for i, j in reg.term_pairs())]
    price = regression.regression_what_if(spark, sf001).first()["prediction"]
    assert math.isclose(sum(c * v for c, v in zip(terms.values(), values)), price, rel_tol=1e-6, abs_tol=1e-6)


@pytest.mark.parametrize(
    "job,name,inside",
    [(forecast.lstm_forecast, "lstm-forecast", ""), (forecast.day_report_forecast, "day-forecast", "/forecast")],
)
def test_forecast_runs(spark, sf001, job, name, inside):
    rows, made = _run(spark, sf001, job, name)
    told = {r["metric"]: r["value"] for r in spark.read.parquet(f"{made}{inside}/metrics").collect()}
    assert told["n_test"] == len(rows) > 0
    assert math.isclose(told["model_rmse"], np.sqrt(((rows["actual"] - rows["predicted"]) ** 2).mean()), rel_tol=1e-9)
    assert math.isfinite(told["previous_value_rmse"])
    if name == "day-forecast":
        csv = store.read_report_csv(spark, f"{made}/report_csv")
        (snapshot,) = glob.glob(f"{made}/*.parquet")
        assert csv.count() and csv.exceptAll(store.read_snapshot(spark, snapshot)).isEmpty()
        exported = store.read_export(spark, f"{made}/export_csv")
        assert exported.agg(F.min("pos"), F.max("pos"), F.count("*")).first() == (0, csv.count() - 1, csv.count())


def test_instrument_forecast_run(spark, sf001):
    rows, made = _run(spark, sf001, forecast.per_instrument_forecast, "instrument-forecast")
    told = {r["ISIN"]: r for r in spark.read.parquet(f"{made}/metrics").collect()}
    off = (rows["actual"] - rows["predicted"]) ** 2
    assert told[None]["n_test"] == len(rows) and math.isclose(told[None]["model_rmse"], off.mean() ** 0.5, rel_tol=1e-9)
    for isin, part in off.groupby(rows["ISIN"]):
        assert math.isclose(told[isin]["model_rmse"], part.mean() ** 0.5, rel_tol=1e-9)
