"""Regression: the distributed fit against a direct NumPy solve, the laws of
the split, and the SQL-stated queries."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barbook.operators import regression as reg
from barbook.plans import regression as plans
from tests.oracle import assert_same

SQL_CASES = [
    ("feature_label_projection", plans.feature_label_projection, plans.FEATURE_LABEL_PROJECTION_SQL),
    ("polynomial_features", plans.polynomial_features, plans.POLYNOMIAL_FEATURES_SQL),
    ("feature_label_bins", plans.feature_label_bins, plans.FEATURE_LABEL_BINS_SQL),
    ("feature_label_pairs", plans.feature_label_pairs, plans.FEATURE_LABEL_PAIRS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def _design(rows):
    x = np.array([[r[f] for f in reg.FEATURES] for r in rows], dtype=float)
    cols = [np.ones(len(x))] + [x[:, i] for i in range(5)] + [x[:, i] * x[:, j] for i, j in reg.term_pairs()]
    return np.column_stack(cols)


def test_exact_quadratic_is_recovered(spark):
    # Made-up features with an exact quadratic label, split over many partitions.
    rng = np.random.default_rng(7)
    x = rng.uniform(1, 100, size=(200, 5))
    x[:, 3] = np.round(x[:, 3] * 100)
    y = 3 + 2 * x[:, 0] - x[:, 1] + 0.01 * x[:, 0] * x[:, 2]
    rows = [tuple(float(v) for v in x[i, :3]) + (int(x[i, 3]), float(x[i, 4]), float(y[i])) for i in range(200)]
    df = spark.createDataFrame(
        rows,
        "opening_price_eur double, minimum_price_eur double, maximum_price_eur double, "
        "daily_traded_volume bigint, StartPrice_eur double, EndPrice_eur double",
    ).repartition(6)
    model = reg.fit(df)
    got = np.array([r["prediction"] for r in reg.score(model, df).orderBy("opening_price_eur").collect()])
    want = np.sort(np.column_stack([x[:, 0], y]), axis=0)
    order = np.argsort(x[:, 0])
    assert np.allclose(got, y[order], rtol=1e-8, atol=1e-6)
    what_if = reg.score(model, plans.what_if_rows(spark)).first()["prediction"]
    assert math.isclose(what_if, 3 + 100 - 40 + 0.01 * 50 * 60, rel_tol=1e-8)
    raw = model.raw_coefficients()
    assert math.isclose(raw["intercept"], 3, abs_tol=1e-5)
    assert math.isclose(raw["x0x2"], 0.01, rel_tol=1e-6)
    assert want.shape == (200, 2)


def test_fit_matches_numpy_on_the_report(spark, sf001):
    run = plans.run_regression(plans._report(spark, sf001))
    train = run.predictions.where("split = 'train'").select("ISIN", "datetime")
    rows = plans._report(spark, sf001).join(train, ["ISIN", "datetime"]).collect()
    x = np.array([[r[f] for f in reg.FEATURES] for r in rows], dtype=float)
    y = np.array([r[reg.LABEL] for r in rows])
    got = {(r["ISIN"], r["datetime"]): r["prediction"] for r in run.predictions.collect()}
    ours = np.array([got[(r["ISIN"], r["datetime"])] for r in rows])
    # The same model solved in one piece on standardised features.
    z = (x - x.mean(0)) / x.std(0)
    a = _design_from(z)
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    assert np.max(np.abs(ours - a @ coef) / np.maximum(1.0, np.abs(a @ coef))) < 1e-6
    # And never a worse fit than solving on the raw, badly conditioned features.
    raw = _design_from(x)
    raw_coef, *_ = np.linalg.lstsq(raw, y, rcond=None)
    assert ((ours - y) ** 2).sum() <= ((raw @ raw_coef - y) ** 2).sum() * (1 + 1e-9)


def _design_from(x):
    cols = [np.ones(len(x))] + [x[:, i] for i in range(5)] + [x[:, i] * x[:, j] for i, j in reg.term_pairs()]
    return np.column_stack(cols)


def test_split_is_exact_and_repeatable(spark, sf001):
    report = plans._report(spark, sf001)
    n = report.count()
    a = plans.run_regression(report).predictions
    b = plans.run_regression(report.repartition(3)).predictions
    assert a.where("split = 'test'").count() == math.ceil(0.3 * n)
    assert sorted(a.select("ISIN", "datetime", "split").collect()) == sorted(b.select("ISIN", "datetime", "split").collect())


def test_r2_and_scenarios(spark, sf001):
    r2 = plans.regression_r2(spark, sf001).first()
    assert r2["r2"] is None or r2["r2"] <= 1
    scen = plans.score_scenarios(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/price_scenarios.parquet")
    assert scen.count() == raw.select("scenario_id").distinct().count()
    nulls = raw.dropDuplicates(["scenario_id"]).where(
        " OR ".join(f"{f} IS NULL" for f in reg.FEATURES)
    ).count()
    assert scen.where(F.col("prediction").isNull()).count() == nulls


def test_metric_fixture(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "EndPrice_eur double, prediction double")
    got = reg.r2(df).first()
    assert math.isclose(got["r2"], 0.5)


REPORT = (
    "ISIN string, datetime timestamp_ntz, opening_price_eur double, minimum_price_eur double, "
    "maximum_price_eur double, daily_traded_volume bigint, StartPrice_eur double, EndPrice_eur double"
)


def _made_up_report(days, per_day, seed=3):
    # Made-up report rows with a noisy linear label.
    rng = np.random.default_rng(seed)
    rows = []
    for d in range(days):
        for i in range(per_day):
            x = [float(v) for v in rng.uniform(1, 50, 4)]
            volume = int(rng.integers(1, 9000))
            label = 2 + x[0] - 0.5 * x[1] + 0.001 * volume + float(rng.normal())
            rows.append((f"I{i}", dt.datetime(2022, 3, 1 + d, 9), x[0], x[1], x[2], volume, x[3], label))
    return rows


def test_backtest_equals_one_fit_per_date(spark):
    rows = _made_up_report(days=11, per_day=40)
    got = {(r["ISIN"], r["datetime"]): r for r in reg.backtest(spark.createDataFrame(rows, REPORT).repartition(5)).collect()}
    days = sorted({r[1] for r in rows})
    assert {k[1] for k in got} == set(days[9:])
    for day in days[9:]:
        train, test = [r for r in rows if r[1] < day], [r for r in rows if r[1] == day]
        x = np.array([r[2:7] for r in train], float)
        z = lambda part: _design_from((np.array([r[2:7] for r in part], float) - x.mean(0)) / x.std(0))
        coef, *_ = np.linalg.lstsq(z(train), np.array([r[7] for r in train]), rcond=None)
        for row, want in zip(test, z(test) @ coef):
            mine = got[row[0], day]
            assert mine["n_train"] == len(train)
            assert math.isclose(mine["prediction"], want, rel_tol=1e-8, abs_tol=1e-8)


def test_backtest_ignores_later_rows_and_needs_five_dates(spark):
    rows = _made_up_report(days=11, per_day=30)
    last = max(r[1] for r in rows)
    changed = [r if r[1] < last else (*r[:7], 1e6) for r in rows]
    first = lambda part: {r["ISIN"]: r["prediction"] for r in reg.backtest(spark.createDataFrame(part, REPORT)).where(F.col("datetime") < last).collect()}
    a, b = first(rows), first(changed)
    assert a.keys() == b.keys() and all(math.isclose(a[k], b[k], rel_tol=1e-9) for k in a)
    assert reg.backtest(spark.createDataFrame(_made_up_report(4, 30), REPORT)).count() == 0
    assert reg.backtest(spark.createDataFrame([], REPORT)).count() == 0


def test_backtest_of_the_report_has_r2_per_date(spark, sf001):
    scored = plans.regression_backtest(spark, sf001)
    assert scored.columns == ["ISIN", "datetime", "n_train", "EndPrice_eur", "prediction"]
    by_date = {r["report_date"]: r for r in reg.r2_by_date(scored).collect()}
    assert by_date[None]["n"] == scored.count() == sum(r["n"] for d, r in by_date.items() if d)
    assert by_date[None]["r2"] > 0.9
