"""Distributed LSTM training on a series it can learn, and the forecast's shape."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barbook.operators import forecast as fc
from barbook.operators import lstm, sequence
from barbook.plans import forecast as plans


def _sine_series(spark, n=2000):
    # A made-up smooth price series: 50 + 10 sin(2 pi i / 20).
    rows = [(i, "S", None, 50 + 10 * math.sin(2 * math.pi * i / 20)) for i in range(n)]
    return spark.createDataFrame(rows, "pos bigint, ISIN string, datetime timestamp_ntz, EndPrice_eur double")


def test_sine_forecast_beats_previous_value(spark):
    run = plans.run_forecast(_sine_series(spark), fc.TrainConfig(epochs=3, batch_size=8, shards=2, seed=1))
    metrics = {r["metric"]: r["value"] for r in run.metrics.collect()}
    assert metrics["n_test"] == 400
    assert math.isclose(metrics["previous_value_rmse"], 2.2, abs_tol=0.1)
    assert metrics["model_rmse"] < metrics["previous_value_rmse"]
    losses = [h["train_loss"] for h in run.model.history]
    assert losses[-1] < losses[0]


def test_forecast_rows_are_finite_and_cover_the_test_set(spark, sf0001, sf001):
    preds = plans.lstm_forecast(spark, sf001)
    series = plans._series(spark, sf001)
    stats = sequence.series_stats(series)
    assert preds.count() == stats["n"] - stats["T"]
    bad = preds.where(F.isnan("predicted") | F.col("predicted").isNull()).count()
    assert bad == 0
    assert preds.columns == ["pos", "ISIN", "datetime", "actual", "predicted"]


def test_saved_weights_reload_identically(spark, tmp_path):
    series = _sine_series(spark, 200)
    stats = sequence.series_stats(series)
    wins = sequence.windows(series, stats)
    model = fc.train_distributed(wins.where("split = 'train'"), fc.TrainConfig(epochs=1, shards=2))
    path = str(tmp_path / "weights")
    fc.weights_frame(model, spark).write.parquet(path)
    again = fc.model_from_weights(spark.read.parquet(path))
    a = fc.predict_windows(wins, model).orderBy("pos").select("p").collect()
    b = fc.predict_windows(wins, again).orderBy("pos").select("p").collect()
    assert np.allclose([r[0] for r in a], [r[0] for r in b], rtol=0, atol=0)


def test_too_short_series_is_a_clear_error(spark):
    with pytest.raises(sequence.SeriesTooShort):
        plans.run_forecast(_sine_series(spark, 8))


def test_per_instrument_metrics_have_an_overall_row(spark, sf001):
    rows = plans.per_instrument_forecast_metrics(spark, sf001).collect()
    overall = [r for r in rows if r["ISIN"] is None]
    assert len(overall) == 1
    assert overall[0]["n_test"] == sum(r["n_test"] for r in rows if r["ISIN"] is not None)
    assert all(math.isfinite(r["model_rmse"]) and math.isfinite(r["previous_value_rmse"]) for r in rows)


def test_next_day_forecast_uses_each_last_week(spark, tmp_path):
    # Made-up reports: one instrument with nine days, one with seven, one with six.
    days = {"A": 9, "B": 7, "C": 6}
    rows = [(i, dt.datetime(2022, 5, 1 + d, 9), 10.0 + d % 3) for i, n in days.items() for d in range(n)]
    report = spark.createDataFrame(rows, "ISIN string, datetime timestamp_ntz, EndPrice_eur double")
    out = str(tmp_path / "run")
    got = {r["ISIN"]: r for r in plans.run_next_day_forecast(report, out, fc.TrainConfig(epochs=1)).collect()}
    assert got.keys() == {"A", "B"}
    assert got["A"]["last_datetime"] == dt.datetime(2022, 5, 9, 9) and got["A"]["last_price"] == 12.0
    assert all(math.isfinite(r["predicted"]) for r in got.values())
    model = fc.model_from_weights(spark.read.parquet(f"{out}/weights"))
    week = [(10.0 + d % 3 - 10) / 2 for d in range(2, 9)]
    again = lstm.predict(model.params, np.array([week]))[0] * 2 + 10
    assert math.isclose(got["A"]["predicted"], again, rel_tol=1e-12)
    short = report.where("ISIN != 'A'")
    with pytest.raises(ValueError, match="no training windows"):
        plans.run_next_day_forecast(short, str(tmp_path / "short"))


def test_shards_follow_from_the_rows_alone(spark):
    rows = spark.range(5000).selectExpr("id AS pos", "array(0D, 1D) AS x", "double(id) AS y")
    shards = lambda df: sorted(tuple(r["y"] for r in part) for part in fc._sharded(df, 5000, fc.TrainConfig()).rdd.glom().collect())
    assert len(shards(rows)) == 3 and max(map(len, shards(rows))) < 2048
    assert shards(rows.repartition(7)) == shards(rows.coalesce(1))


def test_tasks_add_up_their_shards_before_the_shuffle(spark):
    windows = sequence.windows(_sine_series(spark, 600), sequence.series_stats(_sine_series(spark, 600))).where("split = 'train'")
    models = [fc.train_distributed(windows, fc.TrainConfig(epochs=2, shards=9, tasks=tasks)) for tasks in (1, 4, 9)]
    for other in models[1:]:
        assert all(np.allclose(a, b, rtol=1e-9, atol=1e-12) for a, b in zip(models[0].params, other.params))
        assert other.history[-1]["windows"] == models[0].history[-1]["windows"] == windows.count()

    shape = lstm.Shape()
    state = spark.sparkContext.broadcast(np.concatenate([lstm.flatten(lstm.init_params(shape, 0)), np.zeros(2 * shape.size() + 1)]))
    for shards in (6, 12):
        data = fc._sharded(windows, 1, fc.TrainConfig(shards=shards)).coalesce(3)
        assert data.mapInPandas(fc._round_fn(state, shape, fc.TrainConfig(), 0), "idx int, v double").count() == 3 * (3 * shape.size() + 3)
