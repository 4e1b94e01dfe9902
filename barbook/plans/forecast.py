"""Sequence-model jobs: train the LSTM on the report's price series, forecast
every test row one step ahead, and score it against the previous-value
baseline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.operators import forecast as fc
from barbook.operators import sequence
from barbook.operators.report import daily_report
from barbook.plans import publish
from barbook.session import checkpoint_dir, run_dir
from barbook.sources import report_store as store
from barbook.sources.bars import read_price_bars

QUERY_CONFIG = fc.TrainConfig(epochs=3, batch_size=4, seed=0)


@dataclass
class ForecastRun:
    predictions: DataFrame  # pos, ISIN, datetime, actual, predicted
    metrics: DataFrame  # metric, value: n_test, model_rmse, previous_value_rmse
    model: fc.TrainedModel
    baseline: DataFrame  # n_test, rmse, r2 of the previous-value forecast

    def publish(self, path: str) -> DataFrame:
        """Write the forecasts, then the metrics computed from the written
        forecasts, under ``path``; return the forecasts read back. Inference
        runs once and later readers do not depend on the training lineage."""
        self.predictions.write.mode("errorifexists").parquet(f"{path}/forecasts")
        written = self.predictions.sparkSession.read.parquet(f"{path}/forecasts")
        _metrics(written, self.baseline).write.mode("errorifexists").parquet(f"{path}/metrics")
        return written


def _metrics(predictions: DataFrame, baseline: DataFrame, actual: str = "actual") -> DataFrame:
    err = F.col("predicted") - F.col(actual)
    model = predictions.agg(
        F.count(F.lit(1)).cast("double").alias("n_test"), F.sqrt(F.avg(err * err)).alias("model_rmse")
    )
    longform = model.select(F.stack(F.lit(2), F.lit("n_test"), "n_test", F.lit("model_rmse"), "model_rmse").alias("metric", "value"))
    prev = baseline.select(F.lit("previous_value_rmse").alias("metric"), F.col("rmse").alias("value"))
    return longform.unionByName(prev)


def run_forecast(series: DataFrame, cfg: fc.TrainConfig = QUERY_CONFIG) -> ForecastRun:
    """Train on the series' training windows and forecast its test rows.

    ``series`` has ``pos, ISIN, datetime, EndPrice_eur`` with dense positions.
    Fewer than 9 rows raise ``SeriesTooShort``."""
    stats = sequence.series_stats(series)
    sequence.require_training_window(stats)
    wins = sequence.windows(series, stats)
    model = fc.train_distributed(wins.where(F.col("split") == "train"), cfg)
    test = wins.where(F.col("split") == "test").select("pos", "ISIN", "datetime", "x", "y")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    predictions = fc.predict_windows(test, model).select(
        "pos",
        "ISIN",
        "datetime",
        F.col("y").alias("actual"),
        (F.col("p") * F.lit(hi - lo) + F.lit(lo)).alias("predicted"),
    )
    baseline = sequence.forecast_metrics(sequence.previous_value_scores(series, stats["T"]))
    return ForecastRun(predictions, _metrics(predictions, baseline), model, baseline)


def _series(spark: SparkSession, folder: str) -> DataFrame:
    return sequence.series_positions(daily_report(read_price_bars(spark, folder)))


def lstm_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """One-step-ahead forecasts of the report's lowest end price; the test RMSE
    next to the previous-value RMSE is written beside them."""
    return run_forecast(_series(spark, folder)).publish(run_dir(spark, "lstm-forecast"))


def lstm_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train the model, save its weights and return the per-round training log."""
    series = _series(spark, folder)
    stats = sequence.series_stats(series)
    sequence.require_training_window(stats)
    wins = sequence.windows(series, stats)
    model = fc.train_distributed(wins.where(F.col("split") == "train"), QUERY_CONFIG)
    fc.weights_frame(model, spark).write.parquet(run_dir(spark, "lstm-weights") + "/weights")
    return spark.createDataFrame(model.history, "round int, windows bigint, train_loss double")


def lstm_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the weights, then predict every test window."""
    series = _series(spark, folder)
    stats = sequence.series_stats(series)
    sequence.require_training_window(stats)
    wins = sequence.windows(series, stats)
    trained = fc.train_distributed(wins.where(F.col("split") == "train"), QUERY_CONFIG)
    path = run_dir(spark, "lstm-weights") + "/weights"
    fc.weights_frame(trained, spark).write.parquet(path)
    model = fc.model_from_weights(spark.read.parquet(path))
    lo, hi = float(stats["lo"]), float(stats["hi"])
    test = wins.where(F.col("split") == "test").select("pos", "ISIN", "datetime", "x", "y")
    return fc.predict_windows(test, model).select(
        "pos",
        "ISIN",
        "datetime",
        F.col("y").alias("actual"),
        (F.col("p") * F.lit(hi - lo) + F.lit(lo)).alias("predicted"),
    )


TRAINING_COLUMNS = ["ISIN", "k", "x", "s AS y"]


def _stored_windows(report: DataFrame) -> DataFrame:
    """The instruments' windows, built from the report once."""
    checkpoint_dir(report.sparkSession)
    return sequence.instrument_windows(report).checkpoint(eager=True)


def run_next_day_forecast(report: DataFrame, path: str, cfg: fc.TrainConfig = QUERY_CONFIG) -> DataFrame:
    """Each instrument's lowest end price on its next report day, not yet known.

    One model learns from every window of every instrument, is saved under ``path`` and
    read back to predict. Instruments with fewer than seven report days get no row.
    Columns: ISIN, last_datetime, last_price, predicted."""
    spark = report.sparkSession
    wins = _stored_windows(report)
    trained = fc.train_distributed(wins.where(F.col("k") >= sequence.LOOK_BACK).selectExpr(*TRAINING_COLUMNS), cfg)
    fc.weights_frame(trained, spark).write.mode("errorifexists").parquet(f"{path}/weights")
    last = wins.where((F.col("k") == F.col("m") - 1) & (F.col("m") >= sequence.LOOK_BACK))
    return predict_next_day(last, fc.model_from_weights(spark.read.parquet(f"{path}/weights")))


def predict_next_day(last: DataFrame, model: fc.TrainedModel) -> DataFrame:
    """One forecast for each instrument's last row of ``instrument_windows``."""
    rows = last.select("ISIN", F.col("datetime").alias("last_datetime"), F.col("v").alias("last_price"), F.col("latest").alias("x"), "lo", "hi")
    price = F.col("p") * (F.col("hi") - F.col("lo")) + F.col("lo")
    return fc.predict_windows(rows, model).select("ISIN", "last_datetime", "last_price", price.alias("predicted"))


def next_day_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Every instrument's forecast for its next report day, stored beside the model."""
    out = run_dir(spark, "next-day-forecast")
    run_next_day_forecast(daily_report(read_price_bars(spark, folder)), out).write.parquet(f"{out}/forecasts")
    return spark.read.parquet(f"{out}/forecasts")


def run_per_instrument_forecast(report: DataFrame, cfg: fc.TrainConfig = QUERY_CONFIG) -> DataFrame:
    """Forecasts of each instrument's test days from its own previous seven
    days, with one model trained on every instrument's training windows.
    Columns: ISIN, k, datetime, actual, predicted, previous (the naive
    forecast: the instrument's previous report value)."""
    wins = _stored_windows(report).where(F.col("k") >= sequence.LOOK_BACK)
    model = fc.train_distributed(wins.where(F.col("split") == "train").selectExpr(*TRAINING_COLUMNS), cfg)
    test = wins.where(F.col("split") == "test")
    span = F.col("hi") - F.col("lo")
    return fc.predict_windows(test.select("ISIN", "k", "datetime", "x", "v", "lo", "hi"), model).select(
        "ISIN",
        "k",
        "datetime",
        F.col("v").alias("actual"),
        (F.col("p") * span + F.col("lo")).alias("predicted"),
        (F.col("x")[sequence.LOOK_BACK - 1] * span + F.col("lo")).alias("previous"),
    )


def per_instrument_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day forecasts from each instrument's own previous seven report days."""
    report = daily_report(read_price_bars(spark, folder))
    out = run_dir(spark, "instrument-forecast")
    run_per_instrument_forecast(report).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    per_instrument_metrics(forecasts).write.parquet(f"{out}/metrics")
    return forecasts.drop("previous")


def per_instrument_metrics(forecasts: DataFrame) -> DataFrame:
    """Test RMSE of the model and of the previous-value forecast per
    instrument, plus an overall row with ISIN NULL (one ``rollup``)."""
    err = F.col("predicted") - F.col("actual")
    naive = F.col("previous") - F.col("actual")
    return forecasts.rollup("ISIN").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(err * err)).alias("model_rmse"),
        F.sqrt(F.avg(naive * naive)).alias("previous_value_rmse"),
    )


def per_instrument_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-instrument and overall test RMSE next to the previous-value RMSE."""
    report = daily_report(read_price_bars(spark, folder))
    return per_instrument_metrics(run_per_instrument_forecast(report))


def lstm_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of the series forecast next to the previous-value RMSE."""
    return run_forecast(_series(spark, folder)).metrics


def day_report_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Whole one-day run: publish the run date's report, export it with
    positions, read the export back and forecast from that series."""
    bars = read_price_bars(spark, folder)
    target = run_dir(spark, "day-forecast")
    published = publish.run_day_report(spark, bars, publish.RUN_DATE, target, publish._now())
    export = store.export_with_positions(published.report, f"{target}/export_csv")
    series = store.read_export(spark, export).select("pos", "ISIN", "datetime", "EndPrice_eur")
    return run_forecast(series).publish(f"{target}/forecast")
