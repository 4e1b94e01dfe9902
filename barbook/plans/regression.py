"""Price regression jobs: seeded split, degree-2 least-squares fit, held-out
R-squared, what-if scoring and the feature-against-label data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.operators import regression as reg
from barbook.operators.positions import seeded_split
from barbook.operators.report import daily_report, timestamp_range
from barbook.plans import publish
from barbook.plans.report import REGRESSION_WINDOW, ROLLUP_CTE_SQL
from barbook.session import run_dir, table_path
from barbook.sources.bars import read_price_bars


@dataclass
class RegressionRun:
    """Everything one regression run produces."""

    model: reg.PolynomialModel
    predictions: DataFrame  # ISIN, datetime, split, EndPrice_eur, prediction
    test_r2: DataFrame  # n_train, n_test, r2
    what_if: DataFrame  # the what-if inputs and prediction
    train_pairs: DataFrame  # ISIN, datetime, minimum_price_eur, EndPrice_eur

    def publish(self, path: str) -> DataFrame:
        """Write the predictions, then the held-out R-squared computed from the
        written predictions, the what-if prediction and the training pairs,
        as tables under ``path``; return the predictions read back, so the
        model is applied to the report once."""
        spark = self.predictions.sparkSession
        self.predictions.write.mode("errorifexists").parquet(f"{path}/predictions")
        written = spark.read.parquet(f"{path}/predictions")
        test = reg.r2(written.where(F.col("split") == "test")).select(
            F.lit(self.model.n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "r2"
        )
        test.write.mode("errorifexists").parquet(f"{path}/test_r2")
        self.what_if.write.mode("errorifexists").parquet(f"{path}/what_if")
        self.train_pairs.write.mode("errorifexists").parquet(f"{path}/train_pairs")
        return written


def what_if_rows(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    """Feature rows to score; by default the single what-if row."""
    rows = rows or [reg.WHAT_IF]
    return spark.createDataFrame(
        [tuple(r[f] for f in reg.FEATURES) for r in rows],
        "opening_price_eur double, minimum_price_eur double, maximum_price_eur double, "
        "daily_traded_volume bigint, StartPrice_eur double",
    )


def run_regression(report: DataFrame, test_share: float = reg.TEST_SHARE, seed: int = reg.SEED) -> RegressionRun:
    """Split the report rows, fit on the train rows, score every row."""
    spark = report.sparkSession
    labelled = seeded_split(report, ["ISIN", "datetime"], test_share, seed)
    train = labelled.where(F.col("split") == "train")
    model = reg.fit(train)
    scored = reg.score(model, labelled)
    test = reg.r2(scored.where(F.col("split") == "test")).select(
        F.lit(model.n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test"), "r2"
    )
    return RegressionRun(
        model=model,
        predictions=scored.select("ISIN", "datetime", "split", reg.LABEL, "prediction"),
        test_r2=test,
        what_if=reg.score(model, what_if_rows(spark)),
        train_pairs=train.select("ISIN", "datetime", "minimum_price_eur", reg.LABEL),
    )


def _report(spark: SparkSession, folder: str) -> DataFrame:
    return daily_report(read_price_bars(spark, folder))


def price_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row with its split and the fitted model's prediction; the
    test R-squared, what-if prediction and training pairs are written beside it."""
    return run_regression(_report(spark, folder)).publish(run_dir(spark, "price-regression"))


def regression_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each later report date predicted from all earlier ones; R-squared per date and
    over all test dates is written beside the predictions."""
    out = run_dir(spark, "regression-backtest")
    _report(spark, folder).write.parquet(f"{out}/report")
    reg.backtest(spark.read.parquet(f"{out}/report")).write.parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    reg.r2_by_date(predictions).write.parquet(f"{out}/r2")
    return predictions


def regression_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted intercept and twenty coefficients, in raw feature units."""
    run = run_regression(_report(spark, folder))
    rows = list(run.model.raw_coefficients().items())
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_r2(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out R-squared on the seeded test rows."""
    return run_regression(_report(spark, folder)).test_r2


def regression_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model's price for the what-if feature row."""
    return run_regression(_report(spark, folder)).what_if


def feature_label_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows' minimum price against their label."""
    labelled = seeded_split(_report(spark, folder), ["ISIN", "datetime"], reg.TEST_SHARE, reg.SEED)
    return labelled.where(F.col("split") == "train").select("ISIN", "datetime", "minimum_price_eur", reg.LABEL)


def feature_label_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows counted on a 1 EUR grid of minimum price and label."""
    return reg.feature_label_bins(_report(spark, folder), 1.0)


def feature_label_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The five regression features and the label of every report row."""
    return reg.feature_label_projection(_report(spark, folder))


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    """The five features, their 15 products and the label, per report row."""
    return reg.polynomial_features(_report(spark, folder))


def score_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """What-if scenarios scored with the fitted model, one row per scenario."""
    model = run_regression(_report(spark, folder)).model
    scenarios = spark.read.parquet(table_path(folder, "price_scenarios")).dropDuplicates(["scenario_id"])
    return reg.score(model, scenarios).select("scenario_id", "prediction")


def day_report_regression(spark: SparkSession, folder: str) -> DataFrame:
    """One-day run: publish the run date's report, then fit the regression on
    its rows inside the time window."""
    bars = read_price_bars(spark, folder)
    target = run_dir(spark, "day-regression")
    published = publish.run_day_report(spark, bars, publish.RUN_DATE, target, publish._now())
    return run_regression(timestamp_range(published.report, *REGRESSION_WINDOW)).publish(f"{target}/regression")


def since_report_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Since-date run: publish the whole report, fit the regression on the window."""
    bars = read_price_bars(spark, folder)
    target = run_dir(spark, "since-regression")
    published = publish.run_since_report(spark, bars, publish.RUN_DATE, target, publish._now())
    return run_regression(timestamp_range(published.report, *REGRESSION_WINDOW)).publish(f"{target}/regression")


_PRODUCTS = ", ".join(
    f"x{i} * x{j} AS x{i}x{j}" for i, j in reg.term_pairs()
)
POLYNOMIAL_FEATURES_SQL = (
    ROLLUP_CTE_SQL
    + """, f AS (
  SELECT ISIN, datetime, opening_price_eur AS x0, minimum_price_eur AS x1, maximum_price_eur AS x2,
         CAST(daily_traded_volume AS DOUBLE) AS x3, StartPrice_eur AS x4, EndPrice_eur AS label
  FROM report
)
SELECT ISIN, datetime, x0, x1, x2, x3, x4, """
    + _PRODUCTS
    + ", label FROM f"
)
FEATURE_LABEL_PROJECTION_SQL = (
    ROLLUP_CTE_SQL
    + """SELECT ISIN, datetime, opening_price_eur, minimum_price_eur, maximum_price_eur,
       daily_traded_volume, StartPrice_eur, EndPrice_eur FROM report"""
)
FEATURE_LABEL_BINS_SQL = (
    ROLLUP_CTE_SQL
    + """SELECT CAST(floor(minimum_price_eur / 1.0) AS BIGINT) AS x_bin,
       CAST(floor(EndPrice_eur / 1.0) AS BIGINT) AS y_bin, CAST(count(*) AS BIGINT) AS n
FROM report GROUP BY 1, 2"""
)
FEATURE_LABEL_PAIRS_SQL = (
    ROLLUP_CTE_SQL
    + """, ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42' || '|' || coalesce(CAST(ISIN AS VARCHAR), '') || '|'
                                  || coalesce(CAST(datetime AS VARCHAR), '')), ISIN, datetime) - 1 AS r,
         count(*) OVER () AS n
  FROM report
)
SELECT ISIN, datetime, minimum_price_eur, EndPrice_eur FROM ranked WHERE r >= ceil(n * 0.3)"""
)
