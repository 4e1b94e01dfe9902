"""Jobs that prepare the report's price series for the sequence model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.operators import positions, sequence
from barbook.operators.report import daily_report
from barbook.plans.report import ROLLUP_CTE_SQL
from barbook.sources.bars import read_price_bars


def report_of(spark: SparkSession, folder: str) -> DataFrame:
    return daily_report(read_price_bars(spark, folder))


def series_of(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    """The positioned series of the full report and its statistics."""
    series = sequence.series_positions(report_of(spark, folder))
    return series, sequence.series_stats(series)


def series_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows numbered in report order."""
    return sequence.series_positions(report_of(spark, folder))


def series_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The single ordered price series: pos and EndPrice_eur."""
    return series_positions(spark, folder).select("pos", "EndPrice_eur")


def split_point(spark: SparkSession, folder: str) -> DataFrame:
    """Row count n and training cut-off T = ceil(0.8 n), as one row."""
    counted = report_of(spark, folder).agg(F.count(F.lit(1)).alias("n"))
    return counted.select("n", sequence.ceil_share(F.col("n"), sequence.TRAIN_SHARE).alias("T"))


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Series rows labelled train (first T) or test."""
    series, stats = series_of(spark, folder)
    return sequence.ordered_split(series, stats["T"]).select("pos", "ISIN", "datetime", "split")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Series scaled to [0, 1] with statistics over all rows."""
    series, stats = series_of(spark, folder)
    return sequence.minmax_scale(series, stats)


def inverse_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled series mapped back to price units."""
    series, stats = series_of(spark, folder)
    s = sequence.minmax_scale(series, stats)
    return s.select(
        "pos", "scaled", sequence.unscaled(F.col("scaled"), stats["lo"], stats["hi"]).alias("restored")
    )


def _windows(spark: SparkSession, folder: str) -> DataFrame:
    series, stats = series_of(spark, folder)
    return sequence.windows(series, stats)


def train_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-step training windows with scaled labels; a series without any is an error."""
    series, stats = series_of(spark, folder)
    sequence.require_training_window(stats)
    return sequence.windows(series, stats).where("split = 'train'").select("pos", "ISIN", "datetime", "x", "y")


def test_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One-step-ahead test windows with unscaled labels."""
    return _windows(spark, folder).where("split = 'test'").select("pos", "ISIN", "datetime", "x", "y")


def window_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """All windows shaped sample by 7 by 1."""
    return sequence.window_tensors(_windows(spark, folder))


def previous_value_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and R-squared of repeating the previous value on the test rows."""
    series, stats = series_of(spark, folder)
    return sequence.forecast_metrics(sequence.previous_value_scores(series, stats["T"]))


def per_instrument_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Look-back windows inside each instrument's own series."""
    return sequence.per_instrument_windows(report_of(spark, folder))


def seeded_split(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows split 70/30 at random but repeatably with seed 42."""
    report = report_of(spark, folder).select("ISIN", "datetime")
    return positions.seeded_split(report, ["ISIN", "datetime"], 0.3, 42)


SERIES_CTE_SQL = (
    ROLLUP_CTE_SQL
    + """, series AS (
  SELECT row_number() OVER (ORDER BY ISIN, datetime) - 1 AS pos, ISIN, datetime, EndPrice_eur
  FROM report
),
stats AS (
  SELECT count(*) AS n, CAST(ceil(count(*) * 0.8) AS BIGINT) AS T,
         min(EndPrice_eur) AS lo, max(EndPrice_eur) AS hi
  FROM series
),
scaled AS (
  SELECT s.*, CASE WHEN hi = lo THEN 0.0 ELSE (EndPrice_eur - lo) / (hi - lo) END AS s,
         T, n, lo, hi
  FROM series s, stats
),
wins AS (
  SELECT pos, ISIN, datetime, T, s, EndPrice_eur,
         [lag(s, 7) OVER w, lag(s, 6) OVER w, lag(s, 5) OVER w, lag(s, 4) OVER w,
          lag(s, 3) OVER w, lag(s, 2) OVER w, lag(s, 1) OVER w] AS x
  FROM scaled WINDOW w AS (ORDER BY pos)
)
"""
)

SERIES_POSITIONS_SQL = SERIES_CTE_SQL + "SELECT pos, ISIN, datetime, EndPrice_eur FROM series"
SERIES_PROJECTION_SQL = SERIES_CTE_SQL + "SELECT pos, EndPrice_eur FROM series"
SPLIT_POINT_SQL = ROLLUP_CTE_SQL + "SELECT count(*) AS n, CAST(ceil(count(*) * 0.8) AS BIGINT) AS T FROM report"
ORDERED_SPLIT_SQL = (
    SERIES_CTE_SQL
    + "SELECT pos, ISIN, datetime, CASE WHEN pos < T THEN 'train' ELSE 'test' END AS split FROM scaled"
)
MINMAX_SCALE_SQL = SERIES_CTE_SQL + "SELECT pos, EndPrice_eur, s AS scaled, lo, hi FROM scaled"
INVERSE_SCALE_SQL = (
    SERIES_CTE_SQL
    + """SELECT pos, s AS scaled,
       s * CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END + lo AS restored FROM scaled"""
)
TRAIN_WINDOWS_SQL = SERIES_CTE_SQL + "SELECT pos, ISIN, datetime, x, s AS y FROM wins WHERE pos >= 7 AND pos < T"
TEST_WINDOWS_SQL = (
    SERIES_CTE_SQL + "SELECT pos, ISIN, datetime, x, EndPrice_eur AS y FROM wins WHERE pos >= 7 AND pos >= T"
)
WINDOW_TENSORS_SQL = (
    SERIES_CTE_SQL
    + """SELECT pos, CASE WHEN pos < T THEN 'train' ELSE 'test' END AS split,
       list_transform(x, lambda e: [e]) AS x,
       CASE WHEN pos < T THEN s ELSE EndPrice_eur END AS y
FROM wins WHERE pos >= 7"""
)
PER_INSTRUMENT_WINDOWS_SQL = (
    ROLLUP_CTE_SQL
    + """, base AS (
  SELECT ISIN, datetime, EndPrice_eur AS v,
         row_number() OVER (PARTITION BY ISIN ORDER BY datetime) - 1 AS k,
         count(*) OVER (PARTITION BY ISIN) AS m,
         min(EndPrice_eur) OVER (PARTITION BY ISIN) AS lo,
         max(EndPrice_eur) OVER (PARTITION BY ISIN) AS hi
  FROM report
),
sc AS (
  SELECT *, CASE WHEN hi = lo THEN 0.0 ELSE (v - lo) / (hi - lo) END AS s,
         CAST(ceil(m * 0.8) AS BIGINT) AS T
  FROM base
),
w AS (
  SELECT *, [lag(s, 7) OVER o, lag(s, 6) OVER o, lag(s, 5) OVER o, lag(s, 4) OVER o,
             lag(s, 3) OVER o, lag(s, 2) OVER o, lag(s, 1) OVER o] AS x
  FROM sc WINDOW o AS (PARTITION BY ISIN ORDER BY k)
)
SELECT ISIN, k, datetime, CASE WHEN k < T THEN 'train' ELSE 'test' END AS split, x,
       CASE WHEN k < T THEN s ELSE v END AS y
FROM w WHERE k >= 7"""
)
SEEDED_SPLIT_SQL = (
    ROLLUP_CTE_SQL
    + """, ranked AS (
  SELECT ISIN, datetime,
         row_number() OVER (ORDER BY md5('42' || '|' || coalesce(CAST(ISIN AS VARCHAR), '') || '|'
                                         || coalesce(CAST(datetime AS VARCHAR), '')), ISIN, datetime) - 1 AS r,
         count(*) OVER () AS n
  FROM report
)
SELECT ISIN, datetime, CASE WHEN r < ceil(n * 0.3) THEN 'test' ELSE 'train' END AS split FROM ranked"""
)
PREVIOUS_VALUE_BASELINE_SQL = (
    SERIES_CTE_SQL
    + """, scores AS (
  SELECT EndPrice_eur AS y, lag(EndPrice_eur, 1) OVER (ORDER BY pos) AS p, pos, T FROM scaled
)
SELECT CAST(count(*) AS BIGINT) AS n_test, sqrt(avg((y - p) * (y - p))) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM scores WHERE pos >= T AND pos >= 7"""
)
