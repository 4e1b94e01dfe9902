"""Price series jobs: as-of prices, minute grids, distributions, similar instruments, regimes,
reversals and trading activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.operators import activity, distributions, patterns, prices, regimes, similarity
from barbook.operators.report import daily_report
from barbook.plans.report import NORMALISED_BARS_SQL, ROLLUP_CTE_SQL
from barbook.session import run_dir
from barbook.sources.bars import read_price_bars


def price_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar with its instrument's price one hour earlier and the change since then."""
    return prices.price_before(read_price_bars(spark, folder), 60)


def minute_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute between each instrument-day's first and last bar, with the last known price."""
    return prices.minute_grid(read_price_bars(spark, folder))


def price_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Price quantiles per instrument and month, merged from stored daily summaries."""
    path = f"{run_dir(spark, 'price-summaries')}/days"
    distributions.store_summaries(read_price_bars(spark, folder), path)
    return distributions.period_distributions(distributions.read_summaries(spark, path), month=F.substring("Date", 1, 7))


def similar_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """The ten instruments whose daily returns correlate most with each instrument's own."""
    return similarity.similar_instruments(read_price_bars(spark, folder))


def price_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Each instrument's history cut into periods of a steady price level."""
    return regimes.price_regimes(read_price_bars(spark, folder))


def price_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Turns of each instrument's closing price after at least three days in one direction, on growing volume."""
    return patterns.price_reversals(daily_report(read_price_bars(spark, folder)))


def trading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each instrument-day's stretches of trading and the pauses of more than half an hour between them."""
    return activity.trading_stretches(read_price_bars(spark, folder))


def active_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments that trade in each month, and those that joined and left, from stored daily sketches."""
    path = f"{run_dir(spark, 'active-instruments')}/days"
    activity.day_sketches(read_price_bars(spark, folder)).write.mode("errorifexists").parquet(path)
    return activity.period_changes(spark.read.parquet(path), F.substring("Date", 1, 7))


TIMED_BARS_SQL = f"""WITH {NORMALISED_BARS_SQL},
timed AS (
  SELECT ISIN, Date, TRY_CAST(Date || ' ' || Time || ':00' AS TIMESTAMP) AS datetime, EndPrice, TradedVolume
  FROM bars
  WHERE regexp_matches(Date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') AND regexp_matches(Time, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
    AND TRY_CAST(Date AS DATE) IS NOT NULL
)"""
PRICE_ASOF_SQL = f"""{TIMED_BARS_SQL},
quotes AS (
  SELECT ISIN, datetime, min(EndPrice) AS price FROM timed WHERE EndPrice IS NOT NULL GROUP BY ISIN, datetime
)
SELECT t.ISIN, t.datetime, t.EndPrice, q.datetime AS past_datetime, q.price AS past_price,
       CASE WHEN q.price <> 0 THEN t.EndPrice / q.price - 1 END AS change
FROM timed t ASOF LEFT JOIN quotes q ON t.ISIN = q.ISIN AND t.datetime - INTERVAL 60 MINUTE >= q.datetime"""
MINUTE_GRID_SQL = f"""{TIMED_BARS_SQL},
traded AS (
  SELECT ISIN, Date, datetime, min(EndPrice) AS price, CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) AS volume, count(*) AS n_bars
  FROM timed GROUP BY ISIN, Date, datetime
),
minutes AS (
  SELECT ISIN, Date, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 MINUTE)) AS datetime
  FROM traded GROUP BY ISIN, Date
)
SELECT m.ISIN, m.datetime,
       last_value(t.price IGNORE NULLS) OVER (PARTITION BY m.ISIN, m.Date ORDER BY m.datetime) AS price,
       coalesce(t.volume, 0) AS volume, coalesce(t.n_bars, 0) AS n_bars
FROM minutes m LEFT JOIN traded t USING (ISIN, Date, datetime)"""
BAR_ALERTS_SQL = f"""WITH {NORMALISED_BARS_SQL.replace("TradedVolume", "TradedVolume, source_key")},
minutes AS (
  SELECT ISIN, Date, TRY_CAST(Date || ' ' || Time || ':00' AS TIMESTAMP) AS datetime,
         min(EndPrice) FILTER (WHERE EndPrice > 0 AND isfinite(EndPrice)) AS price
  FROM bars
  WHERE Date = split_part(source_key, '/', 1) AND contains(source_key, '/') AND TRY_CAST(Date AS DATE) IS NOT NULL
    AND regexp_matches(Date, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') AND regexp_matches(Time, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
  GROUP BY ISIN, Date, Time
),
seen AS (
  SELECT *, lead(datetime) OVER day AS next,
         last_value(price IGNORE NULLS) OVER (day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
  FROM minutes WINDOW day AS (PARTITION BY ISIN, Date ORDER BY datetime)
)
SELECT ISIN, datetime, 'jump' AS kind, (price - previous) / previous AS change
FROM seen WHERE abs((price - previous) / previous) > 0.01
UNION ALL
SELECT ISIN, datetime, 'silent', NULL
FROM seen WHERE strftime(datetime, '%H:%M') <= '15:30' AND (next IS NULL OR next > datetime + INTERVAL 60 MINUTE)"""
TRADING_GAPS_SQL = f"""{TIMED_BARS_SQL},
marked AS (
  SELECT *, CASE WHEN datetime <= lag(datetime) OVER day + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM timed WINDOW day AS (PARTITION BY ISIN, Date ORDER BY datetime)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY ISIN, Date ORDER BY datetime) AS stretch FROM marked),
stretches AS (
  SELECT ISIN, Date, CAST(stretch AS INTEGER) AS stretch, min(datetime) AS first_bar, max(datetime) AS last_bar,
         count(*) AS n_bars, CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) AS volume
  FROM numbered GROUP BY ALL
)
SELECT *, date_diff('minute', last_bar, lead(first_bar) OVER (PARTITION BY ISIN, Date ORDER BY stretch)) AS pause_minutes
FROM stretches"""
ACTIVE_INSTRUMENTS_SQL = f"""WITH {NORMALISED_BARS_SQL},
active AS (SELECT DISTINCT substr(Date, 1, 7) AS period, ISIN FROM bars),
periods AS (SELECT period, lag(period) OVER (ORDER BY period) AS earlier FROM (SELECT DISTINCT period FROM active)),
sets AS (
  SELECT p.period, earlier, (SELECT list(ISIN) FROM active a WHERE a.period = p.period) AS now,
         (SELECT list(ISIN) FROM active a WHERE a.period = p.earlier) AS before
  FROM periods p
)
SELECT period, len(now) AS n_active, CASE WHEN before IS NOT NULL THEN len(list_intersect(now, before)) END AS n_stayed,
       CASE WHEN before IS NOT NULL THEN len(now) - len(list_intersect(now, before)) END AS n_joined,
       len(before) - len(list_intersect(now, before)) AS n_left
FROM sets"""

PRICE_REVERSALS_SQL = f"""{ROLLUP_CTE_SQL.rstrip()},
moves AS (
  SELECT ISIN, datetime, closing_price_eur AS price, daily_traded_volume > lag(daily_traded_volume) OVER days AS grown,
         sign(closing_price_eur - lag(closing_price_eur) OVER days) AS way, row_number() OVER days AS day
  FROM report WINDOW days AS (PARTITION BY ISIN ORDER BY datetime)
),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY ISIN, way ORDER BY day) AS run FROM moves),
lengths AS (SELECT *, row_number() OVER (PARTITION BY ISIN, way, run ORDER BY day) AS so_far FROM runs),
turns AS (
  SELECT *, lag(way) OVER days AS way_before, lag(so_far) OVER days AS n_before
  FROM lengths WINDOW days AS (PARTITION BY ISIN ORDER BY day)
)
SELECT t.ISIN, CASE WHEN t.way > 0 THEN 'upturn' ELSE 'downturn' END AS pattern, CAST(f.datetime AS DATE) AS first_date,
       CAST(t.datetime AS DATE) AS last_date, t.n_before + 1 AS n_days, t.price / f.price - 1 AS change
FROM turns t JOIN moves f ON f.ISIN = t.ISIN AND f.day = t.day - t.n_before
WHERE t.grown AND t.way <> 0 AND t.way_before = -t.way AND t.n_before >= 3"""
