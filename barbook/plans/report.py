"""Daily report jobs over the ``price_bars`` table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from barbook.operators import report as rpt
from barbook.operators import rollup
from barbook.operators.rates import with_day_rates
from barbook.session import table_path
from barbook.sources import bars as src

RUN_DATE = "2022-12-31"
REGRESSION_WINDOW = ("2022-12-31 08:00:00", "2022-12-31 12:00:00")


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_price_bars(spark, folder)


def bar_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered bars projected to the nine report columns, as stored."""
    return src.bar_projection(_bars(spark, folder))


def bar_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Usable bars with a zone-less timestamp instead of Date and Time text."""
    return src.bar_timestamps(_bars(spark, folder))


def scan_day(spark: SparkSession, folder: str) -> DataFrame:
    """Bars delivered in the run date's folder."""
    return src.scan_day(_bars(spark, folder), RUN_DATE)


def scan_since(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of every date folder from the day before the run date on."""
    return src.scan_since(_bars(spark, folder), RUN_DATE, 1)


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: first time, open, close, low, high, volume, minima."""
    return rollup.daily_rollup(_bars(spark, folder))


def first_bar_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: the earliest bar time."""
    return rollup.first_bar_time(_bars(spark, folder))


def daily_open(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: the opening price."""
    return rollup.daily_open(_bars(spark, folder))


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: the closing price."""
    return rollup.daily_close(_bars(spark, folder))


def daily_low_high(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: lowest low and highest high."""
    return rollup.daily_low_high(_bars(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: traded volume, repeats counted."""
    return rollup.daily_volume(_bars(spark, folder))


def daily_min_start_end(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: lowest start price and lowest end price."""
    return rollup.daily_min_start_end(_bars(spark, folder))


def bar_open_close(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar with its day's opening and closing price."""
    return rollup.bar_open_close(_bars(spark, folder))


def time_of_day_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument-days whose first bar lies between 08:00 and 12:00, on any date."""
    return rpt.time_of_day_filter(rollup.daily_rollup(_bars(spark, folder))).select(
        "ISIN", "datetime"
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Roll-up rows without any missing value."""
    return rpt.drop_incomplete(rollup.daily_rollup(_bars(spark, folder)))


def price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: deviation of the lowest start and end prices."""
    return rpt.price_dispersion(rollup.daily_rollup(_bars(spark, folder)))


def currency_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: the lowest end price in MXN."""
    return rpt.currency_conversion(rollup.daily_rollup(_bars(spark, folder)))


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report over all bars."""
    return rpt.daily_report(_bars(spark, folder))


def report_day_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report with its peso column at each date's own published rate."""
    return with_day_rates(rpt.daily_report(_bars(spark, folder)), spark.read.parquet(table_path(folder, "exchange_rates")))


def timestamp_range(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows inside the regression's time window."""
    return rpt.timestamp_range(rpt.daily_report(_bars(spark, folder)), *REGRESSION_WINDOW)


# Normalised bars: key columns present, NaN as NULL, Time zero-padded.
NORMALISED_BARS_SQL = """
bars AS (
  SELECT ISIN, Mnemonic, Date,
         CASE WHEN length(Time) = 4 THEN '0' || Time ELSE Time END AS Time,
         CASE WHEN isnan(StartPrice) THEN NULL ELSE StartPrice END AS StartPrice,
         CASE WHEN isnan(EndPrice) THEN NULL ELSE EndPrice END AS EndPrice,
         CASE WHEN isnan(MinPrice) THEN NULL ELSE MinPrice END AS MinPrice,
         CASE WHEN isnan(MaxPrice) THEN NULL ELSE MaxPrice END AS MaxPrice,
         TradedVolume
  FROM price_bars
  WHERE ISIN IS NOT NULL AND Date IS NOT NULL AND Time IS NOT NULL
)"""

def rollup_cte_sql(bar_filter: str | None = None) -> str:
    """The roll-up and report as SQL common table expressions, optionally over
    the bars that satisfy ``bar_filter`` only."""
    bars = NORMALISED_BARS_SQL
    if bar_filter:
        bars = bars.replace("WHERE ISIN IS NOT NULL", f"WHERE ({bar_filter}) AND ISIN IS NOT NULL")
    return "WITH" + bars + ROLLUP_TAIL_SQL


ROLLUP_TAIL_SQL = (
    """,
rollup AS (
  SELECT ISIN, Date, min(Time) AS Time,
         first(StartPrice ORDER BY Time, StartPrice) FILTER (WHERE StartPrice IS NOT NULL)
           AS opening_price_eur,
         first(EndPrice ORDER BY Time DESC, EndPrice) FILTER (WHERE EndPrice IS NOT NULL)
           AS closing_price_eur,
         min(MinPrice) AS minimum_price_eur,
         max(MaxPrice) AS maximum_price_eur,
         CAST(coalesce(sum(TradedVolume), 0) AS BIGINT) AS daily_traded_volume,
         min(StartPrice) AS StartPrice_eur,
         min(EndPrice) AS EndPrice_eur
  FROM bars GROUP BY ISIN, Date
),
report AS (
  SELECT CAST(Date || ' ' || Time || ':00' AS TIMESTAMP) AS datetime, ISIN,
         opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur,
         daily_traded_volume, StartPrice_eur, EndPrice_eur,
         abs(StartPrice_eur - EndPrice_eur) / sqrt(2.0) AS desviacion_estandar,
         EndPrice_eur * CAST(19.2 AS DOUBLE) AS EndPrice_mxn
  FROM rollup
  WHERE Time BETWEEN '08:00' AND '12:00'
    AND opening_price_eur IS NOT NULL AND closing_price_eur IS NOT NULL
    AND minimum_price_eur IS NOT NULL AND maximum_price_eur IS NOT NULL
    AND StartPrice_eur IS NOT NULL AND EndPrice_eur IS NOT NULL
)
"""
)
ROLLUP_CTE_SQL = rollup_cte_sql()

DAILY_ROLLUP_SQL = ROLLUP_CTE_SQL + "SELECT * FROM rollup"
FIRST_BAR_TIME_SQL = "WITH" + NORMALISED_BARS_SQL + " SELECT ISIN, Date, min(Time) AS Time FROM bars GROUP BY ISIN, Date"
DAILY_OPEN_SQL = ROLLUP_CTE_SQL + "SELECT ISIN, Date, opening_price_eur FROM rollup"
DAILY_CLOSE_SQL = ROLLUP_CTE_SQL + "SELECT ISIN, Date, closing_price_eur FROM rollup"
DAILY_LOW_HIGH_SQL = ROLLUP_CTE_SQL + "SELECT ISIN, Date, minimum_price_eur, maximum_price_eur FROM rollup"
DAILY_VOLUME_SQL = ROLLUP_CTE_SQL + "SELECT ISIN, Date, daily_traded_volume FROM rollup"
DAILY_MIN_START_END_SQL = ROLLUP_CTE_SQL + "SELECT ISIN, Date, StartPrice_eur, EndPrice_eur FROM rollup"
BAR_OPEN_CLOSE_SQL = (
    ROLLUP_CTE_SQL
    + """SELECT b.ISIN, b.Date, b.Time, b.StartPrice, b.EndPrice,
       r.opening_price_eur AS opening_price, r.closing_price_eur AS closing_price
FROM bars b JOIN rollup r ON b.ISIN = r.ISIN AND b.Date = r.Date"""
)
TIME_OF_DAY_FILTER_SQL = (
    ROLLUP_CTE_SQL
    + """SELECT ISIN, CAST(Date || ' ' || Time || ':00' AS TIMESTAMP) AS datetime
FROM rollup WHERE Time BETWEEN '08:00' AND '12:00'"""
)
DROP_INCOMPLETE_SQL = (
    ROLLUP_CTE_SQL
    + """SELECT * FROM rollup
WHERE opening_price_eur IS NOT NULL AND closing_price_eur IS NOT NULL
  AND minimum_price_eur IS NOT NULL AND maximum_price_eur IS NOT NULL
  AND StartPrice_eur IS NOT NULL AND EndPrice_eur IS NOT NULL"""
)
PRICE_DISPERSION_SQL = (
    ROLLUP_CTE_SQL
    + "SELECT ISIN, Date, abs(StartPrice_eur - EndPrice_eur) / sqrt(2.0) AS desviacion_estandar FROM rollup"
)
CURRENCY_CONVERSION_SQL = (
    ROLLUP_CTE_SQL + "SELECT ISIN, Date, EndPrice_eur * CAST(19.2 AS DOUBLE) AS EndPrice_mxn FROM rollup"
)
DAILY_REPORT_SQL = ROLLUP_CTE_SQL + "SELECT * FROM report"
TIMESTAMP_RANGE_SQL = (
    ROLLUP_CTE_SQL
    + """SELECT * FROM report
WHERE datetime BETWEEN TIMESTAMP '2022-12-31 08:00:00' AND TIMESTAMP '2022-12-31 12:00:00'"""
)
BAR_PROJECTION_SQL = """SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice,
       TradedVolume FROM price_bars"""
BAR_TIMESTAMPS_SQL = (
    "WITH"
    + NORMALISED_BARS_SQL
    + """ SELECT CAST(Date || ' ' || Time || ':00' AS TIMESTAMP) AS datetime, ISIN, Mnemonic,
       StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume FROM bars"""
)
SCAN_DAY_SQL = """SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice,
       TradedVolume, source_key FROM price_bars
WHERE split_part(source_key, '/', 1) = '2022-12-31' AND contains(source_key, '/')"""
SCAN_SINCE_SQL = """SELECT ISIN, Mnemonic, Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice,
       TradedVolume, source_key FROM price_bars
WHERE contains(source_key, '/')
  AND regexp_matches(split_part(source_key, '/', 1), '^\\d{4}-\\d{2}-\\d{2}$')
  AND TRY_CAST(split_part(source_key, '/', 1) AS DATE) >= DATE '2022-12-30'"""


def _renamed_report_sql(bar_filter: str | None, suffix: str) -> str:
    sql = rollup_cte_sql(bar_filter)
    for name in ("bars", "rollup", "report"):
        sql = re.sub(rf"\b{name}\b", f"{name}_{suffix}", sql)
    return sql


def report_diff_sql(before_filter: str | None, after_filter: str | None) -> str:
    """SQL comparing the report over two sets of bars per (ISIN, report date)."""
    before = _renamed_report_sql(before_filter, "before").rstrip()
    after = _renamed_report_sql(after_filter, "after").replace("WITH", ",", 1).rstrip()
    cols = ["datetime", "opening_price_eur", "closing_price_eur", "minimum_price_eur", "maximum_price_eur",
            "daily_traded_volume", "StartPrice_eur", "EndPrice_eur", "desviacion_estandar", "EndPrice_mxn"]
    pairs = ", ".join(
        f"b.{c} AS {c}_before, a.{c} AS {c}_after"
        for c in ["datetime", "daily_traded_volume", "opening_price_eur", "closing_price_eur", "EndPrice_eur"]
    )
    return (
        before
        + after
        + f""", joined AS (
  SELECT coalesce(b.ISIN, a.ISIN) AS ISIN,
         coalesce(CAST(b.datetime AS DATE), CAST(a.datetime AS DATE)) AS report_date,
         CASE WHEN b.ISIN IS NULL THEN 'added' WHEN a.ISIN IS NULL THEN 'removed'
              WHEN ({", ".join("b." + c for c in cols)}) IS DISTINCT FROM ({", ".join("a." + c for c in cols)})
              THEN 'revised' END AS change,
         {pairs}
  FROM report_before b FULL OUTER JOIN report_after a
    ON b.ISIN = a.ISIN AND CAST(b.datetime AS DATE) = CAST(a.datetime AS DATE)
)
SELECT * FROM joined WHERE change IS NOT NULL"""
    )

REPORT_DAY_RATES_SQL = ROLLUP_CTE_SQL + """,
rates AS (
  SELECT rate_date, arg_max(rate, (published_at, rate_id)) AS rate FROM exchange_rates
  WHERE currency = 'MXN' AND rate_date IS NOT NULL AND rate > 0 AND isfinite(rate) GROUP BY rate_date
)
SELECT r.* REPLACE (EndPrice_eur * coalesce(rate, CAST(19.2 AS DOUBLE)) AS EndPrice_mxn),
       coalesce(rate, CAST(19.2 AS DOUBLE)) AS mxn_rate, rate_date
FROM report r ASOF LEFT JOIN rates ON CAST(datetime AS DATE) >= rate_date"""
