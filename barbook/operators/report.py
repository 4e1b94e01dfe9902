"""The daily report and its rules, built on the daily roll-up.

Report row = one (ISIN, Date) of the roll-up whose first bar time lies in the
time-of-day window (08:00 to 12:00 by default). The test is on the first bar
only: a kept row still aggregates all its bars, afternoon included, and one
earlier bar removes the whole instrument-day. Then the dispersion and currency
columns are added and every row with a missing value is dropped.

Two columns do not mean what their names suggest: ``StartPrice_eur`` and
``EndPrice_eur`` are the day's lowest bar start and end prices, not the open
and close, and ``desviacion_estandar`` is the sample standard deviation of
those two numbers, not a volatility over the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barbook.functions import bar_datetime, dispersion, to_mxn
from barbook.operators.rollup import ROLLUP_COLUMNS, daily_rollup

EUR_TO_MXN = 19.20
WINDOW_START = "08:00:00"
WINDOW_END = "12:00:00"

REPORT_COLUMNS = [
    "datetime",
    "ISIN",
    "opening_price_eur",
    "closing_price_eur",
    "minimum_price_eur",
    "maximum_price_eur",
    "daily_traded_volume",
    "StartPrice_eur",
    "EndPrice_eur",
    "desviacion_estandar",
    "EndPrice_mxn",
]
REPORT_SCHEMA = (
    "datetime timestamp_ntz, ISIN string, opening_price_eur double, "
    "closing_price_eur double, minimum_price_eur double, maximum_price_eur double, "
    "daily_traded_volume bigint, StartPrice_eur double, EndPrice_eur double, "
    "desviacion_estandar double, EndPrice_mxn double"
)


def with_datetime(rollup: DataFrame) -> DataFrame:
    """Roll-up rows keyed by ``datetime`` = Date plus first bar Time, no zone."""
    return rollup.withColumn("datetime", bar_datetime("Date", "Time"))


def time_of_day_between(ts: str, start: str = WINDOW_START, end: str = WINDOW_END):
    """True when the time of day of a zone-less timestamp lies in [start, end]."""
    time_text = F.substring(F.col(ts).cast("string"), 12, 8)
    return time_text.between(F.lit(start), F.lit(end))


def time_of_day_filter(
    rollup: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END
) -> DataFrame:
    """Roll-up rows whose first bar time of day lies in [start, end], on any date."""
    return with_datetime(rollup).where(time_of_day_between("datetime", start, end))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any missing value (NULL or NaN); infinities are kept."""
    return df.na.drop(how="any")


def add_report_measures(df: DataFrame, rate: float = EUR_TO_MXN) -> DataFrame:
    """Add ``desviacion_estandar`` and ``EndPrice_mxn`` to roll-up rows."""
    return df.withColumn("desviacion_estandar", dispersion("StartPrice_eur", "EndPrice_eur")).withColumn(
        "EndPrice_mxn", to_mxn("EndPrice_eur", rate)
    )


def report_from_rollup(
    rollup: DataFrame,
    rate: float = EUR_TO_MXN,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Apply the report rules to roll-up rows (see the module docstring)."""
    kept = time_of_day_filter(rollup.select(*by, *ROLLUP_COLUMNS), start, end)
    return drop_incomplete(add_report_measures(kept, rate).select(*by, *REPORT_COLUMNS))


def daily_report(
    bars: DataFrame,
    rate: float = EUR_TO_MXN,
    start: str = WINDOW_START,
    end: str = WINDOW_END,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """One report row per instrument and trading day whose first bar lies in
    the time-of-day window. Plan: scan, partial aggregate, one exchange on
    (ISIN, Date), final aggregate, filter, project. ``by`` names further key
    columns of the bars: one separate report for each of their values."""
    return report_from_rollup(daily_rollup(bars, by), rate, start, end, by)


def timestamp_range(report: DataFrame, start: str, end: str) -> DataFrame:
    """Report rows whose ``datetime`` lies in [start, end]; an empty range is no error."""
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    return report.where(F.col("datetime").between(lo, hi))


def price_dispersion(rollup: DataFrame) -> DataFrame:
    """Per roll-up row: the sample deviation of StartPrice_eur and EndPrice_eur."""
    return rollup.select(
        "ISIN", "Date", dispersion("StartPrice_eur", "EndPrice_eur").alias("desviacion_estandar")
    )


def currency_conversion(rollup: DataFrame, rate: float = EUR_TO_MXN) -> DataFrame:
    """Per roll-up row: the lowest end price converted to MXN at ``rate``."""
    return rollup.select("ISIN", "Date", to_mxn("EndPrice_eur", rate).alias("EndPrice_mxn"))


REVISION_COLUMNS = ["datetime", "daily_traded_volume", "opening_price_eur", "closing_price_eur", "EndPrice_eur"]


def report_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Instrument-days that differ between two reports, per (ISIN, report
    date): ``added`` (only in ``after``), ``removed`` (only in ``before``) or
    ``revised`` (any value differs), with the main columns before and after.
    Both sides are keyed the same way, so this is one join."""

    def keyed(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            "ISIN",
            F.to_date("datetime").alias("report_date"),
            F.struct(*REPORT_COLUMNS).alias(tag),
        )

    joined = keyed(before, "before").join(keyed(after, "after"), ["ISIN", "report_date"], "full_outer")
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(~F.col("before").eqNullSafe(F.col("after")), "revised")
    )
    out = [F.col("ISIN"), F.col("report_date"), change.alias("change")]
    for c in REVISION_COLUMNS:
        out += [F.col(f"before.{c}").alias(f"{c}_before"), F.col(f"after.{c}").alias(f"{c}_after")]
    return joined.select(*out).where(F.col("change").isNotNull())


def late_revisions(bars: DataFrame, rate: float = EUR_TO_MXN) -> DataFrame:
    """Instrument-days whose report row changes because of late deliveries:
    the report of on-time bars (delivered in their own Date's folder) against
    the report of all bars. Late bars can add a day, remove one (a late bar
    before 08:00) or revise its values."""
    folder = F.substring_index(F.col("source_key"), "/", 1)
    return report_diff(daily_report(bars.where(F.col("Date") == folder), rate), daily_report(bars, rate))
