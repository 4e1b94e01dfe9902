"""Delivered price bars: projection, folder scans and the normalised bar table.

A bar table has one row per delivered CSV line with at least the nine columns
the report reads (``REPORT_COLUMNS``) and, optionally, ``source_key``, the
object key ``YYYY-MM-DD/<file>`` it was delivered under.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.functions import (
    bar_datetime,
    folder_of,
    is_calendar_date,
    null_if_nan,
    pad_time,
)
from barbook.session import table_path

# The nine delivered columns the daily report needs, in report order.
REPORT_COLUMNS = [
    "ISIN",
    "Mnemonic",
    "Date",
    "Time",
    "StartPrice",
    "EndPrice",
    "MinPrice",
    "MaxPrice",
    "TradedVolume",
]
PRICE_COLUMNS = ["StartPrice", "EndPrice", "MinPrice", "MaxPrice"]
BAR_TYPES = {
    "ISIN": "string",
    "Mnemonic": "string",
    "Date": "string",
    "Time": "string",
    "StartPrice": "double",
    "EndPrice": "double",
    "MinPrice": "double",
    "MaxPrice": "double",
    "TradedVolume": "bigint",
}


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The ``price_bars`` table of a table folder."""
    return spark.read.parquet(table_path(folder, "price_bars"))


def bar_projection(bars: DataFrame) -> DataFrame:
    """The nine report columns, values exactly as stored (NaN stays NaN)."""
    return bars.select(*REPORT_COLUMNS)


def in_day_folder(run_date: str, key_col: str = "source_key") -> F.Column:
    """True for keys under the ``<run_date>/`` folder. A string-prefix test, so
    Spark pushes it into the Parquet scan."""
    day = dt.date.fromisoformat(run_date).isoformat()
    return F.col(key_col).startswith(day + "/")


def in_since_folders(run_date: str, look_back_days: int = 1, key_col: str = "source_key") -> F.Column:
    """True for keys in a valid date folder on or after ``run_date`` minus the
    look-back, with no upper bound. Valid ``yyyy-MM-dd`` names sort like their
    dates, so the leading key range test is a safe superset that the Parquet
    scan can use to skip row groups; the calendar-date test then decides."""
    cutoff = since_cutoff(run_date, look_back_days)
    folder = folder_of(key_col)
    return (
        (F.col(key_col) >= F.lit(cutoff))
        & is_calendar_date(folder)
        & (folder.try_cast("date") >= F.lit(cutoff).cast("date"))
    )


def scan_day(bars: DataFrame, run_date: str) -> DataFrame:
    """Bars delivered under the ``<run_date>/`` folder, whatever their own Date."""
    return bars.where(in_day_folder(run_date)).select(*REPORT_COLUMNS, "source_key")


def since_cutoff(run_date: str, look_back_days: int = 1) -> str:
    """First folder date a since-date scan selects: the run date minus the look-back."""
    return (dt.date.fromisoformat(run_date) - dt.timedelta(days=look_back_days)).isoformat()


def scan_since(bars: DataFrame, run_date: str, look_back_days: int = 1) -> DataFrame:
    """Bars of every valid date folder on or after ``run_date - look_back_days``;
    folders whose name is not a date are skipped."""
    return bars.where(in_since_folders(run_date, look_back_days)).select(*REPORT_COLUMNS, "source_key")


def normalised_bars(bars: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Bars the report can group: ISIN, Date and Time present, NaN as NULL,
    Time zero-padded to ``HH:mm``. ISIN is kept exactly as stored, repeated rows
    all count, and the delivery folder plays no part. ``extra`` columns are
    carried along unchanged."""
    return bars.where(
        F.col("ISIN").isNotNull() & F.col("Date").isNotNull() & F.col("Time").isNotNull()
    ).select(
        "ISIN",
        "Mnemonic",
        "Date",
        pad_time("Time").alias("Time"),
        *[null_if_nan(c).alias(c) for c in PRICE_COLUMNS],
        "TradedVolume",
        *extra,
    )


def bar_timestamps(bars: DataFrame) -> DataFrame:
    """Usable bars keyed by a timestamp built from Date and Time, text columns dropped."""
    n = normalised_bars(bars)
    return n.select(
        bar_datetime("Date", "Time").alias("datetime"),
        "ISIN",
        "Mnemonic",
        "StartPrice",
        "EndPrice",
        "MinPrice",
        "MaxPrice",
        "TradedVolume",
    )
