"""Publishing jobs: write the daily report as CSV and Parquet snapshots, read
it back, export it with positions, and the whole one-day and since-date runs.

Job functions take explicit paths and a run stamp; the ``(spark, folder)``
functions run them on a table folder with a fresh output folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.functions import is_calendar_date
from barbook.operators.report import EUR_TO_MXN, daily_report, report_diff
from barbook.plans.report import report_diff_sql, rollup_cte_sql
from barbook.session import run_dir
from barbook.sources import bars as src
from barbook.sources import report_store as store

RUN_DATE = "2022-12-31"
SNAPSHOT_STAMPS = (dt.datetime(2022, 12, 31, 10, 15, 0), dt.datetime(2022, 12, 31, 10, 16, 0))


class NoInputBars(RuntimeError):
    """The scan selected no bars, so there is no report to publish."""


@dataclass
class PublishedReport:
    """Where a run published its report, and the report read back."""

    report: DataFrame
    snapshot: str
    csv: str | None


def _require_bars(bars: DataFrame, what: str) -> DataFrame:
    if bars.isEmpty():
        raise NoInputBars(f"no bars found for {what}; refusing to publish an empty report")
    return bars


def publish_report(
    spark: SparkSession,
    bars: DataFrame,
    target: str,
    stamp: dt.datetime,
    rate: float = EUR_TO_MXN,
    csv_path: str | None = None,
) -> PublishedReport:
    """Build the report over ``bars``, publish it as a run-stamped snapshot under
    ``target`` and read it back; optionally write what was read as CSV."""
    snapshot = store.publish_snapshot(daily_report(bars, rate), target, stamp)
    report = store.read_snapshot(spark, snapshot)
    if csv_path is not None:
        store.write_report_csv(report, csv_path)
    return PublishedReport(report, snapshot, csv_path)


def run_day_report(
    spark: SparkSession,
    bars: DataFrame,
    run_date: str,
    target: str,
    stamp: dt.datetime,
    rate: float = EUR_TO_MXN,
) -> PublishedReport:
    """One-day run: bars delivered under ``<run_date>/`` only, grouped by their
    own Date; report CSV next to the snapshot."""
    day = _require_bars(src.scan_day(bars, run_date), f"folder {run_date}/")
    return publish_report(spark, day, target, stamp, rate, csv_path=f"{target.rstrip('/')}/report_csv")


def run_since_report(
    spark: SparkSession,
    bars: DataFrame,
    run_date: str,
    target: str,
    stamp: dt.datetime,
    look_back_days: int = 1,
    rate: float = EUR_TO_MXN,
) -> PublishedReport:
    """Since-date run: every date folder on or after ``run_date`` minus the look-back."""
    since = _require_bars(
        src.scan_since(bars, run_date, look_back_days), f"folders since {run_date} - {look_back_days} day(s)"
    )
    return publish_report(spark, since, target, stamp, rate)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def report_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The report written as CSV with a header and read back unchanged."""
    path = run_dir(spark, "report-csv") + "/report_csv"
    store.write_report_csv(daily_report(src.read_price_bars(spark, folder)), path)
    return store.read_report_csv(spark, path)


def report_parquet_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The report published in the ten-column layout (no datetime) and read back."""
    target = run_dir(spark, "report-parquet")
    report = daily_report(src.read_price_bars(spark, folder))
    path = store.publish_snapshot(report, target, _now(), keep_datetime=False)
    return store.read_snapshot(spark, path, with_datetime=False)


def report_snapshot_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs publish into one folder; both snapshots survive."""
    target = run_dir(spark, "report-snapshots")
    report = daily_report(src.read_price_bars(spark, folder))
    for stamp in SNAPSHOT_STAMPS:
        store.publish_snapshot(report, target, stamp)
    return store.list_snapshots(spark, target)


def report_parquet_readback(spark: SparkSession, folder: str) -> DataFrame:
    """A published eleven-column snapshot read back in report order."""
    target = run_dir(spark, "report-readback")
    path = store.publish_snapshot(daily_report(src.read_price_bars(spark, folder)), target, _now())
    return store.read_snapshot(spark, path).orderBy("ISIN", "datetime")


def report_export_positions(spark: SparkSession, folder: str) -> DataFrame:
    """The report exported as CSV with leading positions, read back."""
    path = run_dir(spark, "report-export") + "/export_csv"
    store.export_with_positions(daily_report(src.read_price_bars(spark, folder)), path)
    return store.read_export(spark, path)


def exported_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The positioned export read with its fixed schema."""
    return report_export_positions(spark, folder)


def publish_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """One-day run for the run date, read back from its snapshot."""
    bars = src.read_price_bars(spark, folder)
    return run_day_report(spark, bars, RUN_DATE, run_dir(spark, "day-report"), _now()).report


def publish_since_report(spark: SparkSession, folder: str) -> DataFrame:
    """Since-date run for the run date, read back from its snapshot."""
    bars = src.read_price_bars(spark, folder)
    return run_since_report(spark, bars, RUN_DATE, run_dir(spark, "since-report"), _now()).report


def report_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the run date's delivery changed: the report of every folder before
    the run date and the report including it are published as two run-stamped
    snapshots, read back and compared per instrument-day."""
    bars = src.read_price_bars(spark, folder)
    target = run_dir(spark, "snapshot-diff")
    earlier = bars.where(F.col("source_key") < F.lit(RUN_DATE + "/"))
    first = store.publish_snapshot(daily_report(earlier), target, SNAPSHOT_STAMPS[0])
    second = store.publish_snapshot(daily_report(bars), target, SNAPSHOT_STAMPS[1])
    return report_diff(store.read_snapshot(spark, first), store.read_snapshot(spark, second))


def publish_report_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """The report of all bars with one folder per report date, read back."""
    path = run_dir(spark, "report-by-date") + "/report"
    store.publish_partitioned(daily_report(src.read_price_bars(spark, folder)), path)
    return store.read_partitioned(spark, path)


DAY_FOLDER_SQL = "contains(source_key, '/') AND split_part(source_key, '/', 1) = '2022-12-31'"
SINCE_FOLDERS_SQL = (
    "contains(source_key, '/') AND regexp_matches(split_part(source_key, '/', 1), '^\\d{4}-\\d{2}-\\d{2}$') "
    "AND TRY_CAST(split_part(source_key, '/', 1) AS DATE) >= DATE '2022-12-30'"
)
REPORT_ROUNDTRIP_SQL = rollup_cte_sql() + "SELECT * FROM report"
REPORT_PARQUET_PUBLISH_SQL = rollup_cte_sql() + "SELECT * EXCLUDE (datetime) FROM report"
REPORT_SNAPSHOT_STAMP_SQL = rollup_cte_sql() + """SELECT snapshot, CAST(count(*) AS BIGINT) AS n_rows
FROM report, (VALUES ('daily_report_20221231_101500.parquet'), ('daily_report_20221231_101600.parquet')) s(snapshot)
GROUP BY snapshot"""
REPORT_EXPORT_POSITIONS_SQL = (
    rollup_cte_sql() + "SELECT row_number() OVER (ORDER BY ISIN, datetime) - 1 AS pos, * FROM report"
)
PUBLISH_DAY_REPORT_SQL = rollup_cte_sql(DAY_FOLDER_SQL) + "SELECT * FROM report"
PUBLISH_SINCE_REPORT_SQL = rollup_cte_sql(SINCE_FOLDERS_SQL) + "SELECT * FROM report"
REPORT_SNAPSHOT_DIFF_SQL = report_diff_sql("source_key < '2022-12-31/'", None)


def rebuild_report_date(spark: SparkSession, folder: str, day: str = "2022-12-30", before: str = "2022-12-31") -> DataFrame:
    """The stored report of all deliveries before ``before``, after one report date was
    rebuilt from every bar of that Date, late deliveries included."""
    bars = src.read_price_bars(spark, folder)
    delivered = F.substring_index("source_key", "/", 1)
    path = f"{run_dir(spark, 'report-rebuild')}/report"
    store.publish_partitioned(daily_report(bars.where(is_calendar_date(delivered) & (delivered < before))), path)
    store.rebuild_date(daily_report(bars.where(F.col("Date") == day)), path, dt.date.fromisoformat(day))
    return store.read_partitioned(spark, path)
