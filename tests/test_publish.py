"""Publishing: round trips, snapshots that never overwrite, exports and runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barbook.operators.report import daily_report
from barbook.plans import publish as plans
from barbook.plans import report as report_plans
from barbook.plans import sequence as seq_plans
from barbook.sources import report_store as store
from barbook.sources.bars import read_price_bars
from tests.oracle import assert_same, rows_of_spark

REPORT_PLANS = [
    plans.report_csv_roundtrip,
    plans.report_parquet_readback,
    plans.publish_report_partitioned,
]


@pytest.mark.parametrize("fn", REPORT_PLANS, ids=[f.__name__ for f in REPORT_PLANS])
def test_round_trips_equal_the_report(spark, sf001, fn):
    assert_same(fn(spark, sf001), sf001, report_plans.DAILY_REPORT_SQL)


def test_ten_column_layout_drops_datetime(spark, sf001):
    got = plans.report_parquet_publish(spark, sf001)
    want = report_plans.daily_report(spark, sf001).drop("datetime")
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want)


def test_snapshots_survive_and_never_overwrite(spark, sf001, tmp_path):
    got = {r["snapshot"]: r["n_rows"] for r in plans.report_snapshot_stamp(spark, sf001).collect()}
    n = report_plans.daily_report(spark, sf001).count()
    assert got == {"daily_report_20221231_101500.parquet": n, "daily_report_20221231_101600.parquet": n}
    report = report_plans.daily_report(spark, sf001)
    target = str(tmp_path)
    store.publish_snapshot(report, target, dt.datetime(2022, 12, 31, 10, 15))
    with pytest.raises(Exception):
        store.publish_snapshot(report, target, dt.datetime(2022, 12, 31, 10, 15))


def test_missing_snapshot_or_export_raises(spark, tmp_path):
    with pytest.raises(Exception):
        store.read_snapshot(spark, str(tmp_path / "nothing.parquet")).count()
    with pytest.raises(Exception):
        store.read_export(spark, str(tmp_path / "nothing_csv")).count()


def test_export_positions_match_series(spark, sf001):
    got = plans.exported_report_scan(spark, sf001)
    assert got.columns[0] == "pos"
    series = seq_plans.series_positions(spark, sf001)
    left = rows_of_spark(got.select("pos", "ISIN", "datetime", "EndPrice_eur"))
    assert left == rows_of_spark(series)


def test_day_and_since_runs(spark, sf001):
    day = plans.publish_day_report(spark, sf001)
    bars = spark.read.parquet(os.path.join(sf001, "price_bars.parquet"))
    from barbook.operators.report import daily_report
    from barbook.sources.bars import scan_day, scan_since

    assert rows_of_spark(day) == rows_of_spark(daily_report(scan_day(bars, "2022-12-31")))
    since = plans.publish_since_report(spark, sf001)
    assert rows_of_spark(since) == rows_of_spark(daily_report(scan_since(bars, "2022-12-31")))


def test_day_run_without_bars_raises(spark, sf001, tmp_path):
    bars = spark.read.parquet(os.path.join(sf001, "price_bars.parquet"))
    with pytest.raises(plans.NoInputBars):
        plans.run_day_report(spark, bars, "2021-01-01", str(tmp_path), dt.datetime(2021, 1, 1))


def test_partitioned_rerun_replaces_only_its_date(spark, sf001, tmp_path):
    report = report_plans.daily_report(spark, sf001)
    path = str(tmp_path / "by_date")
    store.publish_partitioned(report, path)
    first = sorted(os.listdir(path))
    one_day = report.where(F.to_date("datetime") == F.lit("2022-12-30").cast("date"))
    store.publish_partitioned(one_day, path)
    assert sorted(os.listdir(path)) == first
    assert rows_of_spark(store.read_partitioned(spark, path)) == rows_of_spark(report)


SQL_CASES = [
    ("report_parquet_publish", plans.report_parquet_publish, plans.REPORT_PARQUET_PUBLISH_SQL),
    ("report_snapshot_stamp", plans.report_snapshot_stamp, plans.REPORT_SNAPSHOT_STAMP_SQL),
    ("report_export_positions", plans.report_export_positions, plans.REPORT_EXPORT_POSITIONS_SQL),
    ("exported_report_scan", plans.exported_report_scan, plans.REPORT_EXPORT_POSITIONS_SQL),
    ("publish_day_report", plans.publish_day_report, plans.PUBLISH_DAY_REPORT_SQL),
    ("publish_since_report", plans.publish_since_report, plans.PUBLISH_SINCE_REPORT_SQL),
    ("report_snapshot_diff", plans.report_snapshot_diff, plans.REPORT_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("name,fn,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_snapshot_diff_lists_what_the_last_delivery_changed(spark, sf001):
    from barbook.operators.report import daily_report, report_diff

    diff = plans.report_snapshot_diff(spark, sf001)
    rows = diff.collect()
    assert rows and {r["change"] for r in rows} <= {"added", "removed", "revised"}
    bars = spark.read.parquet(os.path.join(sf001, "price_bars.parquet"))
    earlier = bars.where(F.col("source_key") < "2022-12-31/")
    direct = report_diff(daily_report(earlier), daily_report(bars))
    assert rows_of_spark(diff) == rows_of_spark(direct)
    # Nothing changes between a report and itself.
    assert report_diff(daily_report(bars), daily_report(bars)).count() == 0


def test_rebuilding_a_date_replaces_only_it_even_when_empty(spark, sf0001, tmp_path):
    report = daily_report(read_price_bars(spark, sf0001))
    path = store.publish_partitioned(report, str(tmp_path / "dates"))
    days = [r[0] for r in report.select(F.to_date("datetime")).distinct().orderBy(F.to_date("datetime")).limit(2).collect()]
    before = store.read_partitioned(spark, path).groupBy(F.to_date("datetime").alias("d")).count().collect()
    store.rebuild_date(report.where("false"), path, days[0])
    after = {r["d"]: r["count"] for r in store.read_partitioned(spark, path).groupBy(F.to_date("datetime").alias("d")).count().collect()}
    assert after == {r["d"]: r["count"] for r in before if r["d"] != days[0]}
    store.rebuild_date(report, path, days[0])
    assert store.read_partitioned(spark, path).count() == report.count()
