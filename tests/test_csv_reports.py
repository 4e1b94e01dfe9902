"""From CSV deliveries to published reports: results, reruns, stopped runs and single dates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barbook.operators.report import daily_report
from barbook.plans import csv_reports
from barbook.plans.ingest import read_bar_files
from barbook.plans.publish import NoInputBars
from barbook.sources import csv_objects as csv
from barbook.sources import report_store as store

# Made-up delivery files for the test.
HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume\n"
FILES = {
    "2022-12-30/a.csv": HEADER + "A,AA,2022-12-30,09:00,1.5,2.5,1.0,3.0,10\nA,AA,2022-12-30,x,1,1,1,1,1\n",
    # A late bar of the day before, and the same line in two objects.
    "2022-12-31/a.csv": HEADER + "A,AA,2022-12-30,09:30,1.0,2.0,1.0,3.0,5\nB,BB,2022-12-31,8:00,4.0,6.0,3.0,7.0,20\n",
    "2022-12-31/b.csv": HEADER + "B,BB,2022-12-31,8:00,4.0,6.0,3.0,7.0,20\n",
    "2023-01-01/a.csv": HEADER,
    "2023-01-02/a.csv": HEADER + "C,CC,2023-01-02,18:00,1,1,1,1,1\n",
    "notes/a.csv": HEADER + "D,DD,2023-01-02,09:00,1,1,1,1,1\n",
}
FIRST = (dt.date(2022, 12, 30), "A", 1.5, 2.5, 10)
SECOND = [(dt.date(2022, 12, 31), "A", 1.0, 2.0, 5), (dt.date(2022, 12, 31), "B", 4.0, 6.0, 40)]


@pytest.fixture
def root(tmp_path):
    for key, text in FILES.items():
        path = tmp_path / "bucket" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(tmp_path / "bucket")


def short(rows):
    columns = ["run_date", "ISIN", "opening_price_eur", "closing_price_eur", "daily_traded_volume"]
    return sorted(tuple(r) for r in rows.select(columns).collect())


def test_every_folder_has_its_own_report(spark, root, tmp_path):
    target = str(tmp_path / "reports")
    assert short(csv_reports.publish_folders(spark, root, target)) == [FIRST, *SECOND]
    run = csv_reports.published_dates(spark, target).first()["run"]
    rejected = spark.read.parquet(f"{target}/runs/{run}/quarantine").collect()
    assert [tuple(r) for r in rejected] == [("2022-12-30/a.csv", 3, "bad_value")]
    day = f"{target}/runs/{run}/report_csv/run_date=2022-12-31"
    assert {r["ISIN"] for r in store.read_report_csv(spark, day).collect()} == {"A", "B"}
    header = next(open(os.path.join(day, f)).readline() for f in os.listdir(day) if f.endswith(".csv"))
    assert header.startswith("datetime,ISIN,")


def test_repeated_and_stopped_runs_end_alike(spark, root, tmp_path, monkeypatch):
    target = str(tmp_path / "reports")

    def stop(*args, **options):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(store, "write_report_csv", stop)
        with pytest.raises(OSError):
            csv_reports.publish_folders(spark, root, target)
    assert short(csv_reports.read_csv_reports(spark, target)) == []
    assert short(csv_reports.publish_folders(spark, root, target)) == [FIRST, *SECOND]
    before = csv_reports.published_dates(spark, target).orderBy("run_date").collect()
    assert short(csv_reports.publish_folders(spark, root, target)) == [FIRST, *SECOND]
    assert csv_reports.published_dates(spark, target).orderBy("run_date").collect() == before


def test_one_requested_date(spark, root, tmp_path):
    target = str(tmp_path / "reports")
    assert short(csv_reports.publish_folders(spark, root, target, "2022-12-31")) == SECOND
    # Bars, but none in the morning: published without rows.
    assert short(csv_reports.publish_folders(spark, root, target, "2023-01-02")) == SECOND
    with pytest.raises(NoInputBars):
        csv_reports.publish_folders(spark, root, target, "2023-01-01")
    assert short(csv_reports.publish_folders(spark, root, target)) == [FIRST, *SECOND]


def test_table_reports_equal_one_report_per_folder(spark, sf0001):
    got = csv_reports.publish_csv_reports(spark, sf0001)
    bars = csv.accepted_bars(csv.classify_lines(read_bar_files(spark, sf0001))).cache()
    days = [r[0] for r in bars.select(F.substring_index("source_key", "/", 1)).distinct().collect()]
    want = set()
    for day in sorted(days)[:12]:
        rows = daily_report(bars.where(F.col("source_key").startswith(day + "/"))).collect()
        want |= {(dt.date.fromisoformat(day), *r) for r in rows}
    first = got.where(F.col("run_date").cast("string").isin(sorted(days)[:12]))
    assert want and sorted(map(tuple, first.collect())) == sorted(want)
    bars.unpersist()
