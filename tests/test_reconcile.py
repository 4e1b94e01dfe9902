"""Loaded bars against archived objects, and one report over all folders since a date."""

from __future__ import annotations

import datetime as dt

import pytest

from barbook.operators.rates import with_day_rates
from barbook.operators.reconcile import delivery_differences
from barbook.operators.report import REPORT_SCHEMA
from barbook.plans import csv_reports
from barbook.plans.ingest import ingest_objects
from barbook.plans.publish import NoInputBars
from barbook.sources import csv_objects as csv

# Made-up delivery lines for the tests.
HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"


def line(isin="A", date="2022-12-30", time="09:00", price="1.5", volume="7", name="ABC"):
    return f"{isin},{name},{date},{time},{price},{price},{price},{price},{volume}"


def test_differences_line_by_line(spark, tmp_path):
    day = "2022-12-30"
    archive = spark.createDataFrame([
        (f"{day}/a.csv", "\n".join([HEADER, line(), line(), line("B", name="n/a"), line("C", price="NaN"), line("D", time="9:05"), line("E")[:-3], line("F", volume="8")])),
        (f"{day}/only_raw.csv", f"{HEADER}\n{line('G')}"),
        ("notes/readme.txt", "not a delivery"),
    ], "object_key string, content string")
    loaded = [("A", "ABC", "09:00", 1.5, 7, "a"), ("A", "ABC", "09:00", 1.5, 7, "a"), ("B", "NA", "09:00", 1.5, 7, "a"), ("C", "ABC", "09:00", float("nan"), 7, "a"),
              ("D", "ABC", "9:05", 1.5, 7, "a"), ("E", "ABC", "09:00", 1.5, 7, "a"), ("F", "ABC", "09:00", 1.5, 9, "a"), ("H", "ABC", "09:00", 1.5, 7, "only_loaded")]
    rows = [(i, m, day, t, p, p, p, p, v, f"{day}/{k}.csv") for i, m, t, p, v, k in loaded]
    rows += [("Z", "ABC", "2022-12-01", "09:00", 1.0, 1.0, 1.0, 1.0, 1, "2022-12-01/not_archived.csv"), ("Z", "ABC", day, "09:00", 1.0, 1.0, 1.0, 1.0, 1, "notes/x.csv")]
    bars, rejected = ingest_objects(archive, str(tmp_path))
    told = delivery_differences(spark.read.schema(csv.BAR_SCHEMA).parquet(bars), spark.createDataFrame(rows, csv.BAR_SCHEMA), archive)
    assert sorted((r["ISIN"], r["TradedVolume"], r["n_raw"], r["n_loaded"]) for r in told.collect()) == [("E", 7, 0, 1), ("F", 8, 1, 0), ("F", 9, 0, 1), ("G", 7, 1, 0), ("H", 7, 0, 1)]
    assert [r["reason"] for r in spark.read.parquet(rejected).collect()] == ["field_count"]


def test_one_report_of_the_csv_folders_since_a_date(spark, tmp_path):
    root = tmp_path / "bucket"
    files = {"2022-12-29/old.csv": [line("OLD")], "2022-12-30/a.csv": [line("A", time="09:30"), line("LATE", "2022-12-28")], "2022-12-31/b.csv": [line("A"), line("A")], "inbox/c.csv": [line("NO")]}
    for key, lines in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_text("\n".join([HEADER, *lines]))
    stamp = dt.datetime(2022, 12, 31, 18)
    done = csv_reports.publish_folders_since(spark, str(root), str(tmp_path / "out"), "2022-12-31", stamp)
    assert sorted((r["ISIN"], f"{r['datetime']:%d %H:%M}", r["daily_traded_volume"]) for r in done.report.collect()) == [("A", "30 09:00", 21), ("LATE", "28 09:00", 7)]
    assert done.snapshot.endswith("daily_report_20221231_180000.parquet") and spark.read.csv(done.csv, header=True).columns[0] == "datetime"
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        csv_reports.publish_folders_since(spark, str(root), str(tmp_path / "out"), "2022-12-31", stamp)
    with pytest.raises(NoInputBars):
        csv_reports.publish_folders_since(spark, str(root), str(tmp_path / "none"), "2023-02-01", stamp)
    empty = spark.createDataFrame([("2022-12-31/x.csv", HEADER)], "object_key string, content string")
    with pytest.raises(NoInputBars):
        csv_reports.publish_objects_since(empty, str(tmp_path / "none"), "2022-12-31", stamp)


def test_rates_of_the_day(spark):
    day = lambda d: dt.date(2022, 12, d)
    at = lambda d, h=12: dt.datetime(2022, 12, d, h)
    rates = [(1, at(5), day(5), "MXN", 20.0), (2, at(9), day(5), "MXN", 21.0), (2, at(9), day(5), "MXN", 21.0), (3, at(9), day(5), "MXN", 22.0), (9, at(6), day(5), "MXN", 1.0),
             (4, at(8), day(8), "MXN", 23.0), (5, at(9), day(8), "MXN", None), (6, at(9), day(8), "MXN", float("nan")), (7, at(9), day(8), "MXN", 0.0), (8, at(9), day(8), "USD", 1.1), (10, at(9), None, "MXN", 5.0), (11, at(9), day(8), "MXN", float("inf"))]
    published = spark.createDataFrame(rates, "rate_id long, published_at timestamp_ntz, rate_date date, currency string, rate double")
    report = spark.createDataFrame([(at(d, 9), "A", 1.0, 1.0, 1.0, 1.0, 1, 1.0, 2.0, 0.5, 38.4) for d in (2, 5, 7, 8, 20)], REPORT_SCHEMA)
    told = {r["datetime"].day: (r["EndPrice_mxn"], r["mxn_rate"], r["rate_date"]) for r in with_day_rates(report, published).collect()}
    assert told == {2: (38.4, 19.2, None), 5: (44.0, 22.0, day(5)), 7: (44.0, 22.0, day(5)), 8: (46.0, 23.0, day(8)), 20: (46.0, 23.0, day(8))}
    plain = with_day_rates(report, published.where("false"))
    assert plain.drop("mxn_rate", "rate_date").collect() == report.collect()
