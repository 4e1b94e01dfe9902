"""The incrementally merged report equals the report built in one pass."""

from __future__ import annotations

import os
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from barbook.operators import upsert
from barbook.operators.report import daily_report
from barbook.operators.upsert import StoredReport
from barbook.plans.report import DAILY_REPORT_SQL
from barbook.plans.upsert import merge_folders
from barbook.sources.csv_objects import BAR_SCHEMA
from tests.oracle import assert_same, rows_of_spark


def test_folder_by_folder_equals_daily_report(spark, sf0001, tmp_path):
    bars = spark.read.parquet(os.path.join(sf0001, "price_bars.parquet"))
    stored = merge_folders(spark, bars, str(tmp_path / "stored"))
    assert_same(stored.report(), sf0001, DAILY_REPORT_SQL)


def test_merging_again_changes_nothing_and_late_bars_update(spark, sf0001, tmp_path):
    bars = spark.read.parquet(os.path.join(sf0001, "price_bars.parquet"))
    stored = StoredReport(spark, str(tmp_path / "stored"))
    late_folder = bars.where(F.col("Date") < F.substring_index("source_key", "/", 1))
    rest = bars.join(late_folder.select("source_key").distinct(), "source_key", "left_anti")
    stored.merge(rest)
    stored.merge(bars)
    before = rows_of_spark(stored.report())
    stored.merge(bars)
    assert rows_of_spark(stored.report()) == before
    assert before == rows_of_spark(daily_report(bars))


def test_an_object_in_two_parts_and_a_stopped_merge_lose_nothing(spark, sf0001, tmp_path, monkeypatch):
    bars = spark.read.parquet(os.path.join(sf0001, "price_bars.parquet")).where("source_key < '2022-10-06'")
    first = F.pmod(F.hash("ISIN", "Time"), F.lit(2)) == 0
    stored = StoredReport(spark, str(tmp_path / "stored"))
    stored.merge(bars.where(F.coalesce(first, F.lit(True))), "a")
    # A merge that stops before its version is written leaves states that must not count.
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(stored, "_publish", Mock(side_effect=InterruptedError))
        stored.merge(bars, "stopped")
    rest = bars.where(~F.coalesce(first, F.lit(True)))
    stored.merge(rest, "b")
    stored.merge(rest, "b")
    assert rows_of_spark(stored.report()) == rows_of_spark(daily_report(bars))


def test_a_whole_object_after_its_parts_counts_once(spark, tmp_path):
    # Made-up object of three bars with a volume of ten each, merged in two parts first.
    rows = [("A", "AA", "2022-12-01", f"09:0{n}", 1.0, 2.0, 1.0, 2.0, 10, "2022-12-01/a.csv") for n in range(3)]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    stored = StoredReport(spark, str(tmp_path / "stored"))
    stored.merge(bars.where("Time < '09:01'"), "1")
    stored.merge(bars.where("Time >= '09:01'"), "2")
    for _ in range(2):
        stored.merge(bars)
        assert [r["daily_traded_volume"] for r in stored.report().collect()] == [30]


def test_states_are_joined_and_still_tell_what_was_merged(spark, tmp_path, monkeypatch):
    # Made-up objects of one bar each, a third of them late for the day before.
    monkeypatch.setattr(upsert, "MERGES_APART", 3)
    rows = [("A", "AA", f"2022-12-0{2 - (n % 3 == 0)}", f"09:0{n}", 1.0, 2.0, 1.0, 2.0, 10, f"2022-12-02/{n}.csv") for n in range(9)]
    bars, stored = spark.createDataFrame(rows, BAR_SCHEMA), StoredReport(spark, str(tmp_path / "stored"))
    for n in range(9):
        stored.merge(bars.where(F.col("source_key") == f"2022-12-02/{n}.csv"), str(n) if n % 2 else None)
    live = stored._current()[1]
    assert max(map(len, live.values())) <= 3 and sum(map(len, live.values())) < 9
    assert stored.merged_objects().count() == 9
    for batch in (None, "1"):
        stored.merge(bars.where("source_key = '2022-12-02/1.csv'"), batch)
        assert rows_of_spark(stored.report()) == rows_of_spark(daily_report(bars))


def test_a_merge_keeps_one_state_for_each_instrument_day(spark, tmp_path):
    # Made-up bars of one day that came in five objects.
    rows = [("A", "AA", "2022-12-01", f"09:0{n}", 1.0, 2.0, 1.0, 2.0, 10, f"2022-12-01/{n}.csv") for n in range(5)]
    bars, stored = spark.createDataFrame(rows, BAR_SCHEMA), StoredReport(spark, str(tmp_path / "stored"))
    for _ in range(2):
        stored.merge(bars)
        assert stored._state(stored._current()[1]).where("ISIN IS NOT NULL").count() == 1
        assert stored.merged_objects().count() == 5
        assert rows_of_spark(stored.report()) == rows_of_spark(daily_report(bars))
