"""Alerts on arriving bars: order, replays and restarts."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from barbook.plans.prices import BAR_ALERTS_SQL
from barbook.sources.bars import read_price_bars
from barbook.streaming.alerts import AlertStore, start_alert_stream
from tests.oracle import assert_same

SCHEMA = "ISIN string, Mnemonic string, Date string, Time string, StartPrice double, EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint, source_key string"


def bars(spark, *rows):
    """Made-up bars from (ISIN, folder, Date, Time, price)."""
    return spark.createDataFrame([(isin, "ABC", date, time, p, p, p, p, 1, f"{folder}/x.csv") for isin, folder, date, time, p in rows], SCHEMA).coalesce(1)


def found(store):
    return sorted((r["ISIN"], f"{r['datetime']:%d %H:%M}", r["kind"], r["change"] and round(r["change"], 6)) for r in store.alerts().collect())


def test_alerts_equal_sql_in_any_order_of_batches(spark, sf0001, tmp_path):
    table, store = read_price_bars(spark, sf0001), AlertStore(spark, str(tmp_path))
    for n in (2, 0, 1, 0):
        store.add(table.where(F.pmod(F.xxhash64("source_key", "Time"), F.lit(3)) == n), str(n))
    store.close_day()
    assert_same(store.alerts(), sf0001, BAR_ALERTS_SQL)


def test_silence_waits_for_the_clock(spark, tmp_path):
    store, day = AlertStore(spark, str(tmp_path)), "2022-12-01"
    store.add(bars(spark, ("A", day, day, "09:00", 10.0), ("A", day, day, "9:05", 10.2), ("B", day, day, "09:10", 1.0)), "0")
    assert found(store) == [("A", "01 09:05", "jump", 0.02)]
    store.add(bars(spark, ("B", day, day, "10:05", 1.0)), "1")
    assert found(store) == [("A", "01 09:05", "jump", 0.02), ("A", "01 09:05", "silent", None)]
    # A bar that arrives later takes back what it disproves; one of an earlier day is ignored.
    store.add(bars(spark, ("A", day, day, "09:02", 10.15), ("A", day, day, "10:05", 10.2), ("A", day, "2022-11-30", "10:00", 99.0)), "2")
    assert found(store) == [("A", "01 09:02", "jump", 0.015)]
    store.add(bars(spark, ("B", "2022-12-02", "2022-12-02", "15:31", 5.0)), "3")
    assert found(store) == [("A", "01 09:02", "jump", 0.015), ("A", "01 10:05", "silent", None), ("B", "01 10:05", "silent", None)]
    store.close_day()
    assert len(found(store)) == 3


def test_restart_neither_loses_nor_repeats_alerts(spark, tmp_path):
    landing, path, checkpoint = (str(tmp_path / x) for x in ("landing", "store", "checkpoint"))
    day = "2022-12-01"
    for n, price in enumerate([10.0, 10.5, 10.5, 11.2, 11.1]):
        bars(spark, ("A", day, day, f"{9 + n:02d}:00", price)).write.mode("append").parquet(landing)
        if n in (1, 3, 4):
            start_alert_stream(spark, landing, SCHEMA, path, checkpoint).awaitTermination()
    # The same checkpoint again finds nothing new, and a batch written twice changes nothing.
    start_alert_stream(spark, landing, SCHEMA, path, checkpoint).awaitTermination()
    store = AlertStore(spark, path)
    store.add(bars(spark, ("A", day, day, "09:00", 10.0), ("A", day, day, "09:00", 10.0)), "9")
    store.close_day()
    assert [(t, k) for _, t, k, _ in found(store)] == [("01 10:00", "jump"), ("01 12:00", "jump"), ("01 13:00", "silent")]


def test_minutes_of_a_day_lie_in_few_files(spark, tmp_path):
    # Made-up bars of one day that are spread over many tasks.
    day, store = "2022-12-01", AlertStore(spark, str(tmp_path))
    store.add(bars(spark, *((f"I{n}", day, day, "09:00", 1.0) for n in range(200))).repartition(40), "0")
    assert len(list(tmp_path.glob("minutes/Date=*/batch=0/*.parquet"))) == 1


def test_a_stopped_batch_still_closes_the_day_before(spark, tmp_path, monkeypatch):
    # Made-up bars: the second batch stops after its minutes are written, and is run again.
    store = AlertStore(spark, str(tmp_path))
    store.add(bars(spark, ("A", "2022-12-01", "2022-12-01", "09:00", 1.0)), "0")
    later = bars(spark, ("A", "2022-12-02", "2022-12-02", "09:00", 1.0))
    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(store, "_raise_alerts", Mock(side_effect=InterruptedError))
        store.add(later, "1")
    store.add(later, "1")
    assert found(store) == [("A", "01 09:00", "silent", None)]
