"""Hand-worked report cases: order, the first-bar rule, missing values and ties."""

from __future__ import annotations

import datetime as dt
import math

from barbook.operators.report import daily_report
from barbook.operators.rollup import bar_open_close, daily_rollup

# Made-up bars for the test, one instrument per rule.
BARS = [
    ("A", "AA", "2022-12-31", "09:00", 11.0, 9.0, 8.0, 12.0, 200),
    ("A", "AA", "2022-12-31", "08:00", 12.0, 11.0, 10.0, 13.0, 100),
    ("A", "AA", "2022-12-31", "16:00", 10.0, 14.0, 9.5, 15.0, 300),
    ("A", "AA", "2022-12-30", "10:00", 7.0, 7.0, 7.0, 7.0, 50),
    ("B", "BB", "2022-12-31", "07:59", 5.0, 5.0, 5.0, 5.0, 10),
    ("B", "BB", "2022-12-31", "09:00", 6.0, 6.0, 6.0, 6.0, 10),
    ("C", "CC", "2022-12-31", "12:00", 20.0, 22.0, 19.0, 23.0, 10),
    ("D", "DD", "2022-12-31", "12:01", 20.0, 22.0, 19.0, 23.0, 10),
    ("E", "EE", "2022-12-31", "08:30", None, 5.0, 4.0, 6.0, None),
    ("E", "EE", "2022-12-31", "08:31", 6.0, None, 5.0, 7.0, None),
    ("F", "FF", "2022-12-31", "09:00", 3.0, None, 2.0, 4.0, 10),
    (None, "XX", "2022-12-31", "09:00", 1.0, 1.0, 1.0, 1.0, 10),
    ("G", None, "2022-12-31", "10:00", 32.0, 33.0, 31.0, 34.0, 5),
    ("G", None, "2022-12-31", "10:00", 30.0, 31.0, 29.0, 32.0, 5),
    ("H", "HH", "2022-12-31", "9:15", float("nan"), 3.0, 2.0, 4.0, 1),
    ("H", "HH", "2022-12-31", "9:16", 2.5, 3.5, 2.0, 4.0, 1),
    ("H ", "HH", "2022-12-31", "10:00", 1.0, 1.0, 1.0, 1.0, 1),
]
SCHEMA = (
    "ISIN string, Mnemonic string, Date string, Time string, StartPrice double, EndPrice double, "
    "MinPrice double, MaxPrice double, TradedVolume bigint"
)
R2 = math.sqrt(2)
EXPECTED = {
    ("A", dt.datetime(2022, 12, 30, 10, 0)): (7, 7, 7, 7, 50, 7, 7, 0.0, 134.4),
    ("A", dt.datetime(2022, 12, 31, 8, 0)): (12, 14, 8, 15, 600, 10, 9, 1 / R2, 172.8),
    ("C", dt.datetime(2022, 12, 31, 12, 0)): (20, 22, 19, 23, 10, 20, 22, 2 / R2, 422.4),
    ("E", dt.datetime(2022, 12, 31, 8, 30)): (6, 5, 4, 7, 0, 6, 5, 1 / R2, 96.0),
    # Bars sharing a minute: the lowest price opens and closes.
    ("G", dt.datetime(2022, 12, 31, 10, 0)): (30, 31, 29, 34, 10, 30, 31, 1 / R2, 595.2),
    # 9:15 is padded to 09:15; a NaN start price counts as missing.
    ("H", dt.datetime(2022, 12, 31, 9, 15)): (2.5, 3.5, 2, 4, 2, 2.5, 3, 0.5 / R2, 57.6),
    # A trailing space makes another instrument.
    ("H ", dt.datetime(2022, 12, 31, 10, 0)): (1, 1, 1, 1, 1, 1, 1, 0.0, 19.2),
}


def test_report_edge_cases(spark):
    bars = spark.createDataFrame(BARS, SCHEMA).repartition(3)
    got = {(r["ISIN"], r["datetime"]): tuple(r)[2:] for r in daily_report(bars).collect()}
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        for g, w in zip(got[key], want):
            assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-12), (key, got[key], want)


def test_rollup_keeps_days_the_report_drops(spark):
    bars = spark.createDataFrame(BARS, SCHEMA)
    rows = {(r["ISIN"], r["Date"]): r for r in daily_rollup(bars).collect()}
    assert rows[("B", "2022-12-31")]["Time"] == "07:59"
    assert rows[("D", "2022-12-31")]["Time"] == "12:01"
    assert rows[("F", "2022-12-31")]["closing_price_eur"] is None
    assert rows[("H", "2022-12-31")]["Time"] == "09:15"
    assert all(k[0] is not None for k in rows)


def test_open_close_on_every_bar_agree_with_rollup(spark):
    bars = spark.createDataFrame(BARS, SCHEMA)
    rollup = {(r["ISIN"], r["Date"]): (r["opening_price_eur"], r["closing_price_eur"]) for r in daily_rollup(bars).collect()}
    for r in bar_open_close(bars).collect():
        assert (r["opening_price"], r["closing_price"]) == rollup[(r["ISIN"], r["Date"])]


def test_fast_rollup_equals_general_rollup_on_odd_values(spark):
    from barbook.operators.rollup import fast_rollup_state, finish_rollup, rollup_state
    from barbook.sources.bars import normalised_bars

    # Made-up bars: ordinary ones next to times that are not HH:mm and prices
    # without an exact 18-decimal form, on the same instrument-days.
    rows = []
    odd_times = ["08:00", "8:05", "ab:cd", "", "08:00:30", "23:59", "99:99", "7:5"]
    odd_prices = [1.5, 1.5, 1e-9, 3e-19, 1e15, -2.25, 0.1 + 0.2, 7.0, None, 123456.789, 99999999.9999]
    for i in range(400):
        isin = f"I{i % 7}"
        date = f"2022-12-{30 + i % 2}"
        t = odd_times[i % len(odd_times)]
        sp = odd_prices[i % len(odd_prices)]
        ep = odd_prices[(i * 3 + 1) % len(odd_prices)]
        rows.append((isin, None, date, t, sp, ep, 1.0, 2.0, i))
    bars = spark.createDataFrame(rows, SCHEMA).repartition(4)
    n = normalised_bars(bars)
    fast = {(r["ISIN"], r["Date"]): tuple(r) for r in finish_rollup(fast_rollup_state(n)).collect()}
    general = {(r["ISIN"], r["Date"]): tuple(r) for r in finish_rollup(rollup_state(n)).collect()}
    assert fast == general


def test_rollup_hash_aggregates_ordinary_bars(spark, sf0001):
    import os

    from barbook.operators.rollup import daily_rollup

    bars = spark.read.parquet(os.path.join(sf0001, "price_bars.parquet"))
    plan = daily_rollup(bars)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
