"""Price series operators against SQL over the tables and against plain Python on made-up bars."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barbook.operators import distributions, patterns, prices, regimes, similarity
from barbook.plans import prices as jobs
from barbook.plans import report
from barbook.sources.bars import BAR_TYPES
from tests.oracle import assert_same

SCHEMA = ", ".join(f"{c} {t}" for c, t in BAR_TYPES.items())


def bar(isin, date, time, end, volume=1):
    return (isin, "ABC", date, time, end, end, end, end, volume)


@pytest.mark.parametrize("job, sql", [(jobs.price_asof, jobs.PRICE_ASOF_SQL), (jobs.minute_grid, jobs.MINUTE_GRID_SQL), (jobs.trading_gaps, jobs.TRADING_GAPS_SQL), (jobs.active_instruments, jobs.ACTIVE_INSTRUMENTS_SQL), (jobs.price_reversals, jobs.PRICE_REVERSALS_SQL), (report.report_day_rates, report.REPORT_DAY_RATES_SQL)])
@pytest.mark.parametrize("size", ["sf0001", "odd"])
def test_equals_sql(spark, request, job, sql, size):
    folder = request.getfixturevalue(size)
    assert_same(job(spark, folder), folder, sql)


def test_asof_join_finds_the_last_quote(spark):
    draw = random.Random(3)
    at = lambda: dt.datetime(2022, 12, 1) + dt.timedelta(minutes=draw.randrange(60 * 24 * 9))
    quotes = [(draw.choice("abc"), at(), draw.choice([None, 1.0, 2.0, 3.0])) for _ in range(150)] + [(None, at(), 1.0), ("a", None, 1.0)]
    asks = [(draw.choice("abcd"), at(), n) for n in range(300)] + [("a", quotes[0][1], -1), (None, at(), -2), ("a", None, -3)]
    known = defaultdict(dict)
    for key, when, value in quotes:
        if None not in (key, when, value):
            known[key][when] = min(value, known[key].get(when, value))

    def last(key, when):
        times = sorted(known[key]) if key and when else []
        n = bisect.bisect_right(times, when) if times else 0
        return (times[n - 1], known[key][times[n - 1]]) if n else (None, None)

    told = prices.asof_join(spark.createDataFrame(asks, "k string, t timestamp_ntz, n int"), spark.createDataFrame(quotes, "k string, q timestamp_ntz, v double"), "k", "t", "q", "v")
    assert sorted(map(tuple, told.collect()), key=lambda r: r[2]) == sorted(((*a, *last(a[0], a[1])) for a in asks), key=lambda r: r[2])


def test_a_heavy_instrument_is_spread_over_its_days(spark):
    rows = [bar("A", f"2022-11-{d:02d}", f"{8 + h:02d}:15", 1.0 + d) for d in range(1, 29) for h in range(9)]
    bars = spark.createDataFrame(rows, SCHEMA)
    found = prices.price_before(bars).withColumn("part", F.spark_partition_id())
    # Partitions may be joined again when they are small, so look at how rows are dealt.
    assert "hashpartitioning(_by" in found._jdf.queryExecution().toString() and "_day" in found._jdf.queryExecution().toString()
    assert found.where("past_price IS NULL").count() == 1


def test_distributions_keep_their_error_and_merge_any_days(spark, sf001, tmp_path):
    draw = np.random.default_rng(1)
    values = {"A": draw.lognormal(size=40_000).round(3), "B": np.array([5.0]), "C": np.repeat([1.0, 2.0], [9_000, 1_000])}
    rows = [bar(k, f"2022-12-{1 + n % 20:02d}", "09:00", float(v)) for k, vs in values.items() for n, v in enumerate(vs)]
    rows += [bar("D", "2022-12-01", "09:00", None), bar("D", "2022-12-01", "09:00", float("nan"))]
    bars = spark.createDataFrame(rows, SCHEMA).repartition(6)
    distributions.store_summaries(bars, f"{tmp_path}/days")
    whole = distributions.period_distributions(distributions.read_summaries(spark, f"{tmp_path}/days")).collect()
    assert {r["ISIN"]: r["n"] for r in whole} == {k: len(v) for k, v in values.items()}
    for r in whole:
        v = values[r["ISIN"]]
        assert (r["min_price"], r["max_price"]) == (v.min(), v.max())
        for name, q in distributions.QUANTILES.items():
            assert r[name] in v and (v <= r[name]).mean() >= q - 0.01 and (v >= r[name]).mean() >= 1 - q - 0.01
    week = distributions.period_distributions(distributions.read_summaries(spark, f"{tmp_path}/days", "2022-12-03", "2022-12-09")).where("ISIN = 'A'").first()
    part = values["A"][[2 <= n % 20 <= 8 for n in range(len(values["A"]))]]
    assert week["n"] == len(part) and abs((part <= week["p50"]).mean() - 0.5) <= 0.01


def cutting_cost(values, begins, penalty):
    ends = [*begins[1:], len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(begins, ends))


def test_regimes_are_the_cheapest_cutting():
    draw = np.random.default_rng(5)
    for n in [1, 2, 3, *range(5, 60, 6)]:
        values = np.repeat(draw.normal(size=n), draw.integers(1, 9, n))[:n] * 0.1 + draw.normal(size=n) * 0.03
        cheapest = np.zeros(n + 1)
        for end in range(1, n + 1):
            cheapest[end] = min(cheapest[k] + cutting_cost(values[k:end], [0], 0.01) for k in range(end))
        begins = regimes.cheapest_cuts(values, 0.01)
        assert begins[0] == 0 and cutting_cost(values, begins, 0.01) == pytest.approx(cheapest[-1], abs=1e-9)


def test_regimes_of_bars(spark):
    rows = [bar("A", f"2022-11-{d:02d}", "09:00", 10.0 if d < 11 else 20.0) for d in range(1, 21)]
    rows += [bar("A", "2022-11-21", "09:00", 0.0), bar("B", "2022-11-01", "09:00", None), bar("C", "2022-11-05", "10:00", 7.0)]
    told = [(*r[:5], round(r[5], 9)) for r in regimes.price_regimes(spark.createDataFrame(rows, SCHEMA)).orderBy("ISIN", "regime").collect()]
    assert told == [("A", 1, "2022-11-01", "2022-11-10", 10, 10.0), ("A", 2, "2022-11-11", "2022-11-20", 10, 20.0), ("C", 1, "2022-11-05", "2022-11-05", 1, 7.0)]


@pytest.mark.parametrize("block", [7, 1024])
def test_similar_instruments_equal_brute_force(spark, block):
    draw = np.random.default_rng(9)
    days = [f"2022-{10 + n // 28}-{1 + n % 28:02d}" for n in range(50)]
    market = draw.normal(size=50) * 0.02
    closes = {f"I{n:02d}": 50 * np.exp(np.cumsum(market * draw.uniform(-1, 2) + draw.normal(size=50) * 0.01)) for n in range(24)}
    closes["SAME"], closes["TWIN"], closes["FLAT"] = closes["I03"] * 2, closes["I03"], np.full(50, 3.0)
    gone = {k: set(draw.integers(0, 50, draw.integers(0, 14)).tolist()) for k in closes}
    gone["FEW"], closes["FEW"] = set(range(25)), closes["I01"]
    gone["TWIN"] = gone["I03"]
    rows = [bar(k, days[n], "09:00", float(v)) for k, vs in closes.items() for n, v in enumerate(vs) if n not in gone[k]]
    bars = spark.createDataFrame(rows + [bar("ZERO", d, "09:00", 0.0) for d in days], SCHEMA)

    returns = {k: {n: vs[n] / vs[n - 1] - 1 for n in range(1, 50) if not {n, n - 1} & gone[k]} for k, vs in closes.items()}
    want = {}
    for a, x in returns.items():
        for b, y in returns.items():
            common = sorted(x.keys() & y.keys())
            if a != b and len(common) >= 20 and len({x[n] for n in common}) > 1 and len({y[n] for n in common}) > 1:
                want[a, b] = (np.corrcoef([x[n] for n in common], [y[n] for n in common])[0, 1], len(common))
    told = similarity.similar_instruments(bars, block=block).collect()
    for isin in closes:
        own = sorted((r for r in told if r["ISIN"] == isin), key=lambda r: r["place"])
        best = sorted((-c for (a, _), (c, _) in want.items() if a == isin))[:10]
        assert [r["place"] for r in own] == list(range(1, len(best) + 1))
        assert [r["correlation"] for r in own] == pytest.approx([-c for c in best], abs=1e-9)
        for r in own:
            assert want[isin, r["neighbour"]] == (pytest.approx(r["correlation"], abs=1e-9), r["n_days"])
    assert not any("FLAT" in (r["ISIN"], r["neighbour"]) or "ZERO" in (r["ISIN"], r["neighbour"]) for r in told)


def test_constant_returns_have_no_correlation():
    a = np.array([[0.1, 0.1, 0.1, np.nan], [0.1, 0.2, 0.3, 0.4]])
    found, n = similarity.correlations(a, np.array([[1.0, 2.0, 4.0, 9.0]]), 3)
    assert math.isnan(found[0, 0]) and found[1, 0] == pytest.approx(np.corrcoef(a[1], [1, 2, 4, 9])[0, 1]) and n.tolist() == [[3], [4]]


def test_patterns_match_as_regular_expressions_do(spark):
    draw = random.Random(4)
    series = {key: "".join(draw.choice("ab-") for _ in range(draw.randrange(40))) for key in "ABCDEFGH"} | {"X": "aaaa", "Y": "abab", "Z": "b"}
    rows = [(key, n, None if code == "-" else code) for key, codes in series.items() for n, code in enumerate(codes)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "a"), ("A", None, "a")], "k string, n long, code string")
    wanted = {"run": "a{2,}", "pair": "ab", "gap": "a-+b|b$", "none": "x", "empty": "a*"}
    found = patterns.find_patterns(table, "k", "n", F.col("code"), wanted).collect()
    told = sorted((r["k"], r["pattern"], r["first"]["n"], r["last"]["n"], r["n_rows"]) for r in found)
    assert told == sorted((k, name, m.start(), m.end() - 1, len(m[0])) for k, codes in series.items() for name, p in wanted.items() for m in re.finditer(p, codes) if m[0])
