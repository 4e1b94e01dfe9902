"""Properties that hold for any bars: results ignore partitioning, the exact
hash path equals the general roll-up, and splits and scaling keep their laws."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barbook.operators.positions import seeded_split, split_size
from barbook.operators.rollup import fast_rollup_state, finish_rollup, rollup_state
from barbook.operators.sequence import scaled, unscaled
from barbook.sources.bars import normalised_bars

SCHEMA = (
    "ISIN string, Mnemonic string, Date string, Time string, StartPrice double, EndPrice double, "
    "MinPrice double, MaxPrice double, TradedVolume bigint"
)
times = st.sampled_from(["08:00", "08:01", "8:02", "09:30", "12:00", "7:59", "x", "08:00:00", None])
prices = st.one_of(
    st.none(),
    st.sampled_from([1.0, 1.25, 0.1, 0.3, 1e-9, 2.123456789, 5e8, float("nan"), 0.0]),
    st.floats(min_value=-5, max_value=500, allow_nan=False, allow_infinity=False),
)
bar = st.tuples(
    st.sampled_from(["A", "B", "B "]),
    st.none(),
    st.sampled_from(["2022-12-30", "2022-12-31"]),
    times,
    prices,
    prices,
    prices,
    prices,
    st.one_of(st.none(), st.integers(0, 1000)),
)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bar, min_size=1, max_size=40), st.integers(1, 5))
def test_rollup_paths_agree_and_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA)
    n = normalised_bars(df)
    general = sorted(map(tuple, finish_rollup(rollup_state(n)).collect()), key=repr)
    fast = sorted(map(tuple, finish_rollup(fast_rollup_state(normalised_bars(df.repartition(parts)))).collect()), key=repr)
    assert repr(fast) == repr(general)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(1, 200), st.integers(1, 4))
def test_seeded_split_is_exact_and_stable(spark, n, parts):
    df = spark.range(n).selectExpr("CAST(id AS STRING) AS ISIN", "id AS datetime")
    a = {r["ISIN"]: r["split"] for r in seeded_split(df, ["ISIN", "datetime"]).collect()}
    b = {r["ISIN"]: r["split"] for r in seeded_split(df.repartition(parts), ["ISIN", "datetime"]).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == split_size(n, 0.3) == math.ceil(round(0.3 * n, 9))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=30))
def test_inverse_scaling_restores_values(spark, values):
    lo, hi = min(values), max(values)
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = df.select("v", unscaled(scaled(df["v"], lo, hi), lo, hi).alias("r")).collect()
    for r in out:
        assert math.isclose(r["r"], r["v"], rel_tol=1e-9, abs_tol=1e-9 * max(1.0, abs(hi - lo)))
