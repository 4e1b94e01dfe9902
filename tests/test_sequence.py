"""Series, split, scaling and window queries against their reference SQL."""

from __future__ import annotations

import math

import pytest

from barbook.operators import sequence as ops
from barbook.plans import sequence as plans
from tests.oracle import assert_same, rows_of_sql

CASES = [
    ("series_positions", plans.series_positions, plans.SERIES_POSITIONS_SQL),
    ("series_projection", plans.series_projection, plans.SERIES_PROJECTION_SQL),
    ("split_point", plans.split_point, plans.SPLIT_POINT_SQL),
    ("ordered_split", plans.ordered_split, plans.ORDERED_SPLIT_SQL),
    ("minmax_scale", plans.minmax_scale, plans.MINMAX_SCALE_SQL),
    ("inverse_scale", plans.inverse_scale, plans.INVERSE_SCALE_SQL),
    ("train_windows", plans.train_windows, plans.TRAIN_WINDOWS_SQL),
    ("test_windows", plans.test_windows, plans.TEST_WINDOWS_SQL),
    ("window_tensors", plans.window_tensors, plans.WINDOW_TENSORS_SQL),
    ("per_instrument_windows", plans.per_instrument_windows, plans.PER_INSTRUMENT_WINDOWS_SQL),
    ("seeded_split", plans.seeded_split, plans.SEEDED_SPLIT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


def test_previous_value_baseline_close_to_sql(spark, sf001):
    got = plans.previous_value_baseline(spark, sf001).first()
    _, want = rows_of_sql(sf001, plans.PREVIOUS_VALUE_BASELINE_SQL)
    (n, rmse, r2), = want
    assert got["n_test"] == n
    assert math.isclose(got["rmse"], rmse, rel_tol=1e-9)
    assert math.isclose(got["r2"], r2, rel_tol=1e-9)


def test_windows_cross_block_boundaries(spark):
    # A small made-up series numbered 0..39, with blocks of 10 rows.
    rows = [(i, "A", None, float(i)) for i in range(40)]
    series = spark.createDataFrame(rows, "pos bigint, ISIN string, datetime timestamp_ntz, v double")
    got = ops.look_back_windows(series, "v", width=7, block_rows=10, keep=["pos", "v"])
    out = {r["pos"]: r["x"] for r in got.collect()}
    assert sorted(out) == list(range(7, 40))
    for i, x in out.items():
        assert x == [float(j) for j in range(i - 7, i)]


def test_dense_positions_are_dense_and_ordered(spark):
    from barbook.operators.positions import dense_positions

    df = spark.range(0, 5000).selectExpr("CAST((id * 7919) % 5000 AS BIGINT) AS k")
    got = dense_positions(df, ["k"], num_partitions=7).collect()
    assert sorted((r["pos"], r["k"]) for r in got) == [(i, i) for i in range(5000)]


def test_split_sizes_are_exact():
    from barbook.operators.positions import split_size

    assert split_size(35, 0.8) == 28
    assert split_size(10, 0.8) == 8
    assert split_size(0, 0.8) == 0
    assert split_size(10, 0.3) == 3


def test_only_training_windows_need_nine_rows(spark):
    rows = [(i, "A", None, float(i)) for i in range(8)]
    series = spark.createDataFrame(rows, "pos bigint, ISIN string, datetime timestamp_ntz, EndPrice_eur double")
    stats = ops.series_stats(series)
    with pytest.raises(ops.SeriesTooShort):
        ops.require_training_window(stats)
    assert [(r["pos"], r["split"], r["y"]) for r in ops.windows(series, stats).collect()] == [(7, "test", 7.0)]
