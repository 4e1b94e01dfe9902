"""Report queries against their reference SQL, on the sample and odd tables."""

from __future__ import annotations

import pytest

from barbook.plans import report as plans
from tests.oracle import assert_same

CASES = [
    ("bar_projection", plans.bar_projection, plans.BAR_PROJECTION_SQL),
    ("bar_timestamps", plans.bar_timestamps, plans.BAR_TIMESTAMPS_SQL),
    ("scan_day", plans.scan_day, plans.SCAN_DAY_SQL),
    ("scan_since", plans.scan_since, plans.SCAN_SINCE_SQL),
    ("daily_rollup", plans.daily_rollup, plans.DAILY_ROLLUP_SQL),
    ("first_bar_time", plans.first_bar_time, plans.FIRST_BAR_TIME_SQL),
    ("daily_open", plans.daily_open, plans.DAILY_OPEN_SQL),
    ("daily_close", plans.daily_close, plans.DAILY_CLOSE_SQL),
    ("daily_low_high", plans.daily_low_high, plans.DAILY_LOW_HIGH_SQL),
    ("daily_volume", plans.daily_volume, plans.DAILY_VOLUME_SQL),
    ("daily_min_start_end", plans.daily_min_start_end, plans.DAILY_MIN_START_END_SQL),
    ("bar_open_close", plans.bar_open_close, plans.BAR_OPEN_CLOSE_SQL),
    ("time_of_day_filter", plans.time_of_day_filter, plans.TIME_OF_DAY_FILTER_SQL),
    ("drop_incomplete", plans.drop_incomplete, plans.DROP_INCOMPLETE_SQL),
    ("price_dispersion", plans.price_dispersion, plans.PRICE_DISPERSION_SQL),
    ("currency_conversion", plans.currency_conversion, plans.CURRENCY_CONVERSION_SQL),
    ("daily_report", plans.daily_report, plans.DAILY_REPORT_SQL),
    ("timestamp_range", plans.timestamp_range, plans.TIMESTAMP_RANGE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_sample(spark, sf001, name, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, fn, sql):
    assert_same(fn(spark, odd), odd, sql)
