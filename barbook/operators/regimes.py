"""Splits price histories into periods of a steady level.

The logarithms of an instrument's closing prices are cut where that lowers the squared
deviations from the segments' means by more than a penalty per segment. The cheapest
cutting is found exactly by dynamic programming over the last cut. A cut that is already
dearer than the whole optimum up to a later day can never win again and is dropped
(Killick et al., 2012), which keeps long histories near linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barbook.operators.rollup import daily_close

PENALTY = 0.01
REGIMES = "ISIN string, regime int, first_date string, last_date string, n_days bigint, level double"


def cheapest_cuts(values: np.ndarray, penalty: float) -> list[int]:
    """Begins of the segments in the cheapest cutting of ``values``."""
    centred = values - values.mean()
    total, square = np.concatenate(([0.0], np.cumsum(centred))), np.concatenate(([0.0], np.cumsum(centred**2)))
    best, last = np.zeros(len(values) + 1), np.zeros(len(values) + 1, int)
    best[0] = -penalty
    cuts = np.zeros(1, int)
    for end in range(1, len(values) + 1):
        apart = square[end] - square[cuts] - (total[end] - total[cuts]) ** 2 / (end - cuts)
        cost = best[cuts] + np.maximum(apart, 0)
        at = cost.argmin()
        best[end], last[end] = cost[at] + penalty, cuts[at]
        # The small allowance keeps cuts that rounding alone makes dearer.
        cuts = np.append(cuts[cost <= best[end] + 1e-12], end)
    begins, end = [], len(values)
    while end:
        end = int(last[end])
        begins.append(end)
    return begins[::-1]


def price_regimes(bars: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The periods of each instrument: first and last day, days, and geometric mean price.

    Days without a finite closing price above zero are left out. An instrument's
    series has one value a day, so the calendar bounds it.
    """
    close = F.col("closing_price_eur")
    usable = daily_close(bars).where((close > 0) & (close < float("inf")))
    series = usable.groupBy("ISIN").agg(F.array_sort(F.collect_list(F.struct("Date", F.ln(close).alias("log")))).alias("days"))
    series = series.select("ISIN", F.col("days.Date").alias("dates"), F.col("days.log").alias("logs"))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for isin, dates, logs in frame.itertuples(index=False):
                begins = cheapest_cuts(np.asarray(logs, float), penalty)
                for n, (a, b) in enumerate(zip(begins, [*begins[1:], len(logs)])):
                    rows.append((isin, n + 1, dates[a], dates[b - 1], b - a, float(np.exp(np.mean(logs[a:b])))))
            yield pd.DataFrame(rows, columns=["ISIN", "regime", "first_date", "last_date", "n_days", "level"])

    return series.mapInPandas(cut, REGIMES)
