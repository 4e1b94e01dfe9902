"""Instruments whose daily returns move together.

Returns are packed into blocks of instruments. For two blocks, a few matrix products give
the correlations of all their pairs at once, each over the days that both instruments have,
and only every instrument's best partners leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barbook.operators.rollup import daily_close
from barbook.session import checkpoint_dir
from barbook.sources.bars import normalised_bars

#: Instruments in a block.
BLOCK = 1024
#: Fewest common days of a correlation.
LEAST_DAYS = 20
PARTNERS = "ISIN string, neighbour string, correlation double, n_days bigint"


def daily_returns(bars: DataFrame) -> DataFrame:
    """(ISIN, day, return): close / close on the calendar's previous day - 1, where both
    are finite and above zero. ``day`` counts the days on which anything traded."""
    # One row per trading day: the calendar bounds this unpartitioned window.
    calendar = normalised_bars(bars).select("Date").distinct().withColumn("day", F.row_number().over(Window.orderBy("Date")) - 1)
    close = F.col("closing_price_eur")
    dated = daily_close(bars).where((close > 0) & (close < float("inf"))).join(calendar, "Date")
    history = Window.partitionBy("ISIN").orderBy("day")
    with_previous = dated.select("ISIN", "day", (close / F.lag(close).over(history) - 1).alias("return"), F.lag("day").over(history).alias("previous"))
    return with_previous.where("previous = day - 1").select("ISIN", "day", "return")


def correlations(a: np.ndarray, b: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of every row of ``a`` with every row of ``b`` over the columns
    where neither is NaN, and the number of those. NaN where they are fewer than
    ``least_days`` or where a side doesn't vary."""

    def scaled(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Each row's own mean and spread are taken out first, so that sums stay exact.
        known = ~np.isnan(rows)
        n = np.maximum(known.sum(1, keepdims=True), 1)
        centred = np.where(known, rows - np.where(known, rows, 0).sum(1, keepdims=True) / n, 0)
        spread = np.sqrt((centred**2).sum(1, keepdims=True) / n)
        return centred / np.where(spread > 0, spread, 1), known.astype(float)

    (x, m), (y, k) = scaled(a), scaled(b)
    n, sum_x, sum_y = m @ k.T, x @ k.T, m @ y.T
    var_x, var_y = n * (x**2 @ k.T) - sum_x**2, n * (m @ (y**2).T) - sum_y**2
    with np.errstate(all="ignore"):
        found = np.clip((n * (x @ y.T) - sum_x * sum_y) / np.sqrt(var_x * var_y), -1, 1)
    varies = lambda rows: np.array([len(np.unique(r[~np.isnan(r)])) > 1 for r in rows], bool)
    found[(n < least_days) | ~varies(a)[:, None] | ~varies(b)] = np.nan
    # Where rounding could hide that a side is constant on the common days, compare its values.
    for i, j in zip(*np.nonzero(~np.isnan(found) & (np.minimum(var_x, var_y) <= 1e-6 * n * n))):
        both = ~np.isnan(a[i]) & ~np.isnan(b[j])
        p, q = a[i, both], b[j, both]
        constant = np.ptp(p) == 0 or np.ptp(q) == 0
        found[i, j] = np.nan if constant else np.corrcoef(p, q)[0, 1]
    return found, n.astype(np.int64)


def _best(names: np.ndarray, partners: np.ndarray, found: np.ndarray, n: np.ndarray, k: int) -> pd.DataFrame:
    """Each row's k highest correlations; ``partners`` are in text order, which ties follow."""
    order = np.argsort(np.where(np.isnan(found), np.inf, -found), axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(names)), order.shape[1])
    told = pd.DataFrame({"ISIN": names[row], "neighbour": partners[order.ravel()], "correlation": found[row, order.ravel()], "n_days": n[row, order.ravel()]})
    return told[told["correlation"].notna()]


def similar_instruments(bars: DataFrame, k: int = 10, least_days: int = LEAST_DAYS, block: int = BLOCK) -> DataFrame:
    """(ISIN, place, neighbour, correlation, n_days): each instrument's ``k`` highest correlations.

    A pair needs ``least_days`` common days, and both sides must vary on them. Every two
    blocks meet in one task. The instruments are far fewer than the bars, and their
    number alone decides the work.
    """
    series = daily_returns(bars).groupBy("ISIN").agg(F.collect_list("day").alias("days"), F.collect_list("return").alias("returns"))
    # Stored once, since the number of blocks follows from the number of instruments.
    checkpoint_dir(bars.sparkSession)
    series = series.where(F.size("days") >= least_days).checkpoint()
    blocks = -(-series.count() // block) or 1
    packed = series.groupBy(F.pmod(F.xxhash64("ISIN"), F.lit(blocks)).alias("block")).agg(F.sort_array(F.collect_list(F.struct("ISIN", "days", "returns"))).alias("rows"))
    left = packed.select(F.col("block").alias("from_block"), F.col("rows").alias("own"), F.explode(F.expr(f"sequence(block, {blocks - 1}L)")).alias("block"))
    pairs = left.repartition(min(blocks * (blocks + 1) // 2, 10_000), "from_block", "block").join(packed, "block").select("own", "rows", (F.col("from_block") == F.col("block")).alias("same"))

    def unpacked(rows: list) -> tuple[np.ndarray, np.ndarray]:
        values = np.full((len(rows), 1 + max(max(r["days"]) for r in rows)), np.nan)
        for n, r in enumerate(rows):
            values[n, r["days"]] = r["returns"]
        return np.array([r["ISIN"] for r in rows], object), values

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for own, rows, same in frame.itertuples(index=False):
                (names, a), (partners, b) = unpacked(own), unpacked(rows)
                width = min(a.shape[1], b.shape[1])
                found, n = correlations(a[:, :width], b[:, :width], least_days)
                if same:
                    np.fill_diagonal(found, np.nan)
                else:
                    yield _best(partners, names, found.T, n.T, k)
                yield _best(names, partners, found, n, k)

    place = F.row_number().over(Window.partitionBy("ISIN").orderBy(F.desc("correlation"), "neighbour"))
    best = pairs.mapInPandas(compared, PARTNERS).withColumn("place", place).where(F.col("place") <= k)
    return best.select("ISIN", "place", "neighbour", "correlation", "n_days")
