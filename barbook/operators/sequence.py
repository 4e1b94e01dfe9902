"""The ordered price series the sequence model learns from, and its windows.

The series is the report in report order (ISIN in binary text order, then
datetime) with an explicit 0-based position ``pos``. With a single day of
input, consecutive rows are different instruments; ``per_instrument_windows``
gives real per-instrument series instead.

Scaling is min-max to [0, 1] with statistics fitted on all rows (test rows
included), a constant series scaling to 0. The ordered split puts the first
``T = ceil(0.8 n)`` rows in training. A window at position ``i`` holds the
scaled values at ``i-7 … i-1``; training windows (``7 <= i < T``) are labelled
with the scaled value at ``i``, test windows (``T <= i < n``) with the
unscaled value, and test windows reach back into training rows.

Windows are built per block of ``block_rows`` positions: each block also gets
copies of the previous block's last ``width`` rows, so the look-back never
needs rows from another block and no window partition grows with the data.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barbook.operators.positions import dense_positions, split_size

LOOK_BACK = 7
TRAIN_SHARE = 0.8
SERIES_ORDER = ["ISIN", "datetime"]
BLOCK_ROWS = 1 << 16


class SeriesTooShort(ValueError):
    """The series has too few rows for one training window."""


def ceil_share(n: Column, share: float) -> Column:
    """``ceil(share * n)`` in exact decimal arithmetic."""
    return F.ceil(n * F.lit(Decimal(str(share)))).cast("bigint")


def series_positions(report: DataFrame, value_col: str = "EndPrice_eur") -> DataFrame:
    """Report rows numbered in report order: pos, ISIN, datetime, value."""
    return dense_positions(report.select(*SERIES_ORDER, value_col), SERIES_ORDER).select(
        "pos", *SERIES_ORDER, value_col
    )


def series_stats(series: DataFrame, value_col: str = "EndPrice_eur", share: float = TRAIN_SHARE) -> dict:
    """Row count, split point and min-max statistics of a series: one small
    aggregate whose single row is returned to the driver."""
    row = series.agg(
        F.count(F.lit(1)).alias("n"), F.min(value_col).alias("lo"), F.max(value_col).alias("hi")
    ).first()
    n = int(row["n"])
    return {"n": n, "T": split_size(n, share), "lo": row["lo"], "hi": row["hi"]}


def scaled(v: Column, lo: float, hi: float) -> Column:
    """``(v - lo) / (hi - lo)``, or 0 when the series is constant."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (v - F.lit(lo)) / (F.lit(hi) - F.lit(lo))


def span_of(lo: float, hi: float) -> float:
    return 1.0 if lo is None or hi is None or hi == lo else hi - lo


def unscaled(s: Column, lo: float, hi: float) -> Column:
    """Map a scaled value back to price units: ``s * span + lo``."""
    return s * F.lit(span_of(lo, hi)) + F.lit(lo)


def ordered_split(series: DataFrame, T: int) -> DataFrame:
    """Label the first ``T`` positions train and the rest test."""
    return series.withColumn("split", F.when(F.col("pos") < T, "train").otherwise("test"))


def minmax_scale(series: DataFrame, stats: dict, value_col: str = "EndPrice_eur") -> DataFrame:
    """Series with its scaled value and the fitted statistics."""
    return series.select(
        "pos",
        value_col,
        scaled(F.col(value_col), stats["lo"], stats["hi"]).alias("scaled"),
        F.lit(stats["lo"]).cast("double").alias("lo"),
        F.lit(stats["hi"]).cast("double").alias("hi"),
    )


def look_back_windows(
    series: DataFrame,
    value_col: str,
    width: int = LOOK_BACK,
    block_rows: int = BLOCK_ROWS,
    keep: list[str] | None = None,
) -> DataFrame:
    """For every position with ``width`` predecessors: ``x`` = the values at
    ``pos-width … pos-1``, oldest first, next to the row's own columns."""
    if block_rows < width:
        raise ValueError("block_rows must be at least the window width")
    cols = keep if keep is not None else series.columns
    blocked = series.withColumn("_blk", F.floor(F.col("pos") / block_rows)).withColumn(
        "_halo", F.lit(False)
    )
    halo = (
        blocked.where(F.col("pos") % block_rows >= block_rows - width)
        .withColumn("_blk", F.col("_blk") + 1)
        .withColumn("_halo", F.lit(True))
    )
    order = Window.partitionBy("_blk").orderBy("pos")
    lags = [F.lag(F.col(value_col), k).over(order) for k in range(width, 0, -1)]
    return (
        blocked.unionByName(halo)
        .select(*cols, "_halo", F.array(*lags).alias("x"), lags[0].alias("_oldest"))
        .where(~F.col("_halo") & F.col("_oldest").isNotNull() & (F.col("pos") >= width))
        .select(*cols, "x")
    )


def require_training_window(stats: dict) -> None:
    """Raise ``SeriesTooShort`` if a series has no training window."""
    if stats["n"] < LOOK_BACK + 2:
        raise SeriesTooShort(
            f"the series has {stats['n']} rows; at least {LOOK_BACK + 2} are needed "
            "for one training window"
        )


def windows(series: DataFrame, stats: dict, value_col: str = "EndPrice_eur", **kw) -> DataFrame:
    """All windows with ``split``: train windows carry the scaled label, test
    windows the unscaled one. Columns: pos, ISIN, datetime, split, x, y. A series
    may be too short for one or both kinds; see ``require_training_window``."""
    lo, hi, T = stats["lo"], stats["hi"], stats["T"]
    s = series.withColumn("_s", scaled(F.col(value_col), lo, hi))
    win = look_back_windows(s, "_s", keep=["pos", "ISIN", "datetime", "_s", value_col], **kw)
    is_train = F.col("pos") < T
    return win.select(
        "pos",
        "ISIN",
        "datetime",
        F.when(is_train, "train").otherwise("test").alias("split"),
        "x",
        F.when(is_train, F.col("_s")).otherwise(F.col(value_col)).alias("y"),
    )


def window_tensors(wins: DataFrame) -> DataFrame:
    """Windows shaped for the model: ``x`` as ``width`` one-element arrays."""
    return wins.select("pos", "split", F.transform("x", lambda e: F.array(e)).alias("x"), "y")


def previous_value_scores(series: DataFrame, T: int, value_col: str = "EndPrice_eur") -> DataFrame:
    """Test rows of the series with the naive prediction: the previous value."""
    prev = look_back_windows(series, value_col, width=1, keep=["pos", value_col])
    return prev.where(F.col("pos") >= max(T, LOOK_BACK)).select(
        "pos", F.col(value_col).alias("y"), F.col("x")[0].alias("prediction")
    )


def forecast_metrics(scores: DataFrame, label: str = "y", prediction: str = "prediction") -> DataFrame:
    """One row: ``n_test``, ``rmse`` and ``r2`` (NULL when all labels are equal
    or there are no rows). Sums are computed as one distributed aggregate."""
    err = F.col(label) - F.col(prediction)
    agg = scores.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(err * err).alias("sse"),
        F.avg(F.col(label)).alias("mean_y"),
        F.var_pop(F.col(label)).alias("var_y"),
    )
    sst = F.col("var_y") * F.col("n_test")
    return agg.select(
        F.col("n_test").cast("bigint").alias("n_test"),
        F.sqrt(F.col("sse") / F.col("n_test")).alias("rmse"),
        F.when(sst > 0, 1 - F.col("sse") / sst).alias("r2"),
    )


def instrument_windows(report: DataFrame, value_col: str = "EndPrice_eur", share: float = TRAIN_SHARE) -> DataFrame:
    """Every report row placed in its own instrument's series of report days.

    Rows are ordered by datetime and numbered ``k``; ``m``, ``lo`` and ``hi`` are the
    instrument's row count and value range, ``v`` and ``s`` the row's value and scaled
    value, ``split`` its side of the instrument's own ordered split. ``x`` holds the scaled
    values of the seven days before the row and ``latest`` those of the seven days up to
    it, oldest first; either has nulls where the series is too short. An instrument has one
    report row per trading day, so its window partition is bounded by the calendar, not by
    the volume of bars."""
    by_isin = Window.partitionBy("ISIN")
    ordered = by_isin.orderBy("datetime")
    v = F.col(value_col)
    base = report.select(
        "ISIN",
        "datetime",
        v.alias("v"),
        (F.row_number().over(ordered) - 1).cast("bigint").alias("k"),
        F.count(F.lit(1)).over(by_isin).alias("m"),
        F.min(v).over(by_isin).alias("lo"),
        F.max(v).over(by_isin).alias("hi"),
    )
    s = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(
        (F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    )
    is_train = F.col("k") < ceil_share(F.col("m"), share)
    lags = [F.lag("s", j).over(Window.partitionBy("ISIN").orderBy("k")) for j in range(LOOK_BACK, 0, -1)]
    return base.withColumn("s", s).select(
        "*",
        F.when(is_train, "train").otherwise("test").alias("split"),
        F.array(*lags).alias("x"),
        F.array(*lags[1:], F.col("s")).alias("latest"),
    )


def per_instrument_windows(report: DataFrame, value_col: str = "EndPrice_eur", share: float = TRAIN_SHARE) -> DataFrame:
    """Look-back windows inside each instrument's own series of report days: train
    windows carry the scaled label, test windows the unscaled one."""
    y = F.when(F.col("split") == "train", F.col("s")).otherwise(F.col("v"))
    wins = instrument_windows(report, value_col, share).where(F.col("k") >= LOOK_BACK)
    return wins.select("ISIN", "k", "datetime", "split", "x", y.alias("y"))
