"""When instruments trade: stretches of trading within a day, and which instruments come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barbook.operators.prices import timed_bars
from barbook.sources.bars import normalised_bars

#: log2 of the entries in a day's sketch: up to 16,384 instruments are counted exactly, more to about 1%.
SKETCH_BITS = 14


def trading_stretches(bars: DataFrame, pause: int = 30) -> DataFrame:
    """The stretches in which an instrument trades without a pause of more than ``pause`` minutes.

    One row per stretch, numbered within the instrument-day: first and last bar, bars,
    volume, and the minutes from its last bar to the next stretch of that day, NULL after
    the day's last. Session windows are merged per instrument and day.
    """
    sessions = (
        timed_bars(bars)
        .groupBy("ISIN", "Date", F.session_window("datetime", f"{int(pause)} minutes"))
        .agg(
            F.min("datetime").alias("first_bar"),
            F.max("datetime").alias("last_bar"),
            F.count("*").alias("n_bars"),
            F.coalesce(F.sum("TradedVolume"), F.lit(0).cast("bigint")).alias("volume"),
        )
    )
    day = Window.partitionBy("ISIN", "Date").orderBy("first_bar")
    return sessions.select(
        "ISIN",
        "Date",
        F.row_number().over(day).alias("stretch"),
        "first_bar",
        "last_bar",
        "n_bars",
        "volume",
        F.timestamp_diff("MINUTE", F.col("last_bar"), F.lead("first_bar").over(day)).alias("pause_minutes"),
    )


def day_sketches(bars: DataFrame) -> DataFrame:
    """(Date, instruments): a theta sketch of the instruments with bars on each day. Sketches
    of any days can be united, intersected and subtracted without reading bars again."""
    return normalised_bars(bars).groupBy("Date").agg(F.theta_sketch_agg("ISIN", SKETCH_BITS).alias("instruments"))


def period_changes(days: DataFrame, period: F.Column) -> DataFrame:
    """How many instruments trade in each period, and how many of them stayed, joined and
    left since the period before it, which is unknown for the first. ``days`` has the
    sketches of ``day_sketches``."""
    united = days.groupBy(period.alias("period")).agg(F.theta_union_agg("instruments", SKETCH_BITS).alias("now"))
    # One row per period: the calendar bounds this unpartitioned window.
    both = united.withColumn("before", F.lag("now").over(Window.orderBy("period")))
    size = F.theta_sketch_estimate
    return both.select(
        "period",
        size("now").alias("n_active"),
        size(F.theta_intersection("now", "before")).alias("n_stayed"),
        size(F.theta_difference("now", "before")).alias("n_joined"),
        size(F.theta_difference("before", "now")).alias("n_left"),
    )
