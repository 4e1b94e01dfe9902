"""Prices over time: the price known at an earlier moment, and gapless minute series.

Both work per instrument and day, so a heavily traded instrument is spread over as many
tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barbook.functions import bar_datetime, is_calendar_date
from barbook.sources.bars import normalised_bars

MINUTE_PATTERN = "^([01][0-9]|2[0-3]):[0-5][0-9]$"


def timed_bars(bars: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Normalised bars with a valid Date and Time: ISIN, Date, datetime, EndPrice,
    TradedVolume and the ``extra`` columns."""
    valid = is_calendar_date("Date") & F.col("Time").rlike(MINUTE_PATTERN)
    return normalised_bars(bars, extra).where(valid).select(
        "ISIN", "Date", bar_datetime("Date", "Time").alias("datetime"), "EndPrice", "TradedVolume", *extra
    )


def asof_join(asks: DataFrame, quotes: DataFrame, by: str, at: str, quoted_at: str, value: str) -> DataFrame:
    """Each row of ``asks`` with ``quoted_at`` and ``value`` of the latest quote of the
    same ``by`` at or before its timestamp ``at``; both NULL if there is none.

    Of several quotes at one time the lowest value counts; quotes without a time or
    value don't exist. No row is lost or repeated, and a row whose ``by`` or ``at`` is
    NULL finds nothing. Both sides are merged day by day, each in order of time. A day
    begins with the last quote of the days before it, taken from one row per key and
    day, so no task ever holds more than a single day of a key.
    """
    quote = F.struct(F.col(quoted_at), F.col(value))
    known = (
        quotes.where(F.col(by).isNotNull() & F.col(quoted_at).isNotNull() & F.col(value).isNotNull())
        .groupBy(by, quoted_at)
        .agg(F.min(value).alias(value))
        .select(F.col(by).alias("_by"), F.to_date(quoted_at).alias("_day"), F.col(quoted_at).alias("_at"), quote.alias("_quote"))
    )
    asked = asks.select(F.col(by).alias("_by"), F.to_date(at).alias("_day"), F.col(at).alias("_at"), F.struct(*asks.columns).alias("_row"))

    days = known.select("_by", "_day", "_quote").unionByName(
        asked.where("_by IS NOT NULL AND _day IS NOT NULL").select("_by", "_day").distinct(), allowMissingColumns=True
    )
    before = Window.partitionBy("_by").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        days.groupBy("_by", "_day")
        .agg(F.max("_quote").alias("_last"))
        .select("_by", "_day", F.last("_last", ignorenulls=True).over(before).alias("_quote"))
        .where(F.col("_quote").isNotNull())
    )

    # Within a day: the carried quote first, then quotes before the rows that ask at the same time.
    events = (
        carried.withColumn("_turn", F.lit(0))
        .unionByName(known.withColumn("_turn", F.lit(1)), allowMissingColumns=True)
        .unionByName(asked.withColumn("_turn", F.lit(2)), allowMissingColumns=True)
    )
    so_far = Window.partitionBy("_by", "_day").orderBy(F.col("_turn") > 0, "_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    told = events.withColumn("_found", F.last("_quote", ignorenulls=True).over(so_far)).where("_turn = 2")
    # Rows without a key or time share a partition with no quote in it.
    return told.select("_row.*", F.col(f"_found.{quoted_at}").alias(quoted_at), F.col(f"_found.{value}").alias(value))


def price_before(bars: DataFrame, minutes: int = 60) -> DataFrame:
    """Every bar with its instrument's price as it stood ``minutes`` earlier, on an
    earlier day if need be, and the relative change since then."""
    timed = timed_bars(bars).select("ISIN", "datetime", "EndPrice")
    asks = timed.withColumn("asked_at", F.col("datetime") - F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    quotes = timed.select("ISIN", F.col("datetime").alias("past_datetime"), F.col("EndPrice").alias("past_price"))
    found = asof_join(asks, quotes, "ISIN", "asked_at", "past_datetime", "past_price").drop("asked_at")
    past = F.col("past_price")
    return found.withColumn("change", F.when(past != 0, F.col("EndPrice") / past - 1))


def minute_grid(bars: DataFrame) -> DataFrame:
    """One row for every minute from an instrument-day's first to its last bar.

    A minute has the number of its bars, their volume, and the lowest price among
    them; without a priced bar it keeps the price of the minute before. Nothing is
    carried to another day or instrument. Bars are shuffled once, by instrument and
    day; the minutes in between are made from the gap to the next bar.
    """
    traded = (
        timed_bars(bars)
        .repartition("ISIN", "Date")
        .groupBy("ISIN", "Date", "datetime")
        .agg(
            F.min("EndPrice").alias("price"),
            F.coalesce(F.sum("TradedVolume"), F.lit(0).cast("bigint")).alias("volume"),
            F.count("*").alias("n_bars"),
        )
    )
    day = Window.partitionBy("ISIN", "Date").orderBy("datetime")
    minute = F.expr("INTERVAL 1 MINUTE")
    filled = traded.select(
        "ISIN",
        "datetime",
        F.last("price", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("price"),
        "volume",
        "n_bars",
        F.coalesce(F.lead("datetime").over(day) - minute, F.col("datetime")).alias("until"),
    ).withColumn("minute", F.explode(F.sequence("datetime", "until", minute)))
    own = F.col("minute") == F.col("datetime")
    none = F.lit(0).cast("bigint")
    return filled.select(
        "ISIN",
        F.col("minute").alias("datetime"),
        "price",
        F.when(own, F.col("volume")).otherwise(none).alias("volume"),
        F.when(own, F.col("n_bars")).otherwise(none).alias("n_bars"),
    )
