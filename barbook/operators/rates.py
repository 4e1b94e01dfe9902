"""The daily report in pesos at each day's published exchange rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barbook.operators.report import EUR_TO_MXN, REPORT_COLUMNS


def rates_by_date(published: DataFrame, currency: str) -> DataFrame:
    """(rate_date, rate): each date's rate as last published, corrections included.
    Of several published at once the one with the highest id counts."""
    rate = F.col("rate")
    usable = (F.col("currency") == currency) & F.col("rate_date").isNotNull() & (rate > 0) & (rate < float("inf"))
    return published.where(usable).groupBy("rate_date").agg(F.max_by("rate", F.struct("published_at", "rate_id")).alias("rate"))


def with_day_rates(report: DataFrame, published: DataFrame, currency: str = "MXN", fixed: float = EUR_TO_MXN) -> DataFrame:
    """``report`` with ``EndPrice_mxn`` at the rate of each row's date, ``mxn_rate`` and ``rate_date``.

    A date without a rate takes that of the latest earlier date which has one, and dates
    before the first take ``fixed``, with no ``rate_date``. No row is added or removed.
    """
    rates = rates_by_date(published, currency)
    last = rates.agg(F.max("rate_date")).first()[0]
    # Rates are repeated for the days until the next one. One row per day: the calendar bounds the window.
    until = F.coalesce(F.lead("rate_date").over(Window.orderBy("rate_date")) - F.expr("INTERVAL 1 DAY"), F.col("rate_date"))
    daily = rates.withColumn("until", until.cast("date")).select(
        "rate_date", F.col("rate").alias("mxn_rate"), F.explode(F.sequence("rate_date", "until")).alias("_day")
    )
    day = F.least(F.to_date("datetime"), F.lit(last).cast("date"))
    told = report.withColumn("_day", day).join(daily, "_day", "left").withColumn("mxn_rate", F.coalesce("mxn_rate", F.lit(float(fixed))))
    converted = [(F.col("EndPrice_eur") * F.col("mxn_rate")).alias(c) if c == "EndPrice_mxn" else F.col(c) for c in REPORT_COLUMNS]
    return told.select(*converted, "mxn_rate", "rate_date")
