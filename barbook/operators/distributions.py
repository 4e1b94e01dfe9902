"""Price distributions from stored daily summaries.

A summary holds the exact count, minimum and maximum of an instrument-day's prices and a
KLL quantile sketch of them. Summaries of any days merge, so a period's quantiles need
neither its bars nor a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.sources.bars import normalised_bars

#: Size parameter of the sketches: ranks are off by about 0.4% of the values.
SKETCH_SIZE = 800
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
SUMMARY_SCHEMA = "ISIN string, Date string, n bigint, min_price double, max_price double, sketch binary"


def summarise_days(bars: DataFrame) -> DataFrame:
    """One summary of all known end prices per instrument and day, repeats counted."""
    priced = normalised_bars(bars).where(F.col("EndPrice").isNotNull())
    return priced.groupBy("ISIN", "Date").agg(
        F.count("*").alias("n"),
        F.min("EndPrice").alias("min_price"),
        F.max("EndPrice").alias("max_price"),
        F.kll_sketch_agg_double("EndPrice", F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def store_summaries(bars: DataFrame, path: str) -> None:
    """Write the daily summaries of ``bars`` to a new table at ``path``."""
    summarise_days(bars).write.mode("errorifexists").parquet(path)


def read_summaries(spark: SparkSession, path: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Stored summaries of the days from ``first`` to ``last``, both included."""
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    if first is not None:
        days = days.where(F.col("Date") >= first)
    return days if last is None else days.where(F.col("Date") <= last)


def period_distributions(summaries: DataFrame, **period: Column) -> DataFrame:
    """Count, extremes and quantiles of each instrument's prices, merged from daily
    summaries: one row per ISIN and value of the ``period`` columns, or per ISIN alone."""
    merged = summaries.groupBy("ISIN", *(c.alias(name) for name, c in period.items())).agg(
        F.sum("n").alias("n"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("ISIN", *period, "n", "min_price", "max_price", *quantiles)
