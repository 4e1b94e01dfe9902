"""Patterns in the order of an instrument's days, written as regular expressions.

Each day gets a letter that tells how it compares with the day before. An instrument's
letters, in order of time, are a short text whose length the calendar bounds, so a row
pattern is a plain regular expression over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Letters of a day: the price rose (u) or fell (d), in capitals if the volume grew as well, or neither (-).
REVERSALS = {"upturn": "[dD]{3,}U", "downturn": "[uU]{3,}D"}


def find_patterns(rows: DataFrame, by: str, at: str, code: Column, patterns: dict[str, str]) -> DataFrame:
    """(by, pattern, n_rows, first, last): where each regular expression matches.

    ``code`` gives every row one letter or digit or ``-``; a NULL code counts as ``-``. The
    rows of one ``by`` are read in order of ``at``, and ``first`` and ``last`` are the whole
    rows a match begins and ends with. As usual, matches of one pattern don't overlap and
    are taken from the left. Rows without ``by`` or ``at`` are left out. The rows of one
    ``by`` meet in one task, so their number has to be bounded, as it is for days.
    """
    row = F.struct(F.col(at).alias("_at"), F.coalesce(code, F.lit("-")).alias("_code"), F.struct(*rows.columns).alias("_row"))
    series = (
        rows.where(F.col(by).isNotNull() & F.col(at).isNotNull())
        .groupBy(by)
        .agg(F.sort_array(F.collect_list(row)).alias("_rows"))
        .withColumn("_codes", F.array_join(F.transform("_rows", lambda r: r["_code"]), ""))
    )
    # Marks around the matches cut the text into parts of which every second one is a match.
    cut = lambda p: F.split(F.regexp_replace("_codes", F.lit(p), F.lit("<$0>")), "[<>]")
    told = F.array(*(F.struct(F.lit(name).alias("pattern"), cut(p).alias("parts")) for name, p in patterns.items()))
    parts = series.select(by, "_rows", F.explode(told).alias("_told")).select(
        by, "_rows", F.col("_told.pattern").alias("pattern"), F.posexplode("_told.parts").alias("_place", "_part")
    )
    before = Window.partitionBy(by, "pattern").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    n = F.length("_part")
    placed = parts.withColumn("_end", F.sum(n).over(before).cast("int")).where((F.col("_place") % 2 == 1) & (n > 0))
    return placed.select(
        by,
        "pattern",
        n.cast("bigint").alias("n_rows"),
        F.col("_rows")[F.col("_end") - n]["_row"].alias("first"),
        F.col("_rows")[F.col("_end") - 1]["_row"].alias("last"),
    )


def price_reversals(report: DataFrame, patterns: dict[str, str] = REVERSALS) -> DataFrame:
    """Where an instrument's closing price turns, after three or more days in one direction,
    on growing volume: one row per turn with its first and last day and the change between
    their closing prices. Only report days count, each compared with the one before."""
    days = report.select("ISIN", "datetime", F.col("closing_price_eur").alias("price"), F.col("daily_traded_volume").alias("volume"))
    order = Window.partitionBy("ISIN").orderBy("datetime")
    price, volume = (F.lag(c).over(order) for c in ("price", "volume"))
    move = F.when(F.col("price") > price, "u").when(F.col("price") < price, "d")
    coded = days.withColumn("code", F.when(F.col("volume") > volume, F.upper(move)).otherwise(move))
    found = find_patterns(coded, "ISIN", "datetime", F.col("code"), patterns)
    return found.select(
        "ISIN",
        "pattern",
        F.to_date("first.datetime").alias("first_date"),
        F.to_date("last.datetime").alias("last_date"),
        F.col("n_rows").alias("n_days"),
        (F.col("last.price") / F.col("first.price") - 1).alias("change"),
    )
