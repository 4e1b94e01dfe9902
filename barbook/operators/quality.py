"""Checks on delivered bars: late deliveries, rule breaks and repeated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barbook.functions import folder_of
from barbook.sources.bars import PRICE_COLUMNS

TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]$"
FLAG_SCHEMA = "source_key string, ISIN string, Date string, Time string, reason string"


def late_bars(bars: DataFrame) -> DataFrame:
    """Bars whose own Date is missing or differs from their delivery folder,
    counted per (folder, Date) with their summed volume (0 when all missing)."""
    folder = folder_of("source_key")
    return (
        bars.select(folder.alias("folder"), "Date", "TradedVolume")
        .where(F.col("Date").isNull() | ~F.col("Date").eqNullSafe(F.col("folder")))
        .groupBy("folder", "Date")
        .agg(
            F.count(F.lit(1)).alias("n_bars"),
            F.coalesce(F.sum("TradedVolume"), F.lit(0).cast("bigint")).alias("volume"),
        )
    )


def first_issue(bars: DataFrame) -> F.Column:
    """The first rule a bar breaks, or NULL when it breaks none."""
    prices = [F.col(c) for c in PRICE_COLUMNS]
    any_missing = F.lit(False)
    any_nonpositive = F.lit(False)
    for p in prices:
        any_missing = any_missing | p.isNull() | F.isnan(p)
        any_nonpositive = any_nonpositive | (p <= 0)
    return (
        F.when(F.col("ISIN").isNull(), "missing_isin")
        .when(F.col("Date").isNull(), "missing_date")
        .when(F.col("Time").isNull(), "missing_time")
        .when(~F.col("Time").rlike(TIME_PATTERN), "bad_time")
        .when(any_missing, "missing_price")
        .when(F.col("MinPrice") > F.col("MaxPrice"), "min_above_max")
        .when(any_nonpositive, "nonpositive_price")
        .when(F.col("TradedVolume").isNull(), "missing_volume")
    )


def bar_quality_flags(bars: DataFrame) -> DataFrame:
    """Bars with at least one issue, each with the first failing reason.
    The result is a quarantine table: write it beside the clean bars."""
    return (
        bars.select("source_key", "ISIN", "Date", "Time", first_issue(bars).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


DUPLICATE_KEY_COLUMNS = [
    "ISIN",
    "Mnemonic",
    "SecurityDesc",
    "SecurityType",
    "Currency",
    "SecurityID",
    "Date",
    "Time",
    "StartPrice",
    "MaxPrice",
    "MinPrice",
    "EndPrice",
    "TradedVolume",
    "NumberOfTrades",
]
#: 64-bit words of the bitmap that marks repeated lines: 64 million bits.
BITMAP_WORDS = 2**20


def _fingerprint(df: DataFrame, keys: list[str]) -> F.Column:
    """A 64-bit hash of the key columns that equal rows always share: doubles
    are hashed after mapping every NaN to one NaN and -0.0 to 0.0, as Spark's
    grouping does. Different rows may collide; the exact grouping decides."""
    parts = []
    for c in keys:
        if dict(df.dtypes)[c] == "double":
            parts.append(F.nanvl(F.col(c), F.lit(float("nan"))) + F.lit(0.0))
        else:
            parts.append(F.col(c))
    return F.xxhash64(*parts)


def duplicate_bar_lines(bars: DataFrame, key_columns: list[str] | None = None) -> DataFrame:
    """Groups of bar lines equal in every column but ``source_key`` that occur
    at least twice, with their copy count and number of distinct objects.
    Grouping treats NULL as equal to NULL and NaN as equal to NaN.

    Repeats are rare, so the rows are not shuffled whole: first only a 64-bit
    fingerprint per row is aggregated (with map-side combining) to find the
    fingerprints seen twice. They are marked in a bitmap of fixed size, which
    every task gets, and only rows whose bit is set are grouped exactly. Where
    very many lines repeat, more single rows pass the bitmap and are grouped
    too, at the cost of a larger shuffle."""
    keys = [c for c in (key_columns or DUPLICATE_KEY_COLUMNS) if c in bars.columns]
    keyed = bars.select(*keys, "source_key", _fingerprint(bars, keys).alias("_fp"))
    repeated = keyed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    word, bit = F.expr(f"pmod(_fp div 64, {BITMAP_WORDS})"), F.expr("shiftleft(1L, CAST(pmod(_fp, 64) AS INT))")
    bitmap = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    candidates = (
        keyed.withColumn("_word", word).join(F.broadcast(bitmap), "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
    )
    return (
        candidates.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_key").alias("n_objects"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "ISIN",
            "Date",
            "Time",
            "StartPrice",
            "EndPrice",
            "MinPrice",
            "MaxPrice",
            "TradedVolume",
            "copies",
            "n_objects",
        )
    )


def delivery_completeness(listing: DataFrame, bars: DataFrame) -> DataFrame:
    """Per delivery folder: objects in the listing against objects that
    delivered bars. Bars are first counted per object (map-side combined), so
    only one row per object meets the listing in the join."""
    per_object = bars.groupBy("source_key").agg(F.count(F.lit(1)).alias("n_bars"))
    listed = listing.where(~F.col("object_key").endswith("/")).select("object_key", "size_bytes")
    joined = listed.join(per_object, listed["object_key"] == per_object["source_key"], "full_outer")
    key = F.coalesce(F.col("object_key"), F.col("source_key"))
    folder = folder_of(key)
    return (
        joined.where(folder.isNotNull())
        .groupBy(folder.alias("folder"))
        .agg(
            F.count("object_key").alias("n_listed"),
            F.count(F.when(F.col("object_key").isNotNull() & F.col("n_bars").isNotNull(), True)).alias(
                "n_with_bars"
            ),
            F.count(F.when(F.col("object_key").isNotNull() & F.col("n_bars").isNull(), True)).alias(
                "n_without_bars"
            ),
            F.count(F.when(F.col("object_key").isNull(), True)).alias("n_unlisted"),
            F.count(F.when(key.contains("_resend"), True)).alias("n_resent"),
            F.coalesce(F.sum("n_bars"), F.lit(0)).cast("bigint").alias("n_bars"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("listed_bytes"),
        )
    )
