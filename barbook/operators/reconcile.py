"""Loaded bars against the archived raw objects they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barbook.functions import folder_of, is_calendar_date, null_if_nan, pad_time
from barbook.sources.bars import BAR_TYPES, PRICE_COLUMNS
from barbook.sources.csv_objects import BAR_SCHEMA_COLUMNS, NULL_TOKENS


def as_ingested(bars: DataFrame) -> DataFrame:
    """Bars with the missing values and times that the raw ingest would have given them."""

    def value(name: str) -> F.Column:
        if name in PRICE_COLUMNS:
            return null_if_nan(name)
        if BAR_TYPES.get(name) != "string":
            return F.col(name)
        present = F.when(~F.col(name).isin(*NULL_TOKENS), F.col(name))
        return pad_time(present) if name == "Time" else present

    return bars.select(*(value(c).alias(c) for c in BAR_SCHEMA_COLUMNS))


def delivery_differences(raw: DataFrame, loaded: DataFrame, archived: DataFrame) -> DataFrame:
    """Bars that occur a different number of times in ``raw`` and ``loaded``, with both numbers.

    Bars are compared on all columns, missing values being equal. Only loaded bars from
    the folders of the ``archived`` objects count. Repeated bars are combined before the
    one shuffle that brings both sides together.
    """
    folder = folder_of("object_key")
    # One row per delivery folder, which the calendar bounds.
    folders = archived.where(is_calendar_date(folder)).select(folder.alias("_folder")).distinct()
    covered = as_ingested(loaded).join(folders, folder_of("source_key") == F.col("_folder"), "left_semi")
    both = raw.select(*BAR_SCHEMA_COLUMNS, F.lit(1).alias("_raw")).unionByName(covered.withColumn("_raw", F.lit(0)))
    counted = both.groupBy(*BAR_SCHEMA_COLUMNS).agg(F.sum("_raw").alias("n_raw"), (F.count("*") - F.sum("_raw")).alias("n_loaded"))
    return counted.where("n_raw != n_loaded")
