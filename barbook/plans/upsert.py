"""Keep a stored report current folder by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.operators.upsert import StoredReport, folders_in_order
from barbook.session import run_dir
from barbook.sources.bars import read_price_bars


def merge_folders(spark: SparkSession, bars: DataFrame, path: str) -> StoredReport:
    """Merge every delivery folder of ``bars`` into the report stored at
    ``path``, one folder at a time in folder-date order."""
    stored = StoredReport(spark, path)
    for folder in folders_in_order(bars):
        stored.merge(bars.where(F.col("source_key").startswith(folder + "/")))
    return stored


def report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report after merging all delivery folders in order."""
    bars = read_price_bars(spark, folder)
    return merge_folders(spark, bars, run_dir(spark, "report-upsert")).report()
