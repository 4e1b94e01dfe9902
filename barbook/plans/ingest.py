"""Raw CSV ingest jobs over the ``bar_files`` table of delivery objects."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from barbook.session import run_dir, table_path
from barbook.sources import csv_objects as csv


def read_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ``bar_files`` table: ``(object_key, last_modified, content)``."""
    return spark.read.parquet(table_path(folder, "bar_files"))


def ingest_objects(objects: DataFrame, out: str) -> tuple[str, str]:
    """Parse objects once and write the typed bars to ``<out>/bars`` and the
    rejected lines and objects to ``<out>/quarantine``. Returns both paths."""
    classified = csv.classify_lines(objects).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bars_path, quarantine_path = f"{out}/bars", f"{out}/quarantine"
        csv.accepted_bars(classified).write.mode("errorifexists").parquet(bars_path)
        csv.quarantine(objects, classified).write.mode("errorifexists").parquet(quarantine_path)
    finally:
        classified.unpersist()
    return bars_path, quarantine_path


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bars parsed from the raw objects, read back from the written table."""
    bars_path, _ = ingest_objects(read_bar_files(spark, folder), run_dir(spark, "csv-ingest"))
    return spark.read.schema(csv.BAR_SCHEMA).parquet(bars_path)


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line and object of the raw ingest, read back from the
    quarantine table written next to the typed bars."""
    _, quarantine_path = ingest_objects(read_bar_files(spark, folder), run_dir(spark, "csv-ingest"))
    return spark.read.schema(csv.QUARANTINE_SCHEMA).parquet(quarantine_path)


def csv_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """All well-formed raw lines as text, bound by header name."""
    return csv.union_by_name(read_bar_files(spark, folder))


def csv_header_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Header layouts of the raw objects with object and line counts."""
    return csv.header_layouts(read_bar_files(spark, folder))
