"""Stored reports: CSV files, run-stamped Parquet snapshots, the positioned
CSV export the forecast reads, and a per-date partitioned report table.

Writers never replace an existing snapshot: each run writes a new
``daily_report_<yyyyMMdd_HHmmss>.parquet`` and fails if the name exists, so
earlier snapshots survive. Readers use explicit schemas and raise when the
path is missing, so a job can never continue from a stale or empty file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.operators.positions import dense_positions
from barbook.operators.report import REPORT_COLUMNS, REPORT_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
SNAPSHOT_PREFIX = "daily_report_"
PUBLISHED_COLUMNS = REPORT_COLUMNS[1:]
# Keep text exactly: Spark trims spaces around CSV values unless told not to,
# and an ISIN with a trailing space is a different instrument.
CSV_TEXT_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
EXPORT_SCHEMA = "pos bigint, " + REPORT_SCHEMA
PUBLISHED_SCHEMA = ", ".join(f for f in REPORT_SCHEMA.split(", ") if not f.startswith("datetime "))


def write_report_csv(report: DataFrame, path: str, mode: str = "overwrite", by: tuple[str, ...] = ()) -> str:
    """Write the report as a CSV folder with a header, ``datetime`` first as
    ``yyyy-MM-dd HH:mm:ss``; by default replaces earlier output at ``path``.
    Doubles are written in their shortest exact form, so they read back unchanged.
    Columns named in ``by`` become one folder for each of their values."""
    (
        report.select(*REPORT_COLUMNS, *by)
        .write.mode(mode)
        .partitionBy(*by)
        .options(**CSV_TEXT_EXACT)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return path


def read_report_csv(spark: SparkSession, path: str, schema: str = REPORT_SCHEMA) -> DataFrame:
    """Read a report CSV folder with its fixed schema (never inferred)."""
    return (
        spark.read.schema(schema)
        .options(**CSV_TEXT_EXACT)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def snapshot_name(stamp: dt.datetime, prefix: str = SNAPSHOT_PREFIX) -> str:
    """``<prefix><yyyyMMdd_HHmmss>.parquet`` for a run stamp."""
    return f"{prefix}{stamp:%Y%m%d_%H%M%S}.parquet"


def publish_snapshot(
    report: DataFrame,
    target: str,
    stamp: dt.datetime,
    keep_datetime: bool = True,
    prefix: str = SNAPSHOT_PREFIX,
) -> str:
    """Write one run-stamped Parquet snapshot under ``target`` and return its
    path. Fails if that snapshot exists; other snapshots are never touched.
    ``keep_datetime=False`` writes the ten-column layout without ``datetime``."""
    path = f"{target.rstrip('/')}/{snapshot_name(stamp, prefix)}"
    cols = REPORT_COLUMNS if keep_datetime else PUBLISHED_COLUMNS
    report.select(*cols).write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str, with_datetime: bool = True) -> DataFrame:
    """Read a published snapshot; a missing or unreadable one raises."""
    schema = REPORT_SCHEMA if with_datetime else PUBLISHED_SCHEMA
    return spark.read.schema(schema).parquet(path)


def list_snapshots(spark: SparkSession, target: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """One row per snapshot under ``target``: its name and row count."""
    files = spark.read.parquet(f"{target.rstrip('/')}/{prefix}*.parquet")
    name = F.regexp_extract(F.col("_metadata.file_path"), rf"/({prefix}[^/]*\.parquet)/", 1)
    return files.select(name.alias("snapshot")).groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def export_with_positions(report: DataFrame, path: str) -> str:
    """Write the report as CSV with a leading 0-based ``pos`` in report order
    (ISIN in binary order, then datetime). Files are written in position order."""
    positioned = dense_positions(report.select(*REPORT_COLUMNS), ["ISIN", "datetime"])
    (
        positioned.select("pos", *REPORT_COLUMNS)
        .sortWithinPartitions("pos")
        .write.mode("errorifexists")
        .options(**CSV_TEXT_EXACT)
        .option("header", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the positioned export with its explicit schema; missing raises."""
    return read_report_csv(spark, path, EXPORT_SCHEMA)


def publish_partitioned(report: DataFrame, path: str) -> str:
    """Write the report with one folder per calendar date of ``datetime``.

    Dynamic partition overwrite replaces only the dates present in ``report``,
    so rebuilding one date leaves the others alone and rerunning gives the same
    folders. Spark's commit protocol stages the files and moves them into place
    only when the job commits, so a stopped run leaves no partial folder.
    Rows are range-partitioned on (date, ISIN), so a large date is written by
    several tasks and each file holds one contiguous key range."""
    (
        report.select(*REPORT_COLUMNS)
        .withColumn("report_date", F.to_date("datetime"))
        .repartitionByRange("report_date", "ISIN")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(path)
    )
    return path


def rebuild_date(report: DataFrame, path: str, date: dt.date) -> str:
    """Replace one date of a per-date report table by ``report``'s rows of it.

    A date without rows gets a folder with one row of nulls, which readers skip:
    overwriting replaces only folders that something is written to."""
    rows = report.select(*REPORT_COLUMNS).where(F.to_date("datetime") == F.lit(date))
    if not rows.take(1):
        rows = report.sparkSession.createDataFrame([(None,) * len(REPORT_COLUMNS)], REPORT_SCHEMA).select(*REPORT_COLUMNS)
    (
        rows.withColumn("report_date", F.lit(date))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(path)
    )
    return path


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a per-date report table, with the report columns."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path).where(F.col("ISIN").isNotNull()).select(*REPORT_COLUMNS)
