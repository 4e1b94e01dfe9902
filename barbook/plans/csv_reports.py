"""From raw CSV deliveries to published daily reports, one for each delivery folder.

Every run writes the typed ``bars``, the ``quarantine`` of rejected lines and objects and
the ``report_csv`` below ``<target>/runs/<run>``, and the reports as Parquet to
``<target>/report/run=<run>``, each run date in a folder of its own. Then it lists its run
dates in ``<target>/published``, as one file. Readers and later runs go by that list, so
what a stopped run left behind is never read, and a run date is published once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.functions import folder_of, is_calendar_date
from barbook.operators.report import EUR_TO_MXN, REPORT_COLUMNS, REPORT_SCHEMA, daily_report
from barbook.plans.ingest import ingest_objects, read_bar_files
from barbook.plans.publish import RUN_DATE, NoInputBars, PublishedReport, publish_report
from barbook.session import run_dir
from barbook.sources import csv_objects as csv
from barbook.sources import report_store as store
from barbook.sources.bars import in_day_folder, in_since_folders
from barbook.sources.bucket import listing_from_folder, since_folders

PUBLISHED_SCHEMA = "run_date date, run string, n_bars bigint"


def published_dates(spark: SparkSession, target: str) -> DataFrame:
    """(run_date, run, n_bars) of every published report; the first run that listed a date counts."""
    path = f"{target.rstrip('/')}/published"
    # Appending nothing makes the list readable before the first report.
    spark.createDataFrame([], PUBLISHED_SCHEMA).write.mode("append").parquet(path)
    listed = spark.read.schema(PUBLISHED_SCHEMA).parquet(path)
    return listed.groupBy("run_date").agg(F.min_by(F.struct("run", "n_bars"), "run").alias("first")).select("run_date", "first.*")


def read_csv_reports(spark: SparkSession, target: str) -> DataFrame:
    """All published reports: the run date, then the report's columns."""
    dates = published_dates(spark, target)
    schema = f"{REPORT_SCHEMA}, run string, run_date date"
    rows = spark.createDataFrame([], schema) if dates.isEmpty() else spark.read.schema(schema).parquet(f"{target.rstrip('/')}/report")
    return rows.join(dates, ["run_date", "run"], "left_semi").select("run_date", *REPORT_COLUMNS)


def publish_objects(objects: DataFrame, target: str, run_date: str | None = None, rate: float = EUR_TO_MXN) -> DataFrame:
    """Publish the report of every delivery folder in ``objects`` (object_key, content)
    that ``target`` lacks, or of the folder ``run_date`` alone; return all published reports.

    A folder's report covers its own bars only, so a late bar appears under the run date
    that delivered it. A folder without bars is skipped and looked at again by the next
    run; if it was asked for by its date, ``NoInputBars`` is raised.
    """
    spark = objects.sparkSession
    folder = folder_of("object_key")
    wanted = objects.where(in_day_folder(run_date, "object_key") if run_date else is_calendar_date(folder))
    known = published_dates(spark, target).select(F.col("run_date").cast("string").alias("_known"))
    if run_date and known.where(F.col("_known") == run_date).take(1):
        return read_csv_reports(spark, target)

    run = uuid.uuid4().hex
    out = f"{target.rstrip('/')}/runs/{run}"
    bars_path, _ = ingest_objects(wanted.join(known, folder == F.col("_known"), "left_anti"), out)
    bars = spark.read.schema(csv.BAR_SCHEMA).parquet(bars_path).withColumn("run_date", folder_of("source_key").cast("date"))
    if run_date and bars.isEmpty():
        raise NoInputBars(f"no bars found in folder {run_date}/")

    path = f"{target.rstrip('/')}/report/run={run}"
    report = daily_report(bars, rate, by=("run_date",)).repartitionByRange("run_date", "ISIN")
    report.write.mode("errorifexists").partitionBy("run_date").parquet(path)
    written = spark.read.schema(f"{REPORT_SCHEMA}, run_date date").parquet(path)
    store.write_report_csv(written, f"{out}/report_csv", mode="errorifexists", by=("run_date",))
    dates = bars.groupBy("run_date").agg(F.count("*").alias("n_bars")).select("run_date", F.lit(run).alias("run"), "n_bars")
    dates.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/published")
    return read_csv_reports(spark, target)


def publish_folders(spark: SparkSession, root: str, target: str, run_date: str | None = None, rate: float = EUR_TO_MXN) -> DataFrame:
    """``publish_objects`` over the CSV files in ``<root>/<yyyy-MM-dd>/``. With a
    ``run_date``, only its folder is listed."""
    return publish_objects(csv.read_csv_objects(spark, root, *[run_date] * bool(run_date)), target, run_date, rate)


def publish_csv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The reports of all delivery folders in the ``bar_files`` table, published and read back."""
    return publish_objects(read_bar_files(spark, folder), run_dir(spark, "csv-reports"))


def publish_objects_since(objects: DataFrame, target: str, run_date: str, stamp: dt.datetime, look_back_days: int = 1, rate: float = EUR_TO_MXN) -> PublishedReport:
    """Publish one report over all objects (object_key, content) in dated folders from
    ``run_date`` minus the look-back on, as a run-stamped snapshot and as CSV.

    Bars of all these folders are taken together, so late lines form rows for earlier
    dates. Typed bars and the quarantine are stored beside the report. Without any bar
    ``NoInputBars`` is raised and no report is published.
    """
    out = f"{target.rstrip('/')}/runs/{uuid.uuid4().hex}"
    bars_path, _ = ingest_objects(objects.where(in_since_folders(run_date, look_back_days, "object_key")), out)
    bars = objects.sparkSession.read.schema(csv.BAR_SCHEMA).parquet(bars_path)
    if bars.isEmpty():
        raise NoInputBars(f"no bars found in folders since {run_date} - {look_back_days} day(s)")
    return publish_report(objects.sparkSession, bars, target, stamp, rate, csv_path=f"{out}/report_csv")


def publish_folders_since(spark: SparkSession, root: str, target: str, run_date: str, stamp: dt.datetime, look_back_days: int = 1, rate: float = EUR_TO_MXN) -> PublishedReport:
    """``publish_objects_since`` over the CSV files in ``<root>/<yyyy-MM-dd>/``, reading
    only the folders it selects. The calendar bounds their number."""
    folders = [r[0] for r in since_folders(listing_from_folder(spark, root), run_date, look_back_days).collect()]
    if not folders:
        raise NoInputBars(f"no folders since {run_date} - {look_back_days} day(s) in {root}")
    return publish_objects_since(csv.read_csv_objects(spark, root, *folders), target, run_date, stamp, look_back_days, rate)


def publish_csv_since_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report of the ``bar_files`` objects delivered since the day before the run date, read back from its snapshot."""
    stamp = dt.datetime.now().replace(microsecond=0)
    return publish_objects_since(read_bar_files(spark, folder), run_dir(spark, "csv-since-report"), RUN_DATE, stamp).report
