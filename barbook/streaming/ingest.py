"""Raw CSV delivery objects ingested continuously as they are stored."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barbook.sources import csv_objects as csv

OBJECT_SCHEMA = "object_key string, last_modified timestamp_ntz, content string"


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_ingest_stream(
    spark: SparkSession,
    landing: str,
    bars_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream object files ``(object_key, last_modified, content)`` from
    ``landing``; parse every object with the batch ingest's rules and write
    typed bars and quarantine rows into the batch's own partition. A replayed
    batch overwrites its partition, so nothing is lost or doubled."""

    def ingest_batch(objects: DataFrame, batch_id: int) -> None:
        objects = objects.persist(StorageLevel.MEMORY_AND_DISK)
        classified = csv.classify_lines(objects).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_batch_partition(csv.accepted_bars(classified), bars_path, batch_id)
            _write_batch_partition(csv.quarantine(objects, classified), quarantine_path, batch_id)
        finally:
            classified.unpersist()
            objects.unpersist()

    writer = (
        spark.readStream.schema(OBJECT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
        .writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, bars_path: str) -> DataFrame:
    """Typed bars written by an ingest stream so far."""
    return spark.read.schema(csv.BAR_SCHEMA).parquet(bars_path).select(*csv.BAR_SCHEMA_COLUMNS)


def read_quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantine rows written by an ingest stream so far."""
    return spark.read.schema(csv.QUARANTINE_SCHEMA).parquet(quarantine_path).select(
        "object_key", "line_no", "reason"
    )
