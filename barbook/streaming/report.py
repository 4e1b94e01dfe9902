"""The daily report maintained continuously while bar files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barbook.operators.report import EUR_TO_MXN
from barbook.operators.upsert import StoredReport
from barbook.sources.bars import REPORT_COLUMNS


def start_report_stream(
    spark: SparkSession,
    landing: str,
    schema: str,
    report_path: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    rate: float = EUR_TO_MXN,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet bar files from ``landing`` into the report stored at
    ``report_path``. Each micro-batch is merged with ``StoredReport.merge``:
    the instrument-days it touches are recomputed from all bars seen so far,
    so late bars update earlier days and a late early bar removes a day that
    was already reported. With ``available_now`` the query processes what has
    landed and stops; otherwise it keeps running."""
    stored = StoredReport(spark, report_path, rate)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stored.merge(batch, str(batch_id))

    writer = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
        # Each batch is read with every column selected here, however few its merge uses.
        .select(*REPORT_COLUMNS, "source_key")
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The report as currently stored by a report stream."""
    return StoredReport(spark, report_path).report()
