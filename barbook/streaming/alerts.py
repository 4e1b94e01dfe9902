"""Alerts raised while bars arrive: an instrument's price jumps, or it stops trading.

Every micro-batch adds its minutes to a table partitioned by day and batch, and the days it
touches get their alerts worked out again from all their minutes so far. Both writes replace
whole partitions, so a replayed batch neither loses nor repeats an alert, and bars may arrive
in any order within their day. A batch reads no older day than it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barbook.functions import folder_of
from barbook.operators.prices import timed_bars

#: Relative change from one priced minute to the next that counts as a jump.
JUMP = 0.01
#: Minutes without a bar after which an instrument is silent, and the last minute that is watched.
SILENCE, LAST_WATCHED = 60, "15:30"

MINUTE_SCHEMA = "ISIN string, datetime timestamp_ntz, price double, Date string, batch string"
ALERT_SCHEMA = "ISIN string, datetime timestamp_ntz, kind string, change double, Date string"


def on_time_minutes(bars: DataFrame) -> DataFrame:
    """(ISIN, datetime, price, Date): minutes with bars delivered in their own Date's folder.
    The price is the lowest finite one above zero, or NULL."""
    price = F.when((F.col("EndPrice") > 0) & (F.col("EndPrice") < float("inf")), F.col("EndPrice"))
    timed = timed_bars(bars, extra=("source_key",)).where(F.col("Date") == folder_of("source_key"))
    return timed.groupBy("ISIN", "datetime", "Date").agg(F.min(price).alias("price")).select("ISIN", "datetime", "price", "Date")


def find_alerts(minutes: DataFrame, open_day: str | None = None) -> DataFrame:
    """The alerts of whole days of minutes. On ``open_day``, which is still trading, an
    instrument is silent only once others have traded for long enough after its last bar."""
    # One shuffle by instrument-day serves both the grouping and the windows.
    once = minutes.repartition("ISIN", "Date").groupBy("ISIN", "Date", "datetime").agg(F.min("price").alias("price"))
    day = Window.partitionBy("ISIN", "Date").orderBy("datetime")
    previous = F.last("price", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    seen = once.select("*", previous.alias("previous"), F.lead("datetime").over(day).alias("next"))
    if open_day is None:
        seen = seen.withColumn("clock", F.lit(None).cast("timestamp_ntz"))
    else:
        # One row, so every task gets it.
        clock = minutes.where(F.col("Date") == open_day).agg(F.max("datetime").alias("clock"))
        seen = seen.crossJoin(F.broadcast(clock)).withColumn("clock", F.when(F.col("Date") == open_day, F.col("clock")))
    until = F.col("datetime") + F.expr(f"INTERVAL {SILENCE} MINUTES")
    watched = F.substring(F.col("datetime").cast("string"), 12, 5) <= LAST_WATCHED
    silent = watched & (F.col("next").isNull() | (F.col("next") > until)) & (F.col("clock").isNull() | (F.col("clock") >= until))
    change = (F.col("price") - F.col("previous")) / F.col("previous")
    kinds = F.array(
        F.when(F.abs(change) > JUMP, F.struct(F.lit("jump").alias("kind"), change.alias("change"))),
        F.when(silent, F.struct(F.lit("silent").alias("kind"), F.lit(None).cast("double").alias("change"))),
    )
    return seen.select("ISIN", "datetime", F.explode(F.array_compact(kinds)).alias("alert"), "Date").select(
        "ISIN", "datetime", "alert.kind", "alert.change", "Date"
    )


class AlertStore:
    """Minutes and alerts stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.minutes_path = f"{path.rstrip('/')}/minutes"
        self.alerts_path = f"{path.rstrip('/')}/alerts"

    def _replace(self, rows: DataFrame, path: str, *parts: str) -> None:
        # Parts of a day are gathered in few files, and a large day is split over several tasks.
        writer = rows.hint("rebalance", "Date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*parts).parquet(path)

    def _batches(self) -> dict[str, set[str]]:
        """The batches that brought minutes of each day, from the names of their folders."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.minutes_path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = {}
        for f in files.globStatus(folder.suffix("/Date=*/batch=*")) if files.exists(folder) else []:
            day, batch = f.getPath().getParent().getName(), f.getPath().getName()
            found.setdefault(day.removeprefix("Date="), set()).add(batch.removeprefix("batch="))
        return found

    def days(self) -> list[str]:
        """Days with minutes."""
        return sorted(self._batches())

    def _raise_alerts(self, days: list[str], open_day: str | None) -> None:
        minutes = self.spark.read.schema(MINUTE_SCHEMA).parquet(self.minutes_path).where(F.col("Date").isin(days))
        # A day whose alerts are all gone still needs an empty partition: a row without an instrument keeps it.
        kept = self.spark.createDataFrame([(d,) for d in days], "Date string")
        alerts = find_alerts(minutes, open_day).unionByName(kept, allowMissingColumns=True)
        self._replace(alerts, self.alerts_path, "Date")

    def add(self, bars: DataFrame, batch: str) -> None:
        """Take in one batch of delivered bars; the same batch again changes nothing."""
        self._replace(on_time_minutes(bars).withColumn("batch", F.lit(batch)), self.minutes_path, "Date", "batch")
        batches = self._batches()
        touched = [d for d, names in batches.items() if batch in names]
        if not touched:
            return
        # The day that was open until now is over once a later one begins.
        before = sorted(d for d, names in batches.items() if names - {batch})
        self._raise_alerts(sorted({*touched, *before[-1:]}), max([*before, *touched]))

    def close_day(self) -> None:
        """Raise the last alerts of the newest day after its last delivery."""
        if days := self.days():
            self._raise_alerts(days[-1:], None)

    def alerts(self) -> DataFrame:
        """All alerts so far: ISIN, datetime, kind and, for a jump, the relative change."""
        rows = self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts_path)
        return rows.where(F.col("ISIN").isNotNull()).select("ISIN", "datetime", "kind", "change")


def start_alert_stream(
    spark: SparkSession,
    landing: str,
    schema: str,
    path: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream Parquet bar files from ``landing`` into the alerts stored at ``path``. With
    ``available_now`` the query takes what has landed and stops; otherwise it keeps running."""
    store = AlertStore(spark, path)
    writer = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
        .writeStream.foreachBatch(lambda batch, batch_id: store.add(batch, str(batch_id)))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
