"""A stored daily report kept current by merging delivered objects as they arrive.

Three tables:

- ``state``: each merge's mergeable roll-up state per (ISIN, Date), i.e. what it
  contributed to each instrument-day, and beside it one row without an ISIN for each
  object that it took bars of a Date from. Keeping partial states instead of bars makes
  the table a fraction of the bars' size while every day can still be recomputed
  exactly. Every merge writes a folder of its own.
- ``versions``: after each merge, one small file that names the merges whose states
  count for each Date. Only the newest is read, and what a stopped merge left behind
  is in none.
- ``days``: one row per (ISIN, Date) with the report columns and ``in_report``.
  For every Date a batch touches, the whole day is recomputed from all its
  partial states and its partition replaced by a dynamic partition overwrite,
  so a day that stops qualifying leaves the report, late bars change earlier
  days, and untouched days are never rewritten.

Once the states of a Date lie in ``MERGES_APART`` folders, the next merge writes them
together into its own. So a merge reads a bounded number of folders for each Date,
however many came before it.

A batch with an id is taken once, and an object may arrive in several such batches.
Without an id, objects are taken whole, and what was merged before is skipped. The
touched days are recomputed either way, so running a stopped merge again repairs the
report. One merge runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.operators import rollup
from barbook.operators.report import (
    EUR_TO_MXN,
    REPORT_COLUMNS,
    WINDOW_END,
    WINDOW_START,
    add_report_measures,
    time_of_day_between,
    with_datetime,
)
from barbook.sources.bars import normalised_bars

#: Folders that the states of one Date may lie in before a merge joins them.
MERGES_APART = 16


def qualifies(days: DataFrame) -> F.Column:
    """The report rule for a recomputed day: first bar in the time-of-day
    window and no missing value (NaN was already turned into NULL)."""
    complete = F.lit(True)
    for c in REPORT_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return F.coalesce(time_of_day_between("datetime", WINDOW_START, WINDOW_END) & complete, F.lit(False))


STATE_SCHEMA = (
    "ISIN string, source_key string, Time string, "
    "open_key struct<t: string, p: double>, close_key struct<t: string, p: double>, "
    "minimum_price_eur double, maximum_price_eur double, volume_sum bigint, "
    "StartPrice_eur double, EndPrice_eur double, batch_id string, attempt string, Date string"
)
VERSION_SCHEMA = "Date string, attempt string"
DAYS_SCHEMA = (
    "datetime timestamp_ntz, ISIN string, opening_price_eur double, closing_price_eur double, "
    "minimum_price_eur double, maximum_price_eur double, daily_traded_volume bigint, "
    "StartPrice_eur double, EndPrice_eur double, desviacion_estandar double, "
    "EndPrice_mxn double, in_report boolean, Date string"
)


class StoredReport:
    """A daily report stored under ``path`` and merged incrementally."""

    def __init__(self, spark: SparkSession, path: str, rate: float = EUR_TO_MXN):
        self.spark = spark
        self.rate = rate
        self.state_path = f"{path.rstrip('/')}/state"
        self.days_path = f"{path.rstrip('/')}/days"
        self.versions_path = f"{path.rstrip('/')}/versions"

    def _versions(self) -> list[str]:
        """Names of the complete versions, oldest first."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.versions_path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        # A version is one file, which appears in its folder only when it is whole.
        found = files.globStatus(folder.suffix("/*/part-*"))
        return sorted(f.getPath().getParent().getName() for f in found)

    def _current(self) -> tuple[int, dict[str, list[str]]]:
        """The newest version's number, and the merges that count for each Date."""
        names, live = self._versions(), {}
        if not names:
            return 0, live
        # Dates are bounded by the calendar, and merges of each by MERGES_APART.
        for date, attempt in self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.versions_path}/{names[-1]}").collect():
            live.setdefault(date, []).append(attempt)
        return int(names[-1].split("-")[0]), live

    def _state(self, live: dict[str, list[str]]) -> DataFrame:
        """The partial states that count for the given Dates."""
        folders = sorted({f"{self.state_path}/attempt={a}" for attempts in live.values() for a in attempts})
        if not folders:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        # Both are folder names, so other folders aren't read.
        counts = F.concat_ws("/", "attempt", "Date").isin([f"{a}/{date}" for date, attempts in live.items() for a in attempts])
        return self.spark.read.schema(STATE_SCHEMA).option("basePath", self.state_path).parquet(*folders).where(counts)

    def _objects(self, live: dict[str, list[str]]) -> DataFrame:
        """(Date, source_key, batch_id) of what was merged. Reports stored earlier have the object in each state."""
        return self._state(live).where("ISIN IS NULL OR source_key IS NOT NULL").select("Date", "source_key", "batch_id")

    def _add_state(self, normal: DataFrame, objects: DataFrame, batch_id: str | None, known: dict[str, list[str]]) -> str:
        """Write the batch's partial states, with those of Dates that lie in many folders."""
        attempt = uuid.uuid4().hex
        if batch_id is None and any(known.values()):
            merged = self._objects(known).select("Date", "source_key").distinct()
            same = lambda rows: [rows[c].eqNullSafe(merged[c]) for c in ("Date", "source_key")]
            # Names of the objects delivered for a few Dates: far fewer than their bars.
            normal, objects = (rows.join(F.broadcast(merged), same(rows), "left_anti") for rows in (normal, objects))
        objects = objects.withColumn("batch_id", F.lit(batch_id).cast("string"))
        state = rollup.fast_rollup_state(normal).unionByName(objects, allowMissingColumns=True)
        crowded = {d: attempts for d, attempts in known.items() if len(attempts) >= MERGES_APART}
        if crowded:
            state = state.unionByName(self._state(crowded).drop("attempt"))
        state.write.partitionBy("Date").parquet(f"{self.state_path}/attempt={attempt}")
        return attempt

    def _publish(self, number: int, live: dict[str, list[str]]) -> None:
        """Make ``live`` the newest version."""
        rows = self.spark.createDataFrame([(d, a) for d, attempts in live.items() for a in attempts], VERSION_SCHEMA)
        rows.coalesce(1).write.parquet(f"{self.versions_path}/{number:09d}-{uuid.uuid4().hex[:8]}")

    def merge(self, bars: DataFrame, batch_id: str | None = None) -> None:
        """Merge a batch of delivered bars (with ``source_key``) into the report.

        Give a ``batch_id`` where an object may come in several batches, or where
        batches are replayed whole, as a stream does."""
        normal = normalised_bars(bars, extra=("source_key",))
        # Read once, for the Dates and for the record of what was merged. They are few names.
        objects = normal.select("Date", "source_key").distinct().coalesce(1).persist()
        try:
            # The days a batch touches are bounded by the calendar, not by its size.
            dates = [r[0] for r in objects.select("Date").distinct().collect()]
            if not dates:
                return
            number, live = self._current()
            known = {d: live.get(d, []) for d in dates}
            if batch_id is None or not self._objects(known).where(F.col("batch_id") == batch_id).take(1):
                attempt = self._add_state(normal, objects, batch_id, known)
                known = {d: [*(a if len(a) < MERGES_APART else []), attempt] for d, a in known.items()}
                self._publish(number + 1, live | known)
        finally:
            objects.unpersist()
        state = self._state(known).where("ISIN IS NOT NULL").drop("source_key", "batch_id", "attempt")
        days = with_datetime(rollup.finish_rollup(rollup.merge_rollup_state(state)))
        days = add_report_measures(days, self.rate)
        (
            days.select(*REPORT_COLUMNS, qualifies(days).alias("in_report"), "Date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("Date")
            .parquet(self.days_path)
        )

    def report(self) -> DataFrame:
        """The current report: every stored day that qualifies."""
        return (
            self.spark.read.schema(DAYS_SCHEMA).parquet(self.days_path).where("in_report").select(*REPORT_COLUMNS)
        )

    def merged_objects(self) -> DataFrame:
        """Keys of the objects merged so far."""
        return self._objects(self._current()[1]).select("source_key").distinct()


def folders_in_order(bars: DataFrame) -> list[str]:
    """Delivery folder names of a bar table in folder-date order. Only the
    distinct folder names reach the driver."""
    folder = F.substring_index("source_key", "/", 1)
    return sorted(r[0] for r in bars.select(folder.alias("f")).distinct().collect())
