"""Listed objects matched with stored ones while both arrive.

A bucket's listing and the objects themselves come as two streams. An object that is in one
of them and not in the other within a given time is reported once, as missing or unlisted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barbook.streaming.ingest import OBJECT_SCHEMA

LISTING_SCHEMA = "object_key string, size_bytes bigint, last_modified timestamp_ntz"
MATCH_SCHEMA = "object_key string, status string, listed_at timestamp_ntz, stored_at timestamp_ntz, listed_bytes bigint, stored_bytes bigint"


def match_objects(listing: DataFrame, objects: DataFrame, late: str = "1 hour", wait: str = "1 hour") -> DataFrame:
    """Streams of LISTING_SCHEMA and OBJECT_SCHEMA joined into one of MATCH_SCHEMA.

    ``status`` is ``matched`` if both sides have the key at times at most ``wait`` apart,
    else ``missing`` (listed only) or ``unlisted`` (stored only). A match comes out at once.
    The others come out when both streams have passed their time by ``late`` and ``wait``.
    What arrives more than ``late`` behind its stream is ignored. A key repeated within that
    time counts once. Folder markers and rows without a key or time are no objects.
    """

    def side(rows: DataFrame, size: F.Column, name: str) -> DataFrame:
        # Watermarks need a time with a zone; any fixed one will do.
        moment = F.concat(F.col("last_modified").cast("string"), F.lit("Z")).cast("timestamp")
        known = rows.where(F.col("last_modified").isNotNull() & ~F.col("object_key").endswith("/"))
        return (
            known.select(
                F.col("object_key").alias(f"{name}_key"),
                F.col("last_modified").alias(f"{name}_at"),
                size.cast("bigint").alias(f"{name}_bytes"),
                moment.alias(f"{name}_moment"),
            )
            .withWatermark(f"{name}_moment", late)
            .dropDuplicatesWithinWatermark([f"{name}_key"])
        )

    listed, stored = side(listing, F.col("size_bytes"), "listed"), side(objects, F.octet_length("content"), "stored")
    near = F.expr(
        f"listed_key = stored_key AND stored_moment >= listed_moment - INTERVAL {wait}"
        f" AND stored_moment <= listed_moment + INTERVAL {wait}"
    )
    status = F.when(F.col("stored_key").isNull(), "missing").when(F.col("listed_key").isNull(), "unlisted").otherwise("matched")
    return listed.join(stored, near, "full_outer").select(
        F.coalesce("listed_key", "stored_key").alias("object_key"),
        status.alias("status"),
        "listed_at",
        "stored_at",
        "listed_bytes",
        "stored_bytes",
    )


def start_match_stream(
    spark: SparkSession,
    listing_landing: str,
    object_landing: str,
    path: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Match the Parquet files landing in two folders and append the results to ``path``,
    each exactly once. With ``available_now`` the query takes what has landed and stops;
    objects it still waits for are kept in the checkpoint for the next run."""
    read = lambda schema, landing: spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    matched = match_objects(read(LISTING_SCHEMA, listing_landing), read(OBJECT_SCHEMA, object_landing))
    writer = matched.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Everything reported so far."""
    return spark.read.schema(MATCH_SCHEMA).parquet(path)
