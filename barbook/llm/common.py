"""Shared pieces of the corpus operators: tables, folds and bounded samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.session import checkpoint_dir, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds`` (a null key counts as '')."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """All rows if there are at most ``most``, else about ``most`` of them, chosen by a hash of ``key``."""
    total = rows.count()
    if total <= most:
        return rows
    slots = 1 << 30
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(slots)) < int(slots * most / total))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, most: int) -> DataFrame:
    """(text, label) of about ``most`` labelled documents at most, outside the held-out fold.

    Rows without an id or label are left out; a document labelled twice takes its
    highest label. The sampled ids are broadcast: ``most`` bounds their number.
    """
    usable = (
        labels.select("doc_id", F.col(label).alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out)
        .groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    chosen = F.broadcast(bounded_sample(usable, "doc_id", most))
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(chosen, "doc_id").select("text", "label")


#: Columns of a table of documents that operators read or change.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but DOCUMENT_COLUMNS gathered in one, so that no operator's own column clashes with them."""
    others = [c for c in docs.columns if c not in DOCUMENT_COLUMNS]
    known = [c for c in docs.columns if c in DOCUMENT_COLUMNS]
    return docs.select(*known, F.struct(*(F.col(f"`{c}`") for c in others)).alias("set_aside")) if others else docs


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the named columns again, in that order."""
    return docs.select(*((F.col(c) if c in DOCUMENT_COLUMNS else F.col("set_aside")[c]).alias(c) for c in columns))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the shared checkpoint folder and read back.

    It cuts the lineage, so a lost executor costs no earlier step, and fixes values
    such as generated ids. The files stay, since the returned frame reads them.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
