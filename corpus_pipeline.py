"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents with the
same columns; mixing may repeat some. The last returns the pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm import mixing, near_duplicates, packing, quality, secret_scan
from barbook.llm.common import read_table, restored, set_aside, stored


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def accept_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose probability of good quality is below 0.3."""
    scored = quality.score_quality(set_aside(docs), quality.learnt_from(spark, docs, folder), score="quality_score")
    return restored(scored.where(F.col("quality_score") >= 0.3), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near duplicates; repeated rows count as duplicates."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = classes.where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    rows = set_aside(docs).join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return restored(rows.dropDuplicates(["doc_id", "text"]), docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every secret in the texts by a mark."""
    ledger = secret_scan.scan_new_blobs(docs, secret_scan.new_ledger(spark))
    found = secret_scan.findings_by_path(set_aside(docs), ledger)
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secret_spans")))
    n_chars = F.when(F.size("secret_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return restored(clean.withColumn("n_chars", n_chars), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents, rare ones several times, so that large sources, languages and topics weigh less."""
    return restored(mixing.drawn_copies(mixing.mix(set_aside(docs))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", accept_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's result is stored before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
