"""Token counts of whole documents, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm import tokens
from barbook.llm.common import read_table

#: Text bytes encoded at once. Rows are grouped by bytes, not by number, so long texts don't pile up.
BATCH_BYTES = 4_000_000


def by_bytes(texts: list[str], most: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Runs of texts of about ``most`` bytes; a longer text stands alone."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def count_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of each row of ``docs``.

    Counts are those of the ``tokenizers`` library on the whole text, without begin,
    end or other added tokens; a special token's string inside a text counts as that
    token. A null or empty text has 0 bytes and 0 tokens. Rows are neither merged nor
    dropped, so repeated rows and null keys come back as they are; other columns of
    ``docs`` are not read. ``tokenizer_file`` must exist on every worker.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = tokens.encoder(tokens.PieceCounts, tokenizer_file)
        for batch in batches:
            n = [c for run in by_bytes(batch.column("text").to_pylist()) for c in counts.of(run)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n, pa.int64()), pa.compute.binary_length(batch.column("text")).cast(pa.int64())], ["key", "n_tokens", "n_bytes"])

    kind = rows.schema["key"].dataType.simpleString()
    counted = rows.mapInArrow(lengths, f"key {kind}, n_tokens long, n_bytes long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
