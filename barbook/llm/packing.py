"""Packing documents into training sequences by harmonic classes.

A document is cut into full sequences, then into pieces of half, a quarter, an
eighth... of the capacity, and a short tail. A piece of length n belongs to class
k = capacity // n, and a sequence of class k holds exactly k pieces. So every class
fills its sequences on its own, and every worker packs its rows without a shuffle or
a word to the others. Only the tails leave padding, less than a piece's length each.
Pieces left in unfilled classes at a worker's end share sequences in order, cut where
one is full: each worker has at most one sequence that is mostly padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm import tokens
from barbook.llm.common import read_table

#: Pieces shorter than this aren't cut further.
SHORTEST = 64
#: Documents packed between two result batches.
BATCH_ROWS = 2_000

#: (key, first token, ids, tokens of the whole document)
Piece = tuple[object, int, bytes, int]


def cut(length: int, capacity: int, shortest: int = SHORTEST) -> list[int]:
    """Piece lengths of a document: full sequences, halves down to ``shortest``, the tail."""
    sizes = [capacity] * (length // capacity)
    rest, size = length % capacity, capacity // 2
    while size >= max(shortest, 1):
        if rest >= size:
            sizes.append(size)
            rest -= size
        size //= 2
    return sizes + [rest] * (rest > 0)


class HarmonicPacker:
    """Sequences of one worker. Open classes hold fewer than ``capacity`` tokens each."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[Piece]] = {}
        self.rows: list[tuple] = []

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((key, start, n, zlib.crc32(ids), total, self.sequence, offset))
            offset += n
        self.sequence += 1

    def add(self, key: object, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        for n in cut(total, self.capacity):
            piece, k = (key, start, ids[4 * start : 4 * (start + n)], total), self.capacity // n
            start += n
            pieces = self.open.setdefault(k, [])
            pieces.append(piece)
            if len(pieces) == k:
                self.close(self.open.pop(k))

    def finish(self) -> None:
        """Packs what open classes hold, in order of class."""
        run, free = [], self.capacity
        for key, start, ids, total in [p for k in sorted(self.open) for p in self.open[k]]:
            while ids:
                part, ids = ids[: 4 * free], ids[4 * free :]
                run.append((key, start, part, total))
                start, free = start + len(part) // 4, free - len(part) // 4
                if not free:
                    self.close(run)
                    run, free = [], self.capacity
        if run:
            self.close(run)
        self.open = {}

    def taken(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, separator: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: where it begins in its document and in its sequence.

    A document's ids are those of its whole text and then ``separator``; a null or
    empty text is the separator alone. Each id lies in exactly one piece. The columns
    are the key, ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``. Repeated
    rows and null keys are packed like any other row; other columns are not read.
    A sequence id joins the input partition's number and a count within it, so a task
    that runs again gives the same ids.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    end = separator.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, packer, schema = tokens.encoder(tokens.TextIds, tokenizer_file), HarmonicPacker(capacity, TaskContext.get().partitionId() << 40), None

        def result() -> pa.RecordBatch:
            columns = list(zip(*packer.taken())) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([("key", batch.schema.field("key").type), *((n, pa.int64()) for n in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))])
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                for name, body in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                    packer.add(name, ids.of(body) + end)
                yield result()
        if schema:
            packer.finish()
            yield result()

    out = rows.mapInArrow(packed, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return out.withColumnRenamed("key", key)


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, folder, "documents"), path)
