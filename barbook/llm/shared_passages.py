"""Removes passages that an earlier document holds too, word for word.

A window is a run of consecutive words. Documents are dealt to parts of a bounded size.

1. Each part enters its distinct windows in a count-min sketch. The parts' sketches are
   merged block by block. A window's estimate is the least of its cells; it can be too high
   but never too low, so a window estimated once is in one part only.
2. Only windows estimated repeated are grouped exactly, by a 96-bit hash, to find the lowest
   document that holds each. What repeats within a part is found there.

Parts send each window once, however many of their documents hold it, so a passage shared by
a third of all documents costs no more than any other. They get one bit a window back.
Parts times blocks rows are exchanged: for corpora far above 10 TB, raise ``part_bytes``.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm import hashing
from barbook.llm.common import read_table

#: Text bytes of a part, and of the windows that one block of the sketch stands for.
PART_BYTES = 16 << 20
#: Cells (as a power of two) in one block of each of the sketch's two rows: about six for each window.
CELL_BITS = 24
#: Steps that parts get answers for.
SKETCHED, GROUPED = 0, 1

_draw = np.random.default_rng(31)
_TURN = _draw.integers(1, 2**63, (2, 64), np.uint64) | np.uint64(1)
_NO_KEY = np.iinfo(np.int64).max

REPLY = pa.schema([("part", pa.int32()), ("step", pa.int32()), ("block", pa.int32()), ("bits", pa.binary())])
SKETCH = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("cells", pa.binary()), ("others", pa.binary())])
EXACT = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("hash", pa.binary()), ("more", pa.binary()), ("low", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def _pack(values: np.ndarray) -> bytes:
    """Integers byte by byte, all lowest bytes first, so that the shuffle's compression drops high zero bytes."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


class _Part:
    """The windows of one part: their order by hash, which of them are new in that order, and the distinct hashes."""

    def __init__(self, table: pa.Table, words: int):
        keys = table["key"].to_numpy(zero_copy_only=False) if not table["key"].null_count else np.array([_NO_KEY if k is None else k for k in table["key"].to_pylist()], np.int64)
        order = np.argsort(keys, kind="stable")
        self.rows, self.keys = order, keys[order].astype(np.int64)
        column = table["text"]
        hashed = [hashing.words(column[int(i)].as_py() or "", fold_case=False)[0] for i in order]
        self.ends = np.cumsum([len(w) for w in hashed], dtype=np.int64)
        joined = np.concatenate([*hashed, np.zeros(0, np.uint64)])
        count = max(0, len(joined) - words + 1)
        doc = np.repeat(np.arange(len(hashed)), [len(w) for w in hashed])[:count]
        self.at = np.flatnonzero(np.arange(count) + words <= self.ends[doc]) if count else np.zeros(0, np.int64)
        self.doc = doc[self.at]

        def rolled(turn: np.ndarray, some: np.ndarray) -> np.ndarray:
            at = self.at[some]
            total = np.full(len(at), words, np.uint64)
            for k in range(words):
                total += joined[at + k] * turn[k]
            return hashing.mix(total)

        hashes = rolled(_TURN[0], slice(None))
        self.order = np.argsort(hashes)
        hashes = hashes[self.order]
        self.new = np.ones(len(hashes), bool)
        self.new[1:] = hashes[1:] != hashes[:-1]
        self.hash, self.rolled = hashes[self.new], rolled

    def first(self) -> np.ndarray:
        """Where each window stands first. Documents are in order of their keys, so that one has the lowest."""
        return np.minimum.reduceat(self.order, np.flatnonzero(self.new)) if len(self.order) else self.order


def _cut(values: np.ndarray, blocks: int) -> np.ndarray:
    """Bounds of the blocks' runs in sorted hashes; a block is named by the highest bits."""
    bits = blocks.bit_length() - 1
    edges = np.arange(1, blocks, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
    return np.concatenate(([0], np.searchsorted(values, edges), [len(values)]))


def _cells(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's cell in the sketch's first row, and the last 16 bits of that in the second, which lies near it."""
    first = (hashes << np.uint64(blocks.bit_length() - 1)) >> np.uint64(64 - CELL_BITS)
    return first.astype(np.uint32), hashing.mix(hashes).astype(np.uint16)


def _answers(replies: pa.Table, step: int, hashes: np.ndarray, blocks: int) -> np.ndarray:
    """What was answered for each window sent, put together from all blocks."""
    known = {b: bits for s, b, bits in zip(*(replies[c].to_pylist() for c in ("step", "block", "bits"))) if s == step}
    bits = [np.unpackbits(np.frombuffer(known[b], np.uint8), count=n) for b, n in enumerate(np.diff(_cut(hashes, blocks))) if n]
    return np.concatenate([*bits, np.zeros(0, np.uint8)]).astype(bool)


def _merge_sketches(table: pa.Table) -> list[bytes]:
    """For every part, whether each of its windows is estimated in another part too.

    Counts of parts beyond one don't matter, so two bitmaps hold a row's cells.
    """
    rows = []
    for cells, others in zip(table["cells"].to_pylist(), table["others"].to_pylist()):
        first = _unpack_sorted(cells, np.uint32)
        rows.append((first, first >> np.uint32(16) << np.uint32(16) | _unpack(others, np.uint16)))
    estimate = [np.ones(len(first), bool) for first, _ in rows]
    for r in range(2):
        seen, again = np.zeros(1 << CELL_BITS, bool), np.zeros(1 << CELL_BITS, bool)
        for row in rows:
            before = row[r][seen[row[r]]]
            again[before] = True
            seen[row[r]] = True
        for found, row in zip(estimate, rows):
            found &= again[row[r]]
    return [np.packbits(found).tobytes() for found in estimate]


def _merge_windows(table: pa.Table) -> list[bytes]:
    """For every part, whether each of its windows is in a document with a lower key than the part's own."""
    columns = [[f(d, k) for d in table[c].to_pylist()] for c, f, k in (("hash", _unpack_sorted, np.uint64), ("more", _unpack, np.uint32), ("low", _unpack, np.int64))]
    sizes = [len(h) for h in columns[0]]
    hashes, more, low = map(np.concatenate, columns)
    order = np.lexsort((low, more, hashes))
    starts = np.ones(len(order), bool)
    starts[1:] = (np.diff(hashes[order]) != 0) | (np.diff(more[order]) != 0)
    lowest = np.empty_like(low)
    lowest[order] = low[order][starts][np.cumsum(starts) - 1]
    return [np.packbits(x).tobytes() for x in np.split(lowest < low, np.cumsum(sizes)[:-1])]


def remove_shared_passages(docs: DataFrame, words: int = 13, key: str = "doc_id", text: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """(key, n_words, n_removed, kept_text) of each row of ``docs``.

    Words are separated by ASCII white space and compared as they are. Each word goes that
    lies in a run of ``words`` words which also starts in a document with a smaller key;
    the kept words are joined by one space. All runs are judged on the input. A null text
    has no words, and a text with fewer than ``words`` words keeps them all. Rows with the
    same key don't affect each other. A null key is greater than any other. ``key`` is a
    whole number; other columns aren't read.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    blocks = 1 << (parts - 1).bit_length()
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key", "text"), F.lit(parts)).cast("int"))

    def sent(schema: pa.Schema, own: int, hashes: np.ndarray, *columns: tuple) -> pa.Table:
        """A row for each block with the packed values of its windows."""
        edges = _cut(hashes, blocks)
        out = [(b, own, *(pack(values[i:j]) for pack, values in columns)) for b, (i, j) in enumerate(zip(edges, edges[1:])) if j > i]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * len(schema), schema.types)], schema=schema)

    def sketch(table: pa.Table) -> pa.Table:
        hashes = _Part(table, words).hash
        cells, others = _cells(hashes, blocks)
        return sent(SKETCH, table["part"][0].as_py(), hashes, (_pack_sorted, cells), (_pack, others))

    def answers(merge, step: int):
        def answered(table: pa.Table) -> pa.Table:
            columns = [table["part"].combine_chunks(), pa.array([step] * len(table), pa.int32()), table["block"].combine_chunks(), pa.array(merge(table), pa.binary())]
            return pa.Table.from_arrays(columns, schema=REPLY)

        return answered

    def exact(table: pa.Table, told: pa.Table) -> pa.Table:
        part = _Part(table, words)
        again = _answers(told, SKETCHED, part.hash, blocks)
        first = part.first()[again]
        more = (part.rolled(_TURN[1], first) >> np.uint64(32)).astype(np.uint32)
        return sent(EXACT, table["part"][0].as_py(), part.hash[again], (_pack_sorted, part.hash[again]), (_pack, more), (_pack, part.keys[part.doc[first]]))

    def clean(table: pa.Table, told: pa.Table) -> pa.Table:
        part = _Part(table, words)
        earlier = _answers(told, SKETCHED, part.hash, blocks)
        earlier[earlier] = _answers(told, GROUPED, part.hash[earlier], blocks)
        place, low = np.cumsum(part.new) - 1, part.keys[part.doc[part.first()]]
        gone = part.at[part.order[earlier[place] | (low[place] < part.keys[part.doc[part.order]])]]
        cover = np.zeros((part.ends[-1] if len(part.ends) else 0) + 1, np.int32)
        cover[gone] += 1
        cover[gone + words] -= 1
        kept = np.cumsum(cover)[:-1] == 0
        counts, removed, texts = [], [], []
        for row, begin, end in zip(part.rows, np.concatenate(([0], part.ends[:-1])), part.ends):
            found, keep = (table["text"][int(row)].as_py() or "").encode().split(), kept[begin:end]
            counts.append(len(found))
            removed.append(int(len(keep) - np.count_nonzero(keep)))
            texts.append(b" ".join(compress(found, keep.tolist()) if removed[-1] else found))
        return pa.Table.from_arrays([table["key"].take(pa.array(part.rows)).combine_chunks(), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())], names=["key", "n_words", "n_removed", "kept_text"])

    # Every step groups the same documents by part, so Spark deals the texts once.
    by_part = lambda: dealt.groupBy("part")
    sketched = by_part().applyInArrow(sketch, _ddl(SKETCH)).groupBy("block").applyInArrow(answers(_merge_sketches, SKETCHED), _ddl(REPLY))
    grouped = by_part().cogroup(sketched.groupBy("part")).applyInArrow(exact, _ddl(EXACT)).groupBy("block").applyInArrow(answers(_merge_windows, GROUPED), _ddl(REPLY))
    told = by_part().cogroup(sketched.unionByName(grouped).groupBy("part")).applyInArrow(clean, "key long, n_words long, n_removed long, kept_text string")
    return told.withColumnRenamed("key", key)


def documents_without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many of them an earlier document's passages hold, and a digest of the rest."""
    clean = remove_shared_passages(read_table(spark, folder, "documents"))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
