"""Document fingerprints from invertible Bloom lookup sketches of paragraph parts.

A text's paragraphs are cut into parts of about eight words, at words chosen by their own
hash, so an edit changes only the parts it touches. Each part's digest is added to three
cells of a small table: a count, the sum of digests and a sum of their checks. Subtracting
two texts' tables leaves only the parts in which they differ, and cells that hold one part
give it away; taking it out uncovers more. If that stops early, both texts are sketched
again with four times the cells, until every differing part is recovered. The smallest
table is the fingerprint: two stored ones tell small differences without their texts.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm import hashing
from barbook.llm.common import read_table

#: One word in so many ends a part.
PART_WORDS = 8
#: Hash functions, and cells for each of them, a power of two, in the smallest table, which is the fingerprint.
HASHES, CELLS = 3, 4
MINUS = np.uint64(2**64 - 1)
#: Characters of text sketched at once, and bytes of text in a range of keys.
AT_ONCE, RANGE_BYTES = 400_000, 16 << 20


def parts(text: str) -> np.ndarray:
    """Digests of the text's paragraph parts; a part that comes again has another digest each time."""
    words, lines = hashing.words(text, fold_case=False)
    if not len(words):
        return words
    ends = (words % np.uint64(PART_WORDS) == 0) | np.append(lines[1:] != lines[:-1], True)
    begin = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1))
    place = np.arange(len(words)) - np.repeat(begin, np.diff(begin, append=len(words)))
    turns = np.uint64(2) * hashing.mix(np.arange(place.max() + 1, dtype=np.uint64)) + np.uint64(1)
    found = np.sort(hashing.mix(np.add.reduceat(words * turns[place], begin)))
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    earlier = (np.arange(len(found)) - np.repeat(first, np.diff(first, append=len(found)))).astype(np.uint64)
    return np.where(earlier > 0, hashing.mix(found + hashing.mix(earlier)), found)


def tables(sides: list[np.ndarray], width: int) -> np.ndarray:
    """Counts, digest sums and check sums (first axis) of every side's cells; sums wrap at 64 bits."""
    owner = np.repeat(np.arange(len(sides)), list(map(len, sides)))
    return _added(np.zeros((3, len(sides) * HASHES * width), np.uint64), owner, np.concatenate(sides), np.uint64(1), width).reshape(3, len(sides), -1)


def _check(digests: np.ndarray) -> np.ndarray:
    return hashing.mix(digests ^ np.uint64(0x5BD1E995))


def _added(cells: np.ndarray, owner: np.ndarray, digests: np.ndarray, signs: np.ndarray, width: int) -> np.ndarray:
    """``cells`` after adding each digest, times its sign, to one cell for each hash function of its owner's table."""
    values = (np.ones(len(digests), np.uint64) * signs, digests * signs, _check(digests) * signs)
    for k in range(HASHES):
        where = (hashing.mix(digests + np.uint64(977 * width + k)) & np.uint64(width - 1)).astype(np.int64) + (owner * HASHES + k) * width
        for sums, value in zip(cells, values):
            np.add.at(sums, where, value)
    return cells


def _peel(left: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Takes out of the subtracted tables ``left`` each digest that is alone in a cell, until none is.

    Returns their owners, the digests, and whether each is on the first side.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    while True:
        single = np.flatnonzero((left[0] == 1) | (left[0] == MINUS))
        signs = left[0, single]
        digests = left[1, single] * signs
        sure = _check(digests) * signs == left[2, single]
        whose, digests, signs = single[sure] // (HASHES * width), digests[sure], signs[sure]
        if not len(digests):
            return tuple(map(np.concatenate, zip(*found)))
        # A digest can be alone in several cells of its table.
        once = np.unique(digests + hashing.mix(whose.astype(np.uint64)), return_index=True)[1]
        _added(left, whose[once], digests[once], np.uint64(0) - signs[once], width)
        found.append((whose[once], digests[once], signs[once] == 1))


def differences(pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The digests that only the first and only the second text of each pair has, recovered from subtracted tables.

    The squared counts left in a table that was too small tell about how many parts differ,
    so the next try skips sizes that can't hold them.
    """
    found, widths = [None] * len(pairs), np.full(len(pairs), CELLS)
    open_ = np.arange(len(pairs))
    while len(open_):
        width = int(widths[open_].min())
        now = open_[widths[open_] == width]
        sides = {id(side): side for i in now for side in pairs[i]}
        place = {name: k for k, name in enumerate(sides)}
        first, second = (np.array([place[id(pairs[i][k])] for i in now]) for k in (0, 1))
        sketched = tables(list(sides.values()), width)
        left = (sketched[:, first] - sketched[:, second]).reshape(3, -1)
        counts = left[0].view(np.int64).astype(float).reshape(len(now), HASHES, width)
        gap = counts[:, 0].sum(1) ** 2
        likely = np.maximum(((counts**2).sum((1, 2)) / HASHES - gap / width) * width / (width - 1), gap**0.5)
        owners, digests, ahead = _peel(left, width)
        done = ~left.reshape(3, len(now), -1).any((0, 2))
        order = np.argsort(owners, kind="stable")
        ends = np.cumsum(np.bincount(owners, minlength=len(now)))
        for k, part in enumerate(np.split(order, ends[:-1])):
            if done[k]:
                found[now[k]] = digests[part[ahead[part]]], digests[part[~ahead[part]]]
        widths[now] = 4 * width
        while (small := widths[now] < likely / 2).any():
            widths[now[small]] *= 4
        open_ = np.setdiff1d(open_, now[done])
    return found


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """Each text's smallest table as text: 12 cells, each with a count, the digests' sum and that of their checks."""
    return [base64.b64encode(table.astype("<u8").tobytes()).decode() for table in tables(texts, CELLS).transpose(1, 0, 2)]


def stored_difference(first: str, second: str) -> tuple[np.ndarray, np.ndarray] | None:
    """The digests that only one of two fingerprinted texts has, for each side, or None if they are too many for the fingerprints."""
    a, b = (np.frombuffer(base64.b64decode(mark), "<u8").reshape(3, -1) for mark in (first, second))
    left = a - b
    _, digests, ahead = _peel(left, CELLS)
    return None if left.any() else (digests[ahead], digests[~ahead])


def likeness(pairs: list[tuple[np.ndarray, np.ndarray]], apart: list[tuple[np.ndarray, np.ndarray]]) -> list[float]:
    """Twice the shared parts over all parts of both texts: 1 for equal parts, 0 for none in common. ``apart`` has the pairs' differences."""
    return [1 - (len(x) + len(y)) / (len(a) + len(b)) if len(a) + len(b) else 1.0 for (a, b), (x, y) in zip(pairs, apart)]


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as many characters from the beginning of the following one."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def _with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows (part, key, text, borrowed), in which a row's next document by falling key follows it.

    Keys are cut into ranges at keys of the table. Each range also gets the document at
    the top of the range below, marked ``borrowed``, so texts are shuffled once and no
    order over all rows is needed. The lowest key's next document is the highest.
    """
    steps = [k / ranges for k in range(1, ranges + 1)]
    tops = docs.agg(F.percentile_approx("key", steps, 100 * ranges), F.max("key")).first()
    bounds = np.unique([*(tops[0] or []), *([tops[1]] if tops[1] is not None else [])])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("key")
            known = np.asarray(key.is_valid())
            values = np.asarray(key.fill_null(0))
            part = np.searchsorted(bounds, values) if len(bounds) else np.zeros(len(values), int)
            part = np.where(known, part, np.arange(len(part)) % max(1, len(bounds)))
            top = np.flatnonzero(known & np.isin(values, bounds))
            for rows, parts_, lent in ((np.arange(len(part)), part, False), (top, (part[top] + 1) % max(1, len(bounds)), True)):
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(parts_, pa.int64()), *chosen.columns, pa.array([lent] * len(rows), pa.bool_())], ["part", "key", "text", "borrowed"])

    dealt = docs.mapInArrow(deal, "part long, key long, text string, borrowed boolean")
    return dealt.repartition("part").sortWithinPartitions("part", F.col("key").isNull(), "borrowed", F.desc("key"), "text")


def fingerprint_versions(docs: DataFrame, key: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """Fingerprints of each text and of its edited version, and how alike they are.

    The edit replaces the last third of a text by the beginning of the next document, by
    falling key. Columns: the key, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1), and the digests of the
    parts that the edit took out and brought in, ``lost_parts`` and ``new_parts``. A null text
    is empty; two empty texts are alike. Equal keys follow each other by text, and a row
    without key is its own next document. Keys are integers; other columns aren't read.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = ranges or -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES) or 1

    def compared(batch: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
        keys, texts, following = zip(*batch)
        changed = [edited(t, f) for t, f in zip(texts, following)]
        known: dict[str, np.ndarray] = {}
        of = lambda t: known[t] if t in known else known.setdefault(t, parts(t))
        own, new, after = ([of(t) for t in side] for side in (texts, changed, following))
        marks = fingerprints([*own, *new])
        pairs = [*zip(own, new), *zip(own, after)]
        apart = differences(pairs)
        near = likeness(pairs, apart)
        lost, brought = ([side.view(np.int64) for side in sides] for sides in zip(*apart[: len(own)]))
        columns = [keys, [len(t) for t in texts], [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed], marks[: len(own)], marks[len(own) :], near[: len(own)], near[len(own) :], lost, brought]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "lost_parts", "new_parts"])

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, ready, size = None, [], 0
        for batch in batches:
            for part, name, body, borrowed in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and waiting[0] == part:
                    ready.append((*waiting[1:], body))
                    size += len(waiting[2]) + len(body)
                waiting = None
                if not borrowed and name is None:
                    ready.append((name, body, body))
                    size += len(body)
                elif not borrowed:
                    waiting = (part, name, body)
                if size > AT_ONCE:
                    yield compared(ready)
                    ready, size = [], 0
        if ready:
            yield compared(ready)

    told = _with_next(rows, ranges).mapInArrow(pair, "key long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, lost_parts array<long>, new_parts array<long>")
    return told.withColumnRenamed("key", key)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited version and its neighbour."""
    return fingerprint_versions(read_table(spark, folder, "documents"))
