"""Near-duplicate classes of documents by MinHash bands and odd sketches.

1. A document's set holds the hashes of its distinct word shingles. Documents with
   equal sets form one class at once; everything after works on classes.
2. MinHash values, four to a band, give each class one bucket per band. The same values,
   folded into a bitmap by parity, are its odd sketch: the number of bits in which two
   sketches differ tells high similarities apart. The set's own parity bitmap follows it.
3. In every bucket all members are compared with one hub, the member that shares the most
   buckets. So a bucket full of copies costs about one comparison a member. Members that
   are still in another component than the hub are then compared with all the rest. Those
   of a large bucket, such as the texts made from one template, meet in blocks, which
   compare sketches in bulk and return only pairs that may be similar enough. No link
   between two components is missed.
4. Sketches rule out pairs that are clearly too different; the others are confirmed on
   their full shingle sets, and the links' connected components are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm import hashing
from barbook.llm.common import read_table, stored
from barbook.llm.components import components

#: Bands and values in each: of pairs at a similarity of 0.75, one in 40,000 shares no bucket.
BANDS, ROWS = 28, 4
SAMPLES = BANDS * ROWS
#: Bits of an odd sketch, and of the parity bitmap of the set itself.
BITS, SET_BITS = 512, 1024
#: Turns in which all members of a bucket meet one hub, before the members still apart meet all others.
HUB_TURNS = 1
#: Members of a bucket up to which a join compares those still apart; larger buckets are compared in blocks.
FEW = 64
#: Members of a large bucket in one block.
BLOCK = 4096
#: Shingles hashed at once.
AT_ONCE = 60_000

_draw = np.random.default_rng(23)
_FACTOR = _draw.integers(1, 2**63, SAMPLES, np.uint64) | np.uint64(1)
_SHIFT = _draw.integers(1, 2**63, SAMPLES, np.uint64)
_TURN = _draw.integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def shingles(text: str, words: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; fewer words are one run, none an empty set."""
    w = hashing.words(text, fold_case=True)[0]
    n = min(words, len(w))
    if not n:
        return w
    total = np.full(len(w) - n + 1, n, np.uint64)
    for k in range(n):
        total += w[k : len(w) - n + 1 + k] * _TURN[k]
    return np.unique(hashing.mix(total))


def parity(rows: np.ndarray, bits: np.ndarray, width: int, count: int) -> np.ndarray:
    """For each row a bitmap, as 64-bit words, of the bits that occur an odd number of times."""
    odd = np.bincount((rows * width + bits.astype(np.int64)).ravel(), minlength=count * width).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, width), axis=1).view(np.int64)


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys (one column per band) of non-empty sets, and their odd sketches followed by their own parity."""
    joined, begin = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    lowest = np.stack([np.minimum.reduceat(joined * _FACTOR[k] + _SHIFT[k], begin) for k in range(SAMPLES)], 1)
    lowest = hashing.mix(lowest + np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys = hashing.mix((lowest.reshape(-1, BANDS, ROWS) * _TURN[:ROWS]).sum(2, dtype=np.uint64))
    owner = np.arange(len(sets))
    samples = parity(owner[:, None], lowest % np.uint64(BITS), BITS, len(sets))
    whole = parity(np.repeat(owner, [len(x) for x in sets]), joined % np.uint64(SET_BITS), SET_BITS, len(sets))
    return keys.view(np.int64), np.concatenate((samples, whole), 1)


def allowed_difference(least: float) -> int:
    """Sketch bits in which two sets of similarity ``least`` practically never exceed."""
    apart = SAMPLES * (1 - least) + 4.5 * (SAMPLES * least * (1 - least)) ** 0.5
    bits = BITS / 2 * (1 - np.exp(-4 * apart / BITS))
    return int(bits + 2 * bits**0.5)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _sketched(rows: DataFrame, words: int) -> DataFrame:
    """``rows`` (key, text) with n_shingles, set_id, buckets and sketch; the last three are null for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts, at = whole.column("text").to_pylist(), 0
            while at < len(texts):
                sets, size = [], 0
                while at + len(sets) < len(texts) and size < AT_ONCE:
                    sets.append(shingles(texts[at + len(sets)] or "", words))
                    size += len(sets[-1])
                part, at = whole.slice(at, len(sets)), at + len(sets)
                full = np.array([len(s) > 0 for s in sets])
                place = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)
                some = [s for s in sets if len(s)] or [np.ones(1, np.uint64)]
                keys, sketches = signatures(some)
                ids = [int(s.sum(dtype=np.uint64)).to_bytes(8, "little") + int(hashing.mix(s + np.uint64(1)).sum(dtype=np.uint64)).to_bytes(8, "little") for s in some]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.binary()).take(place), _lists(keys).take(place), _lists(sketches).take(place)], [*part.schema.names, "n_shingles", "set_id", "buckets", "sketch"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"key {kind}, text string, n_shingles long, set_id binary, buckets array<long>, sketch array<long>")


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two members leave the similarity possible."""
    apart = [F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range((BITS + SET_BITS) // 64)]
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    # Each shingle that only one set holds flips one bit, so the sets differ in at least as many shingles as bits.
    whole = (100 + percent) * sum(apart[BITS // 64 :], F.lit(0)) <= (100 - percent) * (n + m)
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (sum(apart[: BITS // 64], F.lit(0)) <= allowed_difference(percent / 100)) & whole


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(first: pd.Series, second: pd.Series) -> pd.Series:
        known = lru_cache(maxsize=4096)(lambda text: shingles(text, words))
        out = []
        for a, b in zip(first, second):
            a, b = sorted((known(a), known(b)), key=len)
            common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    of = lambda node: texts.select(F.col("node").alias(node), F.col("text").alias(f"text_{node}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").where(similar("text_a", "text_b")).select("a", "b")


def _met_in_blocks(split: DataFrame, percent: int) -> DataFrame:
    """(a, b) of each bucket's members with different roots whose sizes and sketches leave the similarity possible.

    ``split`` holds (bucket, size, node, root, hub_root, n_shingles, sketch). A bucket's
    members are dealt to blocks of about ``BLOCK``, and every two blocks meet in one task.
    Only pairs that may be similar enough leave it. Members of the hub's component
    don't meet each other.
    """
    most, odd_words = allowed_difference(percent / 100), BITS // 64

    def meet(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("n_shingles")
        node, root, size, own, apart = (cell[c].to_numpy() for c in ("node", "root", "n_shingles", "own", "apart"))
        sketch = cell["sketch"].combine_chunks().flatten().to_numpy().reshape(len(node), -1).T.copy()
        within = cell["low"][0] == cell["high"][0]
        begin, end = np.searchsorted(100 * size, percent * size), np.searchsorted(percent * size, 100 * size, "right")
        differ = lambda words, of, i: np.bitwise_count((words[:, of] ^ words[:, i : i + 1]).view(np.uint64)).sum(0, dtype=np.int64)
        found = [np.zeros((2, 0), np.int64)]
        for i in np.flatnonzero(apart):
            at = begin[i] + np.flatnonzero(differ(sketch[:odd_words], slice(begin[i], end[i]), i) <= most)
            at = at[(root[at] != root[i]) & (~apart[at] | (node[at] > node[i])) & (within | (own[at] != own[i]))]
            # As in _alike: sets differ in at least as many shingles as parity bits.
            at = at[(100 + percent) * differ(sketch[odd_words:], at, i) <= (100 - percent) * (size[at] + size[i])]
            found.append(np.stack((np.maximum(node[at], node[i]), np.minimum(node[at], node[i]))))
        a, b = np.concatenate(found, 1)
        return pa.table({"a": a, "b": b})

    blocks = F.ceil(F.col("size") / BLOCK)
    dealt = split.withColumn("own", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cells = dealt.select(
        "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
        "node", "root", (F.col("root") != F.col("hub_root")).alias("apart"), "n_shingles", "sketch",
    )
    return cells.groupBy("bucket", "low", "high").applyInArrow(meet, "a long, b long")


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """(key, n_shingles, component_id, kept) of each row of ``docs``.

    Two documents are linked if their sets of ``words``-word shingles, with A-Z
    lower-cased, have a Jaccard similarity of at least ``percent`` / 100; a component is
    all that links reach, and its id the lowest key in it. A text without words has an
    empty set and stays alone. Rows that share a key are compared by their own texts.
    A null key is never lowest; a component without keys has a null id and is kept.
    Other columns aren't read.
    """
    rows = stored(_sketched(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), words), "sketches")
    classes = stored(
        rows.where("n_shingles > 0").select("set_id", "n_shingles", "buckets", "sketch").dropDuplicates(["set_id"])
        .withColumn("node", F.monotonically_increasing_id()), "classes")

    places = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(places.join(shared, "bucket"), "members")
    votes = members.groupBy("node").agg(F.sum("size").alias("votes"))
    members = stored(members.join(votes, "node").join(classes.select("node", "n_shingles", "sketch"), "node").drop("size"), "members")
    in_buckets = members.select("node").distinct().join(classes, "node").select("node", "set_id")
    texts = stored(rows.select("set_id", "text").join(in_buckets, "set_id").dropDuplicates(["node"]).select("node", "text"), "texts")

    links = tested = roots = None
    either = F.greatest("m.node", "o.node").alias("a"), F.least("m.node", "o.node").alias("b")
    for turn in range(HUB_TURNS + 1):
        placed = members.withColumn("root", F.col("node")) if roots is None else members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        rank = F.struct(F.col("votes") if turn == 0 else F.xxhash64(F.lit(turn), "bucket", "node"), "node")
        hubs = (
            placed.groupBy("bucket").agg(F.max_by(F.struct("node", "root", "n_shingles", "sketch"), rank).alias("hub"), F.min("root").alias("first"), F.max("root").alias("last"), F.count("*").alias("size"))
            .where("first != last").select("bucket", "size", "hub.*")
        )
        if turn < HUB_TURNS:
            near = placed.alias("m").join(hubs.alias("o"), "bucket").where(F.col("m.root") != F.col("o.root")).where(_alike("m", "o", percent))
            pairs = near.select(*either)
        else:
            split = stored(placed.join(hubs.select("bucket", "size", F.col("root").alias("hub_root")), "bucket"), "split")
            few = split.where(F.col("size") <= FEW)
            once = (F.col("o.root") == F.col("o.hub_root")) | (F.col("m.node") < F.col("o.node"))
            near = few.where("root != hub_root").alias("m").join(few.alias("o"), (F.col("m.bucket") == F.col("o.bucket")) & (F.col("m.root") != F.col("o.root")) & once & _alike("m", "o", percent))
            pairs = near.select(*either).unionByName(_met_in_blocks(split.where(F.col("size") > FEW), percent))
        pairs = pairs.distinct()
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        found = stored(_confirmed(pairs, texts, words, percent), "confirmed")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = found if links is None else links.unionByName(found)
        if turn == 0 or found.take(1):
            roots = stored(components(links), "roots")
    final = roots

    lowest = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("low"))
    named = classes.select("set_id", "node").join(final, "node", "left").select("set_id", F.coalesce("root", "node").alias("root")).join(lowest, "set_id")
    named = named.join(named.groupBy("root").agg(F.min("low").alias("component_id")), "root").select("set_id", "component_id")
    told = rows.select("key", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key"))
    return told.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), F.col("key").eqNullSafe(component).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates; the lowest id of each class is kept."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
