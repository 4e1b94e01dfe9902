"""Groups spelling variants: words that differ by one letter from a much more frequent one.

Distinct words are dealt to blocks by length and by how many letters of a few groups they
hold. One inserted, deleted or replaced letter moves a word to the same or an adjacent
block, so only those are compared. There, the matrix product of the words' letter counts
gives all squared distances at once. One edit changes them by at most two; the few pairs
that near are then compared letter by letter.

The vocabulary grows far more slowly than the texts, which are read once and counted in
each task before the counts are shuffled.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barbook.llm.common import stored

#: Characters that words consist of.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Characters of the words that are compared at once.
BLOCK_CHARS = 20_000
#: Letters whose numbers refine the blocks.
GROUPS = ("aeu", "iodn", "rstl")
#: Pairs of blocks that one task compares.
PAIRS_IN_TASK = 200


def block_steps() -> list[tuple[int, ...]]:
    """Steps in length and each group's number from a word to those one edit away, as long or longer by one. Each pair of blocks is met once."""
    letter = [tuple(int(g == c) for g in range(len(GROUPS))) for c in range(len(GROUPS) + 1)]
    replaced = [(0, *(x - y for x, y in zip(a, b))) for n, a in enumerate(letter) for b in letter[n + 1 :]]
    return [(0,) * (1 + len(GROUPS)), *replaced, *((1, *a) for a in letter)]


def word_counts(docs: DataFrame, text: str, least_chars: int, letters: str = LETTERS) -> DataFrame:
    """(word, n): how often each run of at least ``least_chars`` letters occurs, with A-Z lower-cased."""
    word = re.compile(f"[{letters}]{{{least_chars},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        told = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for value in batch.column(0).to_pylist():
                # Lower-casing bytes changes A-Z alone.
                counts.update(word.findall((value or "").encode().lower().decode()))
                if len(counts) > COUNTED:
                    yield told()
                    counts.clear()
        yield told()

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each word. Letters may share a column: one edit still changes it by one at most."""
    n = len(codes)
    return np.bincount((np.arange(n)[:, None] * 256 + (codes & 255)).ravel(), minlength=n * 256).reshape(n, 256).astype(np.float32)


def near_words(first: list[str], second: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs one edit apart. Words of ``first`` have one length, those of ``second`` too, as long or longer by one."""
    a, b = _codes(first), _codes(second)
    x, y = _letter_counts(a), _letter_counts(b)
    apart = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    i, j = np.nonzero(np.triu(apart <= 2, 1) if same else apart <= 2)
    p, q = a[i], b[j]
    if a.shape[1] == b.shape[1]:
        near = (p != q).sum(1) == 1
    else:
        # Equal up to some place, and from there on with the longer word moved by one.
        before = np.cumprod(p == q[:, :-1], axis=1).sum(1)
        after = np.cumprod((p == q[:, 1:])[:, ::-1], axis=1).sum(1)
        near = before + after >= a.shape[1]
    return i[near], j[near]


def near_pairs(counts: DataFrame) -> DataFrame:
    """(a, b) of all distinct words in ``counts`` that are one edit apart, each pair once."""
    amount = lambda letters: F.length("word") - F.length(F.translate("word", letters, ""))
    placed = counts.select("word", F.length("word").alias("length"), *(amount(g).alias(f"group_{k}") for k, g in enumerate(GROUPS)))
    block = ["length", *(f"group_{k}" for k in range(len(GROUPS)))]
    pieces = placed.groupBy(*block).agg(F.ceil(F.count("*") * F.col("length") / BLOCK_CHARS).alias("pieces"))
    packed = stored(placed.join(pieces, block).groupBy(*block, F.pmod(F.xxhash64("word"), "pieces").alias("piece")).agg(F.collect_list("word").alias("words")), "word-blocks")

    steps = block_steps()
    tasks = -(-packed.count() * len(steps) // PAIRS_IN_TASK) or 1
    step = F.explode(F.array(*(F.struct(*(F.lit(x).alias(c) for x, c in zip(s, block)), F.lit(not any(s)).alias("own")) for s in steps)))
    left = packed.withColumn("step", step).select(F.col("words").alias("first"), F.col("piece").alias("from_piece"), "step.own", *((F.col(c) + F.col("step")[c]).alias(c) for c in block))
    # Comparing takes far longer than reading, so tasks are dealt by the number of pairs and not by their size.
    met = left.repartition(tasks, *block).join(packed.repartition(tasks, *block), block).where("NOT own OR from_piece <= piece")
    met = met.select("first", F.col("words").alias("second"), F.expr("own AND from_piece = piece").alias("same"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                first, second, same = (batch.column(c)[k].as_py() for c in range(3))
                i, j = near_words(first, second, same)
                yield pa.RecordBatch.from_arrays([pa.array([w[x] for x in at], pa.string()) for w, at in ((first, i), (second, j))], ["a", "b"])

    return met.mapInArrow(compared, "a string, b string")


def spelling_variants(docs: DataFrame, text: str = "text", least_chars: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word with ``least_chars`` letters and ``least_count`` occurrences.

    ``n_near`` counts the other such words that are one inserted, deleted or replaced letter
    away. ``form`` is the most frequent of them, the first in code-point order of several,
    if it occurs at least ``ratio`` times as often as the word; else it and ``form_n`` are
    null. ``root`` is the last form when forms are followed, or the word itself. Null and
    empty texts have no words; repeated rows count again; other columns aren't read.
    """
    counts = stored(word_counts(docs, text, least_chars).where(F.col("n") >= least_count), "word-counts")
    pairs = stored(near_pairs(counts), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    known = both.join(counts.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    best = known.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("best"))
    told = counts.join(best, "word", "left").withColumn("is_form", -F.col("best.less") >= ratio * F.col("n"))
    told = stored(told.select("word", F.expr("if(is_form, best.b, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.expr("if(is_form, -best.less, null)").alias("form_n")), "forms")

    # Each round doubles the steps followed; a form is at least twice as frequent as its word, so chains are short.
    ends = told.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = stored(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not ends.where("moved").take(1):
            break
        ends = ends.drop("moved")
    return told.join(ends.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
