"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed for every cell of source, language and topic. The cells' weights are
then scaled to each dimension's target shares in turn until all three hold at once, and
documents are drawn by the weight of their cell: with a probability, or several times
where a cell has fewer tokens than its target needs. Only DataFrame operations are used;
documents are read twice and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barbook.llm.common import read_table, stored

DIMENSIONS = ("source", "lang", "topic")
#: Cells at this quantile of demand, weighted by tokens, are kept once; those above it are repeated, those below it thinned.
KEPT_ONCE = 0.8
#: Rounds worked out in one query, and at most in all.
ROUNDS_AT_ONCE, ROUNDS = 4, 40


def estimated_tokens(text: Column) -> Column:
    """About the tokens of a byte-level vocabulary, three for eight characters and one for each byte beyond ASCII, and one for the text's end."""
    length = F.length(text)
    return F.coalesce(F.ceil(length * 3 / 8 + F.octet_length(text) - length), F.lit(0)) + 1


def content_topic(text: Column) -> Column:
    """What kind of material a text is, for corpora without topics: tables, figures, long reads or notes."""
    length = F.length(text)
    share = lambda characters: (length - F.length(F.translate(text, characters, ""))) / length
    return (
        F.when(F.coalesce(length, F.lit(0)) == 0, "empty").when(share("|") >= 0.02, "tables")
        .when(share("0123456789") >= 0.01, "figures").when(length >= 4000, "long reads").otherwise("notes")
    )


def tempered_targets(cells: DataFrame, power: float) -> DataFrame:
    """(dimension, value, target): each value's share of tokens to the ``power``, scaled to 1. Below 1 it lifts small values."""
    whole = Window.partitionBy("dimension")
    sides = [cells.groupBy(F.col(d).alias("value")).agg(F.sum("tokens").alias("tokens")).select(F.lit(d).alias("dimension"), "value", "tokens") for d in DIMENSIONS]
    stacked = sides[0].unionByName(sides[1]).unionByName(sides[2])
    raised = stacked.withColumn("raised", F.pow(F.col("tokens").cast("double"), F.lit(power)))
    return raised.select("dimension", "value", (F.col("raised") / F.sum("raised").over(whole)).alias("target"))


def rake(cells: DataFrame, targets: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with ``weight``, whose sums follow the targets in every dimension.

    A value without a target keeps no weight. Raking ends when every share is within
    ``tolerance`` of its target, or after ROUNDS rounds if the targets contradict
    each other, with the last dimension exact. The cells are few: one for each
    combination of values.
    """
    now = cells.withColumn("weight", F.col("tokens").cast("double"))
    for d in DIMENSIONS:
        wanted = targets.where(F.col("dimension") == d).select(F.col("value").alias("wanted"), F.col("target").alias(f"{d}_target"))
        now = now.join(wanted, F.col(d).eqNullSafe(F.col("wanted")), "left").drop("wanted").fillna(0.0, [f"{d}_target"])
    now = stored(now, "cells")
    for _ in range(0, ROUNDS, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            for d in DIMENSIONS:
                held = F.sum("weight").over(Window.partitionBy(d))
                now = now.withColumn("weight", F.when(held > 0, F.col("weight") * F.col(f"{d}_target") / held).otherwise(0.0))
        now = stored(now, "cells")
        off = [F.max(F.abs(F.col(f"{d}_held") - F.col(f"{d}_target"))) for d in DIMENSIONS]
        worst = now.withColumns({f"{d}_held": F.sum("weight").over(Window.partitionBy(d)) for d in DIMENSIONS}).agg(F.greatest(*off)).first()[0]
        if worst is None or worst <= tolerance:
            break
    return now.select(*DIMENSIONS, "tokens", "weight")


def mix(docs: DataFrame, power: float = 0.8, targets: DataFrame | None = None, topic: Column | None = None, tokens: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with ``mix_topic``, ``mix_tokens``, ``mix_weight``, ``mix_probability``, ``mix_copies`` and ``mix_selected``.

    ``docs`` has doc_id, text, source and lang. Without ``targets`` (dimension, value,
    target), each dimension's token shares are tempered by ``power``. The weight is the
    mean number of copies that a document of the cell has in the mixture, so tokens times
    weight follow the targets. ``mix_copies`` is the weight rounded up or down by a hash
    of the document's id and text, so a rerun draws the same and exact copies with the
    same id go together. A document is selected if it has a copy, and the probability is
    the chance of that. Nulls are a value of their own; every row stays, once. Existing
    columns of these names, or named ``mix_<dimension>_key``, are replaced or dropped.
    """
    topic = content_topic(F.col("text")) if topic is None else topic
    tokens = estimated_tokens(F.col("text")) if tokens is None else tokens
    placed = docs.drop("mix_weight", "mix_probability", "mix_copies", "mix_selected", *(f"mix_{d}_key" for d in DIMENSIONS)).withColumns({"mix_topic": topic, "mix_tokens": tokens})
    cells = stored(placed.groupBy("source", "lang", F.col("mix_topic").alias("topic")).agg(F.sum("mix_tokens").alias("tokens")), "cells")
    raked = rake(cells, targets if targets is not None else tempered_targets(cells, power)).withColumn("lift", F.col("weight") / F.col("tokens"))
    once = raked.where("lift > 0").agg(F.expr(f"percentile(lift, {KEPT_ONCE}, tokens)")).first()[0] or 1.0
    chance = stored(raked.select(*(F.col(d).alias(f"mix_{d}_key") for d in DIMENSIONS), (F.col("lift") / once).alias("mix_weight")), "chances")
    same = F.col("source").eqNullSafe(F.col("mix_source_key")) & F.col("lang").eqNullSafe(F.col("mix_lang_key")) & F.col("mix_topic").eqNullSafe(F.col("mix_topic_key"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    weight = F.col("mix_weight")
    copies = F.floor(weight) + (drawn < weight - F.floor(weight)).cast("long")
    told = placed.join(chance, same, "left").withColumns({"mix_probability": F.least(F.lit(1.0), weight), "mix_copies": copies, "mix_selected": copies > 0})
    return told.drop(*(f"mix_{d}_key" for d in DIMENSIONS))


def drawn_copies(mixed: DataFrame) -> DataFrame:
    """The mixture itself: each row of ``mix``'s result as many times as it has copies."""
    return mixed.where("mix_selected").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).drop("mix_copy")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cell, its weight in the target mixture, and how often it is drawn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    told = {"topic": "mix_topic", "tokens": "mix_tokens", "weight": "mix_weight", "probability": "mix_probability", "copies": "mix_copies", "selected": "mix_selected"}
    return mix(docs).select("doc_id", "source", "lang", *(F.col(c).alias(name) for name, c in told.items()))
