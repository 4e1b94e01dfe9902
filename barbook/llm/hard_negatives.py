"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The rows are indexed by a multiway hyperplane tree. Every node has a few split points, and a
row belongs below the nearest one. For each split point the node keeps the ranges of its
distances to the rows below every sibling. One extra component gives all rows the same
length, so a higher inner product always means a shorter distance, and a window of scores is
a ring around the anchor. A subtree is left out if a ring can't meet one of its ranges;
leaves that remain are searched exactly.

The tree is drawn from a bounded sample and sent to all tasks; anchors and rows meet in
shuffles, so neither passes the driver. A large leaf is cut into slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barbook.llm.common import bounded_sample, stored
from barbook.llm.vector_search import products

#: Rows that the tree is drawn from; split points of a node; sampled rows below which a node is a leaf.
SAMPLE, FANOUT, LEAF = 4096, 8, 128
#: Rows of one slice of a leaf, and searches that meet it at once.
SLICE, TOGETHER = 65_536, 65_536
#: Searches and rows whose products are worked out at once.
ASKS_AT_ONCE, ROWS_AT_ONCE = 256, 8192

NONE = np.iinfo(np.int64).min
ASK = "anchor long, positive long, label long, v array<double>, low long, high long"


@dataclass
class Node:
    """Split points, and for each child its subtree or leaf number. ``low[i, j]`` to ``high[i, j]`` is how far the rows below child j are from split point i."""

    points: np.ndarray
    children: list = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T))


def grow(rows: np.ndarray, leaves: Iterator[int]) -> Node | int:
    """A tree over the sampled rows, its leaves numbered in order. Each split point is the row farthest from those before it."""
    if len(rows) < LEAF:
        return next(leaves)
    chosen, far = [0], _distances(rows, rows[:1])[:, 0]
    while len(chosen) < FANOUT and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, _distances(rows, rows[chosen[-1:]])[:, 0])
    if len(chosen) == 1:
        return next(leaves)
    nearest = _distances(rows, rows[chosen]).argmin(1)
    return Node(rows[chosen], [grow(rows[nearest == j], leaves) for j in range(len(chosen))])


def descend(node: Node | int, rows: np.ndarray, at: np.ndarray, leaf: np.ndarray, path: np.ndarray, depth: int = 0) -> None:
    """Sets the leaf of the rows ``at``, and their distances to all split points on the way there."""
    if not isinstance(node, Node):
        leaf[at] = node
        return
    far = _distances(rows[at], node.points)
    path[at, depth * FANOUT : depth * FANOUT + far.shape[1]] = far
    nearest = far.argmin(1)
    for j, child in enumerate(node.children):
        descend(child, rows, at[nearest == j], leaf, path, depth + 1)


def depth_of(node: Node | int) -> int:
    return 1 + max(map(depth_of, node.children)) if isinstance(node, Node) else 0


def set_ranges(node: Node | int, ranges: dict[int, tuple[np.ndarray, np.ndarray]], depth: int = 0) -> list[int]:
    """Fills in every node's ranges from those of its leaves, and returns the leaves."""
    if not isinstance(node, Node):
        return [node]
    place, n = slice(depth * FANOUT, depth * FANOUT + len(node.points)), len(node.points)
    node.low, node.high = np.full((n, n), np.inf), np.full((n, n), -np.inf)
    below = [set_ranges(child, ranges, depth + 1) for child in node.children]
    for j, leaves in enumerate(below):
        for low, high in (ranges[x] for x in leaves if x in ranges):
            node.low[:, j], node.high[:, j] = np.minimum(node.low[:, j], low[place]), np.maximum(node.high[:, j], high[place])
    return [x for leaves in below for x in leaves]


def reachable(node: Node | int, asks: np.ndarray, near: np.ndarray, far: np.ndarray, at: np.ndarray, slack: float) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, asks) for every leaf that may hold rows between ``near`` and ``far`` from an ask."""
    if not isinstance(node, Node):
        yield node, at
    elif len(at):
        to, inner, outer = _distances(asks[at], node.points), near[at, None] - slack, far[at, None] + slack
        for j, child in enumerate(node.children):
            meets = (node.low[:, j] <= to + outer) & (node.high[:, j] >= np.maximum(to - outer, inner - to))
            yield from reachable(child, asks, near, far, at[meets.all(1)], slack)


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float) if len(vectors) else np.zeros((0, 1))


def allowed(ask: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, score: np.ndarray, same: bool) -> np.ndarray:
    """Whether each row is another one than the anchor, of the wanted label and in the window."""
    of = lambda c: ask[c].to_numpy()[:, None]
    return ((labels == of("label")) == same) & (ids != of("anchor")) & (score >= of("low")) & (score <= of("high"))


def best_rows(asks: pd.DataFrame, rows: pd.DataFrame, same: bool, k: int) -> pd.DataFrame:
    """Each ask's k highest scores (ties: smaller id) among ``rows`` that are allowed."""
    rows = rows.sort_values("id", kind="stable")
    ids, labels, v, q = rows["id"].to_numpy(), rows["label"].to_numpy(), _stack(rows["v"]), _stack(asks["v"])
    found = []
    for a in range(0, len(asks), ASKS_AT_ONCE):
        part = asks.iloc[a : a + ASKS_AT_ONCE]
        for r in range(0, len(rows), ROWS_AT_ONCE):
            end = r + ROWS_AT_ONCE
            score = products(q[a : a + ASKS_AT_ONCE], v[r:end])
            score = np.where(allowed(part, ids[r:end], labels[r:end], score, same), score, NONE)
            last = np.partition(score, -k, 1)[:, -k, None] if score.shape[1] > k else np.full((len(part), 1), NONE)
            tied = (score == last) & (score > NONE)
            ask, row = np.nonzero((score > last) | tied & (np.cumsum(tied, 1) <= k))
            found.append(np.stack((a + ask, ids[r + row], score[ask, row])))
    ask, row, score = np.concatenate(found, 1)
    order = np.lexsort((row, -score, ask))
    ask, row, score = ask[order], row[order], score[order]
    top = np.arange(len(ask)) - np.searchsorted(ask, ask) < k
    return pd.DataFrame({"anchor": asks["anchor"].to_numpy()[ask[top]], "positive": asks["positive"].astype("Int64").array[ask[top]], "id": row[top], "score": score[top]})


class Index:
    """Rows (id, label, v) of whole numbers, dealt to the leaves of a tree."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
        sample = bounded_sample(rows, "id", SAMPLE).toPandas().sort_values("id", kind="stable")
        self.length = int(sample["v"].map(len).mode()[0]) if len(sample) else 0
        self.known = sample[sample["v"].map(len) == self.length]
        rows = rows.where(F.size("v") == self.length)
        self.longest = longest = rows.agg(F.max(square)).first()[0] or 0.0
        leaves = iter(range(1 << 20))
        known = _stack(self.known["v"])
        self.tree = tree = grow(self.lifted(known), leaves)
        width = max(1, depth_of(tree) * FANOUT)
        lift = self.lifted

        def placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    leaf, path = np.zeros(len(frame), np.int32), np.zeros((len(frame), width))
                    descend(tree, lift(_stack(frame["v"])), np.arange(len(frame)), leaf, path)
                    yield frame.assign(leaf=leaf, path=list(path))

        self.rows = stored(rows.mapInPandas(placed, "id long, label long, v array<double>, leaf int, path array<double>"), "leaves")
        sides = [f(F.col("path")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(width)]
        # One row for each leaf, whose number the sample bounds.
        ranges = self.rows.groupBy("leaf").agg(F.count("*").alias("n"), *sides).collect()
        self.slices = {r["leaf"]: -(-r["n"] // SLICE) for r in ranges}
        set_ranges(tree, {r["leaf"]: (np.array(r[2 : 2 + width]), np.array(r[2 + width :])) for r in ranges})
        self.slack = 1e-6 * (1 + longest**0.5)

    @property
    def lifted(self):
        longest = self.longest
        return lambda v: np.concatenate((v, np.sqrt(np.maximum(0, longest - (v * v).sum(1)))[:, None]), 1)

    def search(self, asks: DataFrame, same: bool, k: int) -> DataFrame:
        """(anchor, positive, id, score, rank): for each ask, a row of ASK, the k best rows with ``low`` <= score <= ``high`` whose label is the same or another one."""
        asks = stored(asks, "asks")
        groups = max(1, -(-asks.count() // TOGETHER))
        if not self.slices:
            return self.spark.createDataFrame([], "anchor long, positive long, id long, score long, rank int")
        tree, slices, slack, longest = self.tree, self.slices, self.slack, self.longest
        ids, labels, known = self.known["id"].to_numpy(), self.known["label"].to_numpy(), _stack(self.known["v"])

        def routed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for whole in frames:
                for a in range(0, len(whole), ASKS_AT_ONCE):
                    frame = whole.iloc[a : a + ASKS_AT_ONCE]
                    q = _stack(frame["v"])
                    score = products(q, known)
                    score = np.where(allowed(frame, ids, labels, score, same), score, NONE)
                    if score.shape[1] >= k:
                        # The k-th best sampled row is a lower bound that the result can't fall below.
                        frame = frame.assign(low=np.maximum(frame["low"].to_numpy(), np.partition(score, -k, 1)[:, -k]))
                    square = (q * q).sum(1)
                    ring = [np.sqrt(np.maximum(0, square + longest - 2 * frame[c].to_numpy(float))) for c in ("high", "low")]
                    flat = np.concatenate((q, np.zeros((len(q), 1))), 1)
                    for leaf, at in reachable(tree, flat, *ring, np.arange(len(q)), slack + 1e-6 * square.max() ** 0.5):
                        for n in range(slices.get(leaf, 0) if len(at) else 0):
                            yield frame.iloc[at].assign(leaf=leaf, slice=n)

        part = F.pmod(F.xxhash64("anchor", "positive"), F.lit(groups)).alias("part")
        sent = asks.mapInPandas(routed, f"{ASK}, leaf int, slice int").select("*", part)
        sliced = F.pmod(F.xxhash64("id"), F.element_at(F.create_map(*(F.lit(x) for pair in slices.items() for x in pair)), F.col("leaf"))).cast("int").alias("slice")
        rows = self.rows.select("id", "label", "v", "leaf", sliced, F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("part"))
        found = sent.groupBy("leaf", "slice", "part").cogroup(rows.groupBy("leaf", "slice", "part")).applyInPandas(
            lambda ask, row: best_rows(ask, row, same, k) if len(ask) and len(row) else pd.DataFrame({c: pd.Series(dtype="Int64") for c in ("anchor", "positive", "id", "score")}),
            "anchor long, positive long, id long, score long")
        order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor, of components taken as floor(scale * x).
    An anchor's positives are its highest-scoring other rows of the same label. For each of
    them, the negatives are the highest-scoring rows of other labels that reach
    ``least_percent`` of the positive's score without exceeding it. Ties go to the smaller
    id; fewer rows than asked for give fewer results, and a positive with a score below
    zero has none. Rows with a null key, label or vector, with a null or non-finite
    component, or with another length than most take no part. A repeated anchor is searched
    once, and rows with the anchor's own key are never its results. ``is_anchor`` is a
    condition on the columns of ``vectors``; others than the three named aren't read.
    """
    x = F.col(vector)
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & (F.size(x) > 0)).where(sound)
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    index = Index(rows.select("id", "label", "v"))
    anchors = stored(rows.where("asks").where(F.size("v") == index.length).dropDuplicates(["id"]).select(F.col("id").alias("anchor"), "label", "v"), "anchors")

    everything = [F.lit(NONE + 1).alias("low"), F.lit(-(NONE + 1)).alias("high")]
    first = index.search(anchors.select("anchor", F.lit(None).cast("long").alias("positive"), "label", "v", *everything), True, positives)
    first = stored(first.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")
    least = F.expr(f"(positive_score * {least_percent} + pmod(-positive_score * {least_percent}, 100)) div 100")
    asks = first.where("positive_score >= 0").join(anchors, "anchor").select("anchor", "positive", "label", "v", least.alias("low"), F.col("positive_score").alias("high"))
    told = index.search(asks, False, negatives).join(first, ["anchor", "positive"])
    return told.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
