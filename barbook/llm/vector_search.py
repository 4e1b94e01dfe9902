"""Exact top-k search by inner product over a pivot-distance index.

Every vector belongs to its nearest pivot and is kept in order of its distance to it, so a
run of the index is an annulus around a pivot. For a query at distance d of the pivot, the
triangle inequality puts every vector of an annulus between r and s at least
max(r - d, d - s) away, and norms turn that into the highest inner product it can hold.
Every query first searches its most promising annuli. Their k-th best score then rules out
most of the others, and only what can still reach it is searched. Queries and annuli meet
in shuffles, so neither passes the driver; a large annulus is cut into slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barbook.llm.common import bounded_sample, read_table, stored

#: Pivots, drawn from a bounded sample, whose vectors also give each query its first k-th best score.
PIVOTS, SAMPLE = 32, 2000
#: Annuli around each pivot, and those that a query searches first.
RINGS, FIRST = 8, 2
#: Vectors of one slice of an annulus, queries that meet it at once, and vectors and queries compared at once.
SLICE, TOGETHER = 65_536, 65_536
ANNULUS, QUERY_BLOCK = 1024, 512


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """(id, v) with each component as floor(scale * x); rows without id or with a null or non-finite component are left out."""
    x = F.col(vector)
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.col(key).isNotNull() & x.isNotNull() & (F.size(x) > 0)).where(sound).select(F.col(key).alias("id"), F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("double")).alias("v"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact as long as they fit in 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    return (a @ b.T).astype(np.int64) if largest < 2**53 else a.astype(np.int64) @ b.astype(np.int64).T


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row by score, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


NONE = np.iinfo(np.int64).min


def search_annuli(queries: tuple[np.ndarray, np.ndarray], pivots: np.ndarray, floor: np.ndarray, rows: pd.DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k best of ``rows`` (id, v, pivot, distance, in index order) that reach its ``floor``."""
    ids, q = queries
    v, row_ids = _matrix(rows["v"]), rows["id"].to_numpy()
    norm, to_pivot = (q * q).sum(1), np.sqrt(((q[:, None] - pivots[None]) ** 2).sum(2))
    best_ids, best = np.full((len(q), k), NONE), np.full((len(q), k), NONE)
    edges = np.flatnonzero(np.diff(rows["pivot"].to_numpy(), prepend=-1)).tolist() + [len(rows)]
    runs = [(a, min(a + ANNULUS, end)) for begin, end in zip(edges, edges[1:]) for a in range(begin, end, ANNULUS)]
    highest = np.empty((len(runs), len(q)))
    for n, (a, b) in enumerate(runs):
        d, r = to_pivot[:, rows["pivot"].iat[a]], rows["distance"].to_numpy()[a:b]
        gap = np.maximum(0, np.maximum(r.min() - d, d - r.max()))
        highest[n] = (norm + (v[a:b] ** 2).sum(1).max() - gap**2) / 2 + 1e-6 * (1 + norm)
    for n in np.argsort(-highest.max(1)):
        a, b = runs[n]
        active = np.flatnonzero(highest[n] >= np.maximum(floor, best[:, -1].astype(float)))
        if not len(active):
            continue
        order = a + np.argsort(row_ids[a:b], kind="stable")
        score = products(q[active], v[order])
        score[row_ids[order][None] == ids[active][:, None]] = NONE
        top = np.argsort(-np.maximum(score, NONE + 1), 1, kind="stable")[:, :k]
        found = np.take_along_axis(score, top, 1)
        best_ids[active], best[active] = best_of(np.concatenate((best_ids[active], row_ids[order][top]), 1), np.concatenate((best[active], found), 1).clip(NONE + 1), k)
    return best_ids, np.where(best == NONE + 1, NONE, best)


def top_k(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, key, score): each query's k highest inner products with all other rows.

    Components are taken as floor(scale * x). ``is_query`` is a condition on the column
    ``id``. Ties go to the smaller id; a query with fewer than k other rows gets them all.
    Rows with the query's own id are left out, and a repeated query id is searched once.
    Vectors of another length than most of the sample are left out, as are nulls and
    non-finite ones.
    """
    spark = vectors.sparkSession
    out = f"query_id long, {key} long, score long"
    rows = whole_vectors(vectors, key, vector, scale)
    sample = bounded_sample(rows, "id", SAMPLE).toPandas().sort_values("id", kind="stable")
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, " + out.split(", ", 1)[1])
    length = int(sample["v"].map(len).mode()[0])
    sample = sample[sample["v"].map(len) == length]
    known, known_ids = _matrix(sample["v"]), sample["id"].to_numpy()
    pivots = np.unique(known, axis=0)
    pivots = pivots[np.random.default_rng(1).permutation(len(pivots))[:PIVOTS]]

    def distances(v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (v**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * v @ pivots.T))

    far = distances(known)
    edges = [np.quantile(own if len(own := far[far.argmin(1) == p, p]) else [0.0], np.arange(1, RINGS) / RINGS) for p in range(len(pivots))]

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                v = _matrix(frame["v"])
                far = distances(v)
                pivot, distance = far.argmin(1), far.min(1)
                ring = [np.searchsorted(edges[p], d) for p, d in zip(pivot, distance)]
                yield frame.assign(pivot=pivot, distance=distance, annulus=pivot * RINGS + ring, norm=(v**2).sum(1))

    index = stored(rows.where(F.size("v") == length).mapInPandas(place, "id long, v array<double>, pivot int, distance double, annulus int, norm double"), "pivot-index")
    # One row for each annulus: the constants above bound them.
    annuli = index.groupBy("annulus").agg(F.count("*").alias("n"), F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm")).orderBy("annulus").toPandas()
    slices = dict(zip(annuli["annulus"].tolist(), (-(-annuli["n"] // SLICE)).tolist()))
    asked = stored(index.where(is_query).select("id", "v").dropDuplicates(["id"]), "queries")
    groups = max(1, -(-asked.count() // TOGETHER))

    def route(first: bool):
        def routed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for whole in frames:
                for a in range(0, len(whole), QUERY_BLOCK):
                    frame = whole.iloc[a : a + QUERY_BLOCK]
                    ids, q = frame["id"].to_numpy(), _matrix(frame["v"])
                    if first:
                        scores = products(q, known)
                        scores[known_ids[None] == ids[:, None]] = NONE
                        frame = frame.assign(floor=np.sort(scores, 1)[:, -k].astype(float) if len(known) >= k else -np.inf)
                    norm, to = (q * q).sum(1)[:, None], distances(q)[:, annuli["annulus"] // RINGS]
                    gap = np.maximum(0, np.maximum(annuli["near"].to_numpy() - to, to - annuli["far"].to_numpy()))
                    highest = (norm + annuli["norm"].to_numpy() - gap**2) / 2 + 1e-6 * (1 + norm + annuli["norm"].to_numpy())
                    place = np.argsort(np.argsort(-highest, 1, kind="stable"), 1)
                    wanted = (highest >= frame["floor"].to_numpy()[:, None]) & ((place < FIRST) == first)
                    for n, annulus in enumerate(annuli["annulus"].tolist()):
                        if wanted[:, n].any():
                            for part in range(slices[annulus]):
                                yield frame[wanted[:, n]].assign(annulus=annulus, slice=part)

        return routed

    sliced = F.pmod(F.xxhash64("id"), F.element_at(F.create_map(*(F.lit(x) for pair in slices.items() for x in pair)), F.col("annulus"))).cast("int").alias("slice")
    dealt = index.select("id", "v", "pivot", "distance", "annulus", sliced, F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("part"))

    def found(asks: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], key: [], "score": []}, dtype="int64")]
        rows = rows.sort_values(["pivot", "distance", "id"])
        for a in range(0, len(asks) if len(rows) else 0, QUERY_BLOCK):
            some = asks.iloc[a : a + QUERY_BLOCK]
            ids, floor = some["id"].to_numpy(), some["floor"].to_numpy()
            best_ids, best = search_annuli((ids, _matrix(some["v"])), pivots, floor, rows, k)
            row, column = np.nonzero((best > NONE) & (best >= floor[:, None]))
            parts.append(pd.DataFrame({"query_id": ids[row], key: best_ids[row, column], "score": best[row, column]}))
        return pd.concat(parts)

    def search(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.mapInPandas(route(first), "id long, v array<double>, floor double, annulus int, slice int").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(groups)))
        return sent.groupBy("annulus", "slice", "part").cogroup(dealt.groupBy("annulus", "slice", "part")).applyInPandas(found, out)

    def best(results: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
        return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    begun = stored(best(search(asked, True)).drop("rank"), "found")
    reached = begun.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    rest = search(asked.join(reached, "id", "left").select("id", "v", F.coalesce("floor", F.lit(float("-inf"))).alias("floor")), False)
    return best(begun.unionByName(rest)).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("id") % 50 == 0)
