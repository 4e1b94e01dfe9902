"""Quality scores from a small byte-level convolutional network.

A document is read as overlapping chunks of bytes. Learned filters slide over each
chunk and keep their strongest response; a hidden layer turns these into the chunk's
evidence, and the document's probability comes from the strongest and the mean evidence
of all its chunks. Besides its value, each byte says whether the four bytes from it on
also stand shortly before it, since a filter of a few bytes can't see repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm.common import fold, labelled_sample, read_table

#: Bytes of a chunk, from one chunk to the next, and of a filter; bytes from one filter position to the next.
CHUNK, STEP, FILTER, STRIDE = 512, 448, 6, 3
FILTERS, HIDDEN = 16, 8
#: How far back a repetition is looked for.
RECENT = 20
#: Chunks worked on at once; longer documents take several turns.
AT_ONCE = 256
STARTS = np.arange(0, CHUNK - FILTER + 1, STRIDE)


def chunks(text: str) -> np.ndarray:
    """The text's bytes as rows of CHUNK bytes that overlap and cover it all, filled up with 0."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    n = max(1, -(-(len(data) - CHUNK) // STEP) + 1)
    data = np.concatenate((data, np.zeros((n - 1) * STEP + CHUNK - len(data), np.uint8)))
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STEP]


def symbols(rows: np.ndarray) -> np.ndarray:
    """Byte values, plus 256 where the next four bytes repeat what stands at most RECENT bytes before."""
    wide = np.pad(rows, ((0, 0), (0, 3))).astype(np.uint32)
    four = wide[:, :CHUNK] | wide[:, 1 : CHUNK + 1] << 8 | wide[:, 2 : CHUNK + 2] << 16 | wide[:, 3:] << 24
    again = np.zeros(rows.shape, bool)
    for back in range(2, RECENT + 1):
        again[:, back:] |= four[:, back:] == four[:, :-back]
    return rows + np.where(again & (rows != 0), 256, 0).astype(np.int16)


def new_network(seed: int = 3) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    sizes = {"filters": (FILTER, 512, FILTERS), "filter_bias": (FILTERS,), "hidden": (FILTERS, HIDDEN), "hidden_bias": (HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
    scale = {"filters": 0.1, "hidden": FILTERS**-0.5, "out": HIDDEN**-0.5}
    return {k: (draw.normal(size=s) * scale.get(k, 0)).astype(np.float32) for k, s in sizes.items()}


def responses(net: dict[str, np.ndarray], seen: np.ndarray) -> np.ndarray:
    """Each filter's response at each position of each chunk."""
    total = net["filters"][0][seen[:, STARTS]]
    for k in range(1, FILTER):
        total += net["filters"][k][seen[:, STARTS + k]]
    return total


def strongest(net: dict[str, np.ndarray], seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each filter responds most in each chunk, and how strongly."""
    where, most = [], []
    for k in range(0, len(seen), AT_ONCE):
        reply = responses(net, seen[k : k + AT_ONCE])
        where.append(reply.argmax(1))
        most.append(np.take_along_axis(reply, where[-1][:, None], 1)[:, 0])
    return np.concatenate(where), np.concatenate(most)


def evidence(net: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    pooled = responses(net, symbols(rows)).max(1) + net["filter_bias"]
    return np.tanh(np.tanh(pooled) @ net["hidden"] + net["hidden_bias"])


def probability(net: dict[str, np.ndarray], text: str) -> float:
    """The probability of label 1 from the whole text."""
    rows = chunks(text)
    found = np.concatenate([evidence(net, rows[k : k + AT_ONCE]) for k in range(0, len(rows), AT_ONCE)])
    z = np.concatenate((found.max(0), found.mean(0))) @ net["out"] + net["out_bias"][0]
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def train(texts: list[np.ndarray], labels: np.ndarray, steps: int = 700, batch: int = 32, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Weights fitted to chunked documents by Adam on the log loss."""
    net, draw = new_network(), np.random.default_rng(5)
    seen = [np.concatenate([symbols(t[k : k + AT_ONCE]) for k in range(0, len(t), AT_ONCE)]) for t in texts]
    first = {k: np.zeros_like(v) for k, v in net.items()}
    second = {k: np.zeros_like(v) for k, v in net.items()}
    for step in range(1, steps + 1):
        picked = draw.integers(0, len(seen), batch)
        x, sizes = np.concatenate([seen[i] for i in picked]), np.array([len(seen[i]) for i in picked])
        owner, begin = np.repeat(np.arange(batch), sizes), np.cumsum(sizes) - sizes
        where, most = strongest(net, x)
        pooled = np.tanh(most + net["filter_bias"])
        found = np.tanh(pooled @ net["hidden"] + net["hidden_bias"])
        top, mean = np.maximum.reduceat(found, begin), np.add.reduceat(found, begin) / sizes[:, None]
        joined = np.concatenate((top, mean), 1)
        z = joined @ net["out"] + net["out_bias"][0]
        off = (1 / (1 + np.exp(-z)) - labels[picked]) / batch
        grown = off[:, None] * net["out"]
        is_top = found == top[owner]
        to_found = (grown[owner, :HIDDEN] * is_top + grown[owner, HIDDEN:] / sizes[owner, None]) * (1 - found**2)
        to_pooled = (to_found @ net["hidden"].T) * (1 - pooled**2)
        slope = {"out": joined.T @ off, "out_bias": off.sum(keepdims=True), "hidden": pooled.T @ to_found, "hidden_bias": to_found.sum(0), "filter_bias": to_pooled.sum(0), "filters": np.zeros_like(net["filters"])}
        for k in range(FILTER):
            np.add.at(slope["filters"][k], (x[np.arange(len(x))[:, None], STARTS[where] + k], np.arange(FILTERS)), to_pooled)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in slope.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            net[k] = (net[k] - pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def learn_network(sample: DataFrame) -> dict[str, np.ndarray]:
    """The network fitted in one task to a bounded sample of (text, label); without rows, every score is 0.5.

    It learns from all chunks of every sampled document.
    """

    def parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"chunks": [chunks(t).tobytes() for t in frame["text"]], "label": frame["label"].astype(float)})

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"chunks": [], "label": []}), *frames]).sort_values(["label", "chunks"])
        if len(rows):
            net = train([np.frombuffer(c, np.uint8).reshape(-1, CHUNK) for c in rows["chunks"]], rows["label"].to_numpy(float))
            yield pd.DataFrame({"name": list(net), "weights": [w.tobytes() for w in net.values()]})

    rows = sample.mapInPandas(parts, "chunks binary, label double").repartition(1).mapInPandas(fit, "name string, weights binary").collect()
    blank = new_network()
    blank["out"][:] = 0
    return blank | {n: np.frombuffer(w, np.float32).reshape(blank[n].shape) for n, w in rows}


def score_quality(docs: DataFrame, network: dict[str, np.ndarray], text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a column ``score``: the probability of label 1 of the whole text.

    Null and empty texts are scored as empty. An existing column of that name is
    replaced; all other columns and every row stay.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(network, t or "") for t in texts], dtype=float)

    return docs.withColumn(score, scored(F.col(text)))


def learnt_from(spark: SparkSession, docs: DataFrame, folder: str, most: int = 3000) -> dict[str, np.ndarray]:
    """The network fitted to at most ``most`` labelled documents outside the held-out fold."""
    labels = read_table(spark, folder, "labels")
    return learn_network(labelled_sample(docs, labels, "quality", fold(F.col("doc_id"), 5) == 0, most))


def document_quality(spark: SparkSession, folder: str, accepted: float = 0.3) -> DataFrame:
    """The quality of every document, and whether it reaches ``accepted``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, learnt_from(spark, docs, folder))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= accepted).cast("int").alias("predicted"))
