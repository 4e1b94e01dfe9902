"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram is the product of its
letters' vectors, each rotated by its place, and a language prototype is the sum of the
trigram vectors of that language's texts. Different trigrams are almost orthogonal, so
the cosine between a document's own sum and a prototype tells the share of trigrams they
have in common. As sums are linear, that cosine needs no document vector: each trigram's
product with the prototypes is worked out once, and a document adds up its trigrams'.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm.common import bounded_sample, fold, read_table

#: Symbols of the alphabet: 0 for anything that isn't a letter, a to z, and classes of other letters.
SYMBOLS = 64
#: Length of the random vectors.
WIDTH = 2048
#: Characters of a text read at once.
SPAN = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of each code point."""
    points = np.arange(0x110000, dtype=np.uint32)
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    table = np.where(letters, 27 + points % (SYMBOLS - 27), 0).astype(np.uint8)
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table


@lru_cache(maxsize=1)
def letter_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each symbol's vector, rotated for the first, second and third place of a trigram."""
    signs = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, WIDTH))
    return np.roll(signs, 2, 1), np.roll(signs, 1, 1), signs


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the whole text's letter trigrams; what isn't a letter counts as one gap."""
    found = []
    for at in range(0, len(text), SPAN):
        part = text[max(0, at - 2) : at + SPAN].lower().encode("utf-32-le", "surrogatepass")
        symbols = symbol_table()[np.frombuffer(part, np.uint32)]
        symbols = np.concatenate(([0] * (at == 0), symbols, [0])).astype(np.int32)
        symbols = symbols[np.concatenate(([True], (symbols[1:] != 0) | (symbols[:-1] != 0)))]
        codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        found.append(codes[symbols[1:-1] != 0])
    return np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int32), np.zeros(0, np.int64))


def bundle(profile: np.ndarray) -> np.ndarray:
    """The sum of all trigram vectors, weighted by ``profile``."""
    first, second, third = letter_vectors()
    inner = (profile.reshape(-1, SYMBOLS).astype(np.float32) @ third).reshape(SYMBOLS, SYMBOLS, WIDTH)
    return np.einsum("abd,bd,ad->d", inner, second, first, optimize=True)


@lru_cache(maxsize=4)
def products(prototypes: bytes) -> np.ndarray:
    """Cosine of every trigram's vector with each prototype, by (trigram, language)."""
    first, second, third = letter_vectors()
    pairs = (first[:, None] * second[None]).reshape(-1, WIDTH)
    rows = np.frombuffer(prototypes, np.float32).reshape(-1, WIDTH)
    return np.stack([((pairs * (p / (np.linalg.norm(p) * WIDTH**0.5 + 1e-9))) @ third.T).ravel() for p in rows], 1)


def learn_prototypes(texts: DataFrame, most: int = 4000) -> dict[str, np.ndarray]:
    """A prototype for each ``lang`` of the rows (doc_id, text, lang); null texts and languages don't count.

    It learns from ``most`` rows at most, chosen by a hash of the id. Workers send one
    vector for each language, never texts. Only the chosen rows are dealt to few tasks;
    the table is read in as many as it has partitions.
    """
    rows = texts.where(F.col("text").isNotNull() & F.col("lang").isNotNull())

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles: dict[str, np.ndarray] = {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                codes, counts = trigrams(text)
                if len(codes):
                    profiles.setdefault(lang, np.zeros(SYMBOLS**3, np.float32))[codes] += counts / np.linalg.norm(counts)
        yield pd.DataFrame({"lang": list(profiles), "bundle": [bundle(p).tobytes() for p in profiles.values()]}, dtype=object)

    sums: dict[str, np.ndarray] = {}
    for lang, part in bounded_sample(rows, "doc_id", most).select("text", "lang").repartition(8).mapInPandas(partial, "lang string, bundle binary").collect():
        sums[lang] = sums.get(lang, 0) + np.frombuffer(part, np.float32)
    return dict(sorted(sums.items()))


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, kept columns, lang_pred, score) of each row: the nearest prototype and its cosine, from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, as every text does without
    prototypes. Equal cosines go to the first language by name. Repeated rows and null
    keys come back as they are; only the named columns are read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), *(F.col(c).alias(f"kept{i}") for i, c in enumerate(keep)))
    names, packed = list(prototypes), b"".join(np.asarray(p, np.float32).tobytes() for p in prototypes.values())
    others = [f for f in rows.schema.fields if f.name != "text"]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for body in batch.column("text").to_pylist():
                codes, counts = trigrams(body or "")
                if not names or not len(codes):
                    best.append(UNKNOWN)
                    score.append(0.0)
                    continue
                near = counts @ products(packed)[codes] / np.linalg.norm(counts)
                best.append(names[int(near.argmax())])
                score.append(float(np.clip(near.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), pa.array(best, pa.string()), pa.array(score, pa.float64())], [*(f.name for f in others), "lang_pred", "score"])

    told = rows.mapInArrow(nearest, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in others), "lang_pred string, score double"]))
    return told.withColumnsRenamed({"key": key, **{f"kept{i}": c for i, c in enumerate(keep)}})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (fold(F.col("doc_id"), 4) == 2).alias("held_out"))
    return identify(docs, learn_prototypes(docs.where(~F.col("held_out"))), keep=("held_out",))
