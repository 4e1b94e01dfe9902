"""Toxicity scores from weighted finite-state patterns over clauses.

Words become symbols: insults, each with a weight, and threats, targets, negations and
words of reporting. Small transducers read a clause's symbols together. Along the path of
an attack, which only a clause with a target completes, insults and threats add their full
weight; the path of mere mention is open to every clause, but there an insult adds little
and a threat nothing. Negation and reported speech damp what follows on either. A clause
scores its best complete path, and a document's probability comes from their sum. Insults and their weights are learnt from labelled
texts: whole words, or beginnings that many inflected words share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barbook.llm.common import fold, labelled_sample, read_table, stored

#: Function words of the grammar in English, German, French and Spanish.
TARGETS = "you your you're yourself du dich dir dein ihr euch tu toi vous ton tes tú ti usted ustedes"
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais nunca"
REPORTS = "said says called wrote claimed quoted sagte schrieb nannte dit écrit dijo escribió llamó"
THREATS = "kill hurt destroy shoot stab töten umbringen tuer frapper matar golpear"
#: Insults that are known without learning, and their weight until a sample gives one.
INSULTS = "idiot moron stupid loser trash pathetic worthless disgusting clown scum dumm trottel abschaum imbécile ordure basura imbécil"
KNOWN = 3.0
#: The weight of a threat.
THREAT = 4.0
#: The scope transducer: what a symbol does to the weights after it in the clause.
SCOPE = {"not": 0.6, "report": 0.6}
#: The paths through a clause: the symbol that completes each, and the share of a symbol's weight that it adds.
PATHS = {"attack": ("target", {"insult": 1.0, "threat": 1.0}), "mention": (None, {"insult": 0.4})}
#: Lengths of beginnings that can be an insult, their least share of toxic texts, and the log-likelihood
#: ratio that a term needs, which chance gives to hardly one of a language's words.
STEMS, PRECISION, EVIDENCE = range(3, 9), 0.8, 11.5
#: Distinct words that a worker remembers.
REMEMBERED = 500_000

_KINDS = {**dict.fromkeys(TARGETS.split(), "target"), **dict.fromkeys(NEGATIONS.split(), "not"), **dict.fromkeys(REPORTS.split(), "report"), **dict.fromkeys(THREATS.split(), "threat")}
_EDGES = ".,;:!?\"'()[]{}<>|*&%$#-_…«»“”„¿¡"


def bare(token: str) -> str:
    return token.lower().strip(_EDGES)


class Lexicon(dict):
    """Symbols of tokens: (kind, weight, ends a clause), or None for a word without meaning here."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, token: str):
        word, ends = bare(token), token[-1:] in ".;!?"
        weight = max([self.weights.get(word + "$", 0.0), *(self.weights.get(word[:n], 0.0) for n in STEMS if n <= len(word))])
        kind = "insult" if weight else _KINDS.get(word, "")
        weight = THREAT if kind == "threat" else weight
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = symbol = (kind, weight, ends) if kind or ends else None
        return symbol


def clause_score(symbols: list[tuple[str, float, bool]]) -> float:
    """The weight of the best path that accepts a clause: the scope transducer composed with each of PATHS."""
    scored, best = [], 0.0
    scope = 1.0
    for kind, weight, _ in symbols:
        scope *= SCOPE.get(kind, 1.0)
        scored.append((kind, scope * weight))
    kinds = {kind for kind, _ in scored}
    for completed_by, shares in PATHS.values():
        if completed_by is None or completed_by in kinds:
            best = max(best, sum(shares.get(kind, 0.0) * weight for kind, weight in scored))
    return best


def text_score(text: str, lexicon: Lexicon) -> float:
    """The sum of the whole text's clause scores. Words end at any white space, clauses also at line breaks."""
    total = 0.0
    for line in text.splitlines():
        clause, matched = [], False
        for symbol in filter(None, map(lexicon.__getitem__, line.split())):
            if symbol[0]:
                clause.append(symbol)
                matched |= symbol[0] in ("insult", "threat")
            if symbol[2]:
                total += clause_score(clause) if matched else 0.0
                clause, matched = [], False
        total += clause_score(clause) if matched else 0.0
    return total


@dataclass
class Grammar:
    """Learnt weights of words (marked by a final $) and beginnings, and the line from score to log odds."""

    weights: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    middle: float = 6.0

    def probability(self, score: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (score - self.middle), -30, 30))))


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Log odds of words and beginnings that mark toxic texts; a beginning stands for the words it covers.

    A term's evidence is the number of different words it covers in toxic and in clean
    texts, so a stem with many endings is found from few texts. Words are counted on the
    workers; the bounded sample bounds the terms that come back.
    """

    def terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                words = {w for w in map(bare, text.split()) if len(w) >= 3 and w not in _KINDS}
                found = Counter(w[:n] for w in words for n in STEMS if n <= len(w))
                found.update({w + "$": 1 for w in words} | {"": len(words)})
                yield pd.DataFrame({"term": list(found), "words": list(found.values()), "toxic": bool(label)})

    toxic = F.col("toxic").cast("long")
    counted = stored(
        sample.dropDuplicates(["text"]).mapInPandas(terms, "term string, words long, toxic boolean").groupBy("term")
        .agg(F.sum(toxic * F.col("words")).alias("yes"), F.sum((1 - toxic) * F.col("words")).alias("no"), F.sum(toxic).alias("texts")), "terms")
    known, total = dict.fromkeys((w + "$" for w in INSULTS.split()), KNOWN), counted.where("term = ''").first()
    if not total or not total["yes"] or not total["no"]:
        return known
    base, share = total["yes"] / (total["yes"] + total["no"]), F.col("yes") / (F.col("yes") + F.col("no"))
    ratio = F.col("yes") * F.log(share / base) + F.when(F.col("no") > 0, F.col("no") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    odds = (F.col("yes") + 0.5) / total["yes"] / ((F.col("no") + 0.5) / total["no"])
    sure = counted.where((F.col("texts") > 1) & (share >= PRECISION) & (ratio >= EVIDENCE)).withColumn("odds", odds)
    rows = {r["term"]: float(np.log(r["odds"])) for r in sure.collect()}
    return known | {t: w for t, w in rows.items() if not any(t[:k] in rows for k in range(3, len(t.rstrip("$"))))}


def learn_grammar(sample: DataFrame) -> Grammar:
    """The grammar fitted to a bounded sample of (text, label); without toxic or clean rows, only the known insults count."""
    grammar = Grammar(learn_insults(sample))
    rows = sample.select(_scored(grammar)(F.col("text")).alias("score"), F.col("label")).toPandas()
    clean, toxic = rows["score"][rows["label"] == 0], rows["score"][rows["label"] > 0]
    if not len(clean) or not len(toxic):
        return grammar
    cuts = np.unique(np.concatenate(([0.0], rows["score"])))
    middles = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else np.array([1.0])
    wrong = [(clean >= m).sum() + (toxic < m).sum() for m in middles]
    best = np.flatnonzero(np.array(wrong) == min(wrong))
    return Grammar(grammar.weights, slope=1.0, middle=float(middles[best[len(best) // 2]]))


_lexicons: dict[int, Lexicon] = {}


def _scored(grammar: Grammar):
    mark = hash(tuple(sorted(grammar.weights.values())))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if mark not in _lexicons:
            _lexicons.clear()
            _lexicons[mark] = Lexicon(grammar.weights)
        return pd.Series([text_score(t or "", _lexicons[mark]) for t in texts], dtype=float)

    return scored


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with ``score``: the probability that the whole text is toxic.

    Null and empty texts have no clause and so the lowest score. An existing column of
    that name is replaced; all other columns and every row stay.
    """

    slope, middle = F.lit(grammar.slope), F.lit(grammar.middle)
    return docs.withColumn(score, 1 / (1 + F.exp(-slope * (_scored(grammar)(F.col(text)) - middle))))


def document_toxicity(spark: SparkSession, folder: str, most: int = 8000) -> DataFrame:
    """The toxicity of every document, learnt from at most ``most`` labelled documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), "toxic", fold(F.col("doc_id"), 5) == 0, most)
    scored = score_toxicity(docs, learn_grammar(sample))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
