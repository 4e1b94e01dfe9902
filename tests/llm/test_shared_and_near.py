"""Shared passages, spelling variants and hard negatives against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barbook.llm import hard_negatives, shared_passages, spelling_variants

WHITE = " \t\n\x0b\x0c\r"


def without_passages(docs, words=13):
    """Plain version over (key, text) rows; a null key is greater than any other."""
    at = lambda key: float("inf") if key is None else key
    found = [(key, [w for w in re.split(f"[{WHITE}]+", text or "") if w]) for key, text in docs]
    lowest = {}
    for key, w in found:
        for k in range(len(w) - words + 1):
            run = tuple(w[k : k + words])
            lowest[run] = min(lowest.get(run, at(key)), at(key))
    for key, w in found:
        gone = {k + n for k in range(len(w) - words + 1) if lowest[tuple(w[k : k + words])] < at(key) for n in range(words)}
        yield key, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("part_bytes", [300, 5_000, 1 << 24])
def test_shared_passages_equal_brute_force(spark, part_bytes):
    draw = random.Random(5)
    words = lambda n: [draw.choice("ab cd ef é ü Ab x-y 7 漢字".split()) for _ in range(n)]
    common, long = words(30), words(2_000)
    rows = [(k, draw.choice(WHITE).join(words(draw.randrange(40)) + common[draw.randrange(10) :][: draw.randrange(30)] + words(5))) for k in range(120)]
    rows += [(200 + k, " ".join(common)) for k in range(40)] + [(7, " ".join(common)), (7, " ".join(common))]
    rows += [(300, " ".join(long)), (299, " ".join(words(3) + long[100:1_500])), (400, None), (401, ""), (402, " \n "), (403, " ".join(common[:12])), (404, " ".join(common[:13])), (None, " ".join(common)), (None, None), (405, "same " * 40), (406, "same " * 14)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, part string").repartition(3)
    told = shared_passages.remove_shared_passages(docs, part_bytes=part_bytes)
    assert told.columns == ["doc_id", "n_words", "n_removed", "kept_text"]
    assert Counter(map(tuple, told.collect())) == Counter(without_passages(rows))


def test_no_documents_give_no_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shared_passages.remove_shared_passages(none).count() == 0
    assert spelling_variants.spelling_variants(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def variants(texts, least_chars=6, least_count=5, ratio=5):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= least_chars)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: sorted((-counts[x], x) for x in counts if one_edit(w, x)) for w in counts}
    form = {w: near[w][0][1] for w in counts if near[w] and -near[w][0][0] >= ratio * counts[w]}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    draw = random.Random(8)
    monkeypatch.setattr(spelling_variants, "BLOCK_CHARS", 60)
    base = ["house" + "".join(draw.choice("abeinrsx") for _ in range(draw.randrange(1, 5))) for _ in range(60)]
    base += ["naïveté", "naivété", "Straßen", "strassen", "aaaaaa", "aaaaaaa", "aaaaaaaa", "listen", "silent", "tinsel"]
    texts = []
    for word in base:
        for n in (700, 130, 20, 5)[: draw.randrange(1, 5)]:
            texts += [" ".join([word] * n)]
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("aeioé") + word[at:], word[:at] + "z" + word[at + 1 :]])
    texts += [None, "", "short words 123 only", "q" * 50_000, "a1b2c3d4e5f6", *["ÀÉÎÕÜß" * 2] * 5]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    want = Counter(variants(texts))
    assert any(form and root != form for _, form, root, *_ in want)
    assert Counter(map(tuple, spelling_variants.spelling_variants(docs).collect())) == want


def negatives(rows, k=5, least=80):
    """Plain version over (id, label, vector) rows; anchors are divisible by ten."""
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows}
    for anchor, (label, q) in whole.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i, own == label) for i, (own, v) in whole.items() if i != anchor)
        for best, positive in [(-s, i) for s, i, own in scores if own][:k]:
            hard = [(i, -s) for s, i, own in scores if not own and least * best <= -100 * s <= 100 * best][:k]
            yield from ((anchor, positive, n + 1, i, best, s) for n, (i, s) in enumerate(hard))


@pytest.mark.parametrize("slices", [40, 1 << 16])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, slices):
    for name, size in (("LEAF", 20), ("SLICE", slices), ("TOGETHER", slices), ("ROWS_AT_ONCE", 64), ("SAMPLE", 300)):
        monkeypatch.setattr(hard_negatives, name, size)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 6))
    rows = [(i, int(draw.integers(4)), (centres[draw.integers(12)] + draw.normal(size=6) * 0.2).tolist()) for i in range(500)]
    rows += [(1000 + i, i % 3, [0.5] * 6) for i in range(60)] + [(2000, 9, [1.0] * 6), (2010, 1, [0.0] * 6), (2020, 2, [-3.0] * 6)]
    bad = [(3000, None, [1.0] * 6), (3010, 1, None), (3020, 1, [None] * 6), (3030, 1, [float("nan")] * 6), (3040, 1, [float("inf")] * 6), (None, 1, [1.0] * 6), (3050, 1, []), (3060, 1, [1.0])]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows + bad], "vec_id long, label int, embedding array<double>, leaf string").repartition(4)
    told = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, told.collect())) == sorted(negatives(rows))


def test_the_tree_leaves_out_far_rows():
    draw = np.random.default_rng(2)
    rows = np.concatenate([centre + draw.normal(size=(200, 3)) for centre in (np.zeros(3), np.full(3, 50.0), np.full(3, -50.0))])
    tree = hard_negatives.grow(rows, iter(range(1000)))
    leaf, path = np.zeros(len(rows), int), np.zeros((len(rows), hard_negatives.depth_of(tree) * hard_negatives.FANOUT))
    hard_negatives.descend(tree, rows, np.arange(len(rows)), leaf, path)
    hard_negatives.set_ranges(tree, {n: (path[leaf == n].min(0), path[leaf == n].max(0)) for n in np.unique(leaf)})
    near = {n for n, at in hard_negatives.reachable(tree, rows[:1], np.zeros(1), np.full(1, 10.0), np.arange(1), 1e-6) if len(at)}
    inside = np.sqrt(((rows - rows[0]) ** 2).sum(1)) <= 10
    assert set(leaf[inside]) <= near < set(leaf)
