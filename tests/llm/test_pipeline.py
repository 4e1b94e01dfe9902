"""The corpus pipeline's stages on small odd tables. All texts and secrets are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from barbook.llm import mixing, secret_scan

#: Columns that the stages don't know, named like those that operators add or use inside.
EXTRA = ["quality_score", "score", "kept_id", "kept", "key", "node", "secret_spans", "secret_blob", "mix_selected", "mix_topic", "mix_source_key", "odd.name"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)
SECRET = "password = abcdefghijkl123"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, None if t is None else len(t), *(f"{c}{i}" for c in EXTRA)) for i, t, lang, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows(sf0001, spark):
    """Documents of the table, then copies, a secret, nulls in every column, an empty text and a repeated row."""
    known = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).orderBy("doc_id").select("doc_id", "text", "lang", "source").limit(40).collect()
    draw = random.Random(2)
    words = [f"word{draw.randint(0, 10**6)}" for _ in range(80)]
    text = " ".join(words)
    odd = [(9001, text, "en", "a"), (9002, text, "en", "b"), (9003, text + " more", None, None), (9004, f"{SECRET} stands here", "en", "a"), (9005, None, None, None), (9006, "", "en", "a"), (None, "no id at all", "en", "a"), (9004, f"{SECRET} stands here", "en", "a")]
    return [tuple(r) for r in known] + odd


def extras_are_kept(told):
    return all(r[c] == f"{c}{r['doc_id']}" for r in told for c in EXTRA)


def test_each_stage_keeps_columns_and_decides(spark, sf0001, rows):
    docs = frame(spark, rows)
    given = {(i, t) for i, t, *_ in rows}

    good = pipeline.accept_quality(spark, docs, sf0001)
    assert good.schema.names == docs.schema.names and extras_are_kept(told := good.collect())
    assert {(r["doc_id"], r["text"]) for r in told} <= given and 0 < len(told)

    single = pipeline.drop_near_duplicates(spark, docs, sf0001).collect()
    ids = [r["doc_id"] for r in single]
    assert extras_are_kept(single) and len(ids) == len(set(ids))
    assert {9001, 9004, 9005, 9006, None} <= set(ids) and not {9002, 9003} & set(ids)

    clean = pipeline.redact_secrets(spark, docs, sf0001)
    told = clean.collect()
    assert clean.schema.names == docs.schema.names and extras_are_kept(told) and len(told) == len(rows)
    assert {(r["text"], r["n_chars"]) for r in told if r["doc_id"] == 9004} == {("[secret] stands here", 20)}

    mixed = pipeline.mix_sources(spark, docs, sf0001).collect()
    assert extras_are_kept(mixed) and {(r["doc_id"], r["text"]) for r in mixed} <= given and mixed

    packed = pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.agg(F.countDistinct("doc_id")).first()[0] == len({i for i, *_ in rows if i is not None})


def test_mixing_weighs_languages_by_their_tokens(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where("lang is not null")
    shares = []
    for rows, tokens in ((mixing.mix(docs), "mix_tokens"), (pipeline.pack_sequences(spark, docs, sf001).where("start = 0").join(docs.select("doc_id", "lang"), "doc_id"), "doc_tokens")):
        held = rows.groupBy("lang").agg(F.sum(tokens).alias("n")).toPandas().set_index("lang")["n"]
        shares.append(held / held.sum())
    # Mixing estimates tokens without encoding them.
    assert ((shares[0] / shares[1] - 1).abs() < 0.07).all()


def test_stages_of_an_empty_table_are_empty(spark, sf0001):
    docs = frame(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_operators_replace_their_own_columns(spark, rows, tmp_path):
    docs = frame(spark, rows)
    found = secret_scan.findings_by_path(docs, secret_scan.scan_new_blobs(docs, str(tmp_path / "ledger")))
    assert found.where(F.size("secret_spans") > 0).where("doc_id = 9004").count() == 2
    assert mixing.mix(docs).where("mix_selected is null").count() == 0
