"""Raw CSV ingest against a line-by-line Python parse of the same objects."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from barbook.plans import ingest
from barbook.sources import csv_objects as csv

REQUIRED = ["ISIN", "Mnemonic", "Date", "Time", "StartPrice", "EndPrice", "MinPrice", "MaxPrice", "TradedVolume"]
PRICES = {"StartPrice", "EndPrice", "MinPrice", "MaxPrice"}
FIELD = re.compile(r'"(?:[^"]|"")*"|[^,"]*')


def split_fields(line):
    """Fields of a line, or None when its quoting is broken."""
    out, pos = [], 0
    while True:
        m = FIELD.match(line, pos)
        out.append(m.group(0))
        pos = m.end()
        if pos == len(line):
            return [f[1:-1].replace('""', '"') if f.startswith('"') else f for f in out]
        if line[pos] != ",":
            return None
        pos += 1


def is_date(s):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s or ""):
        return False
    try:
        dt.date.fromisoformat(s)
        return True
    except ValueError:
        return False


def brute_force(objects):
    bars, rejects, layouts = Counter(), Counter(), Counter()
    for key, content in objects:
        if "/" not in key or not is_date(key.split("/")[0]):
            continue
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in content.removeprefix("﻿").split("\n")]
        header = split_fields(lines[0]) or []
        layouts[lines[0]] += 1
        if not all(c in header for c in REQUIRED):
            rejects[(key, 1, "missing_column")] += 1
            continue
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = split_fields(line)
            if fields is None or len(fields) != len(header):
                rejects[(key, no, "field_count")] += 1
                continue
            v = {c: fields[header.index(c)] for c in REQUIRED}
            v = {c: (None if x in ("", "NA", "null", "NaN", "n/a") else x) for c, x in v.items()}
            ok = True
            for c, x in v.items():
                if x is None:
                    continue
                if c in PRICES and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", x):
                    ok = False
                if c == "TradedVolume" and not re.fullmatch(r"-?[0-9]+", x):
                    ok = False
                if c == "Date" and not is_date(x):
                    ok = False
                if c == "Time" and not re.fullmatch(r"([01]?[0-9]|2[0-3]):[0-5][0-9]", x):
                    ok = False
            if not ok:
                rejects[(key, no, "bad_value")] += 1
                continue
            t = v["Time"]
            if t is not None and len(t) == 4:
                t = "0" + t
            bars[(
                v["ISIN"], v["Mnemonic"], v["Date"], t,
                *(None if v[c] is None else float(v[c]) for c in ["StartPrice", "EndPrice", "MinPrice", "MaxPrice"]),
                None if v["TradedVolume"] is None else int(v["TradedVolume"]),
                key,
            )] += 1
    return bars, rejects, layouts


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    objects = duckdb.sql(f"SELECT object_key, content FROM '{folder}/bar_files.parquet'").fetchall()
    return folder, brute_force(objects)


def test_ingest_matches_line_parse(spark, case):
    folder, (bars, _, _) = case
    got = Counter(tuple(r) for r in ingest.csv_ingest(spark, folder).collect())
    assert got == bars


def test_quarantine_matches_line_parse(spark, case):
    folder, (_, rejects, _) = case
    got = Counter(tuple(r) for r in ingest.csv_quarantine(spark, folder).collect())
    assert got == rejects


def test_header_layouts_count_objects(spark, case):
    folder, (_, _, layouts) = case
    got = {r["header"]: r["n_objects"] for r in ingest.csv_header_layouts(spark, folder).collect()}
    assert got == dict(layouts)


def test_union_by_name_keeps_every_well_formed_line(spark, case):
    folder, (bars, rejects, _) = case
    union = ingest.csv_union_by_name(spark, folder)
    assert union.columns[:2] == ["ISIN", "Mnemonic"] and union.columns[-1] == "object_key"
    # Lines rejected only for bad values are still well formed and kept as text.
    bad_values = sum(n for (k, _, r), n in rejects.items() if r == "bad_value")
    assert union.where("ISIN IS NOT NULL OR ISIN IS NULL").count() >= sum(bars.values()) + bad_values


def test_tokeniser_quotes(spark):
    # Made-up CSV lines for the test.
    lines = ['a,"b,c",d', '"x ""y""",,', ',', 'plain']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(csv.tokenise(df["line"])).collect()]
    assert got == [["a", "b,c", "d"], ['x "y"', "", ""], ["", ""], ["plain"]]


def test_quoted_fields_of_any_length(spark):
    long = "x" * 1_000_000
    lines = [f'"{long}",b', f'"{long},b']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(
        F.col("line").rlike(csv.WELL_FORMED_LINE).alias("ok"), F.length(csv.tokenise(F.col("line"))[0]).alias("n")
    ).collect()
    assert [r["ok"] for r in got] == [True, False]
    assert got[0]["n"] == 1_000_000
