"""Delivery folders on disk: read whole CSV files, pick the day or since-date
folders by key, and parse them by header name."""

from __future__ import annotations

import os


from barbook.sources import csv_objects as csv
from barbook.sources.bars import in_day_folder, in_since_folders

# Made-up delivery files for the test.
A = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume\nA,AA,{d},09:00,1.5,2.5,1.0,3.0,10\n"
B = (
    "Extra,TradedVolume,MaxPrice,MinPrice,EndPrice,StartPrice,Time,Date,Mnemonic,ISIN\r\n"
    'x,20,4.0,1.0,3.5,2.0,9:05,2022-12-31,BB,"B,1"\r\n'
)
C = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume\n"
LAYOUT = {
    "2022-12-29/a.csv": A.format(d="2022-12-29"),
    "2022-12-30/a.csv": A.format(d="2022-12-30"),
    "2022-12-31/a.csv": A.format(d="2022-12-31"),
    "2022-12-31/b.csv": B,
    "2022-12-31/c.csv": C,
    "2022-12-31/d.csv": A.format(d="2022-12-31"),
    "2023-01-02/a.csv": A.format(d="2023-01-02"),
    "notes/x.txt": "not a delivery\n",
}


def _write(root):
    for key, text in LAYOUT.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as fh:
            fh.write(text)


def test_folder_tree_reads_as_objects(spark, tmp_path):
    root = str(tmp_path / "bucket")
    _write(root)
    objects = csv.read_csv_objects(spark, root)
    keys = {r["object_key"]: r["content"] for r in objects.collect()}
    assert keys == LAYOUT


def test_day_and_since_selection(spark, tmp_path):
    root = str(tmp_path / "bucket")
    _write(root)
    objects = csv.read_csv_objects(spark, root)
    day = {r[0] for r in objects.where(in_day_folder("2022-12-31", "object_key")).select("object_key").collect()}
    since = {r[0] for r in objects.where(in_since_folders("2022-12-31", 1, "object_key")).select("object_key").collect()}
    assert day == {"2022-12-31/a.csv", "2022-12-31/b.csv", "2022-12-31/c.csv", "2022-12-31/d.csv"}
    assert since == day | {"2022-12-30/a.csv", "2023-01-02/a.csv"}


def test_parse_binds_by_name_and_keeps_copies(spark, tmp_path):
    root = str(tmp_path / "bucket")
    _write(root)
    objects = csv.read_csv_objects(spark, root).where(in_day_folder("2022-12-31", "object_key"))
    bars = csv.accepted_bars(csv.classify_lines(objects))
    rows = sorted(tuple(r) for r in bars.collect())
    assert rows == [
        ("A", "AA", "2022-12-31", "09:00", 1.5, 2.5, 1.0, 3.0, 10, "2022-12-31/a.csv"),
        ("A", "AA", "2022-12-31", "09:00", 1.5, 2.5, 1.0, 3.0, 10, "2022-12-31/d.csv"),
        ("B,1", "BB", "2022-12-31", "09:05", 2.0, 3.5, 1.0, 4.0, 20, "2022-12-31/b.csv"),
    ]
    assert csv.quarantine(objects, csv.classify_lines(objects)).count() == 0
    layouts = {r["header"]: r["n_objects"] for r in csv.header_layouts(objects).collect()}
    assert layouts[C.strip()] == 3
