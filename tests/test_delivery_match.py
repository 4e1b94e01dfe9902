"""Objects and their listing matched as streams: order, repeats, restarts and what is still awaited."""

from __future__ import annotations

import datetime as dt

from barbook.streaming.deliveries import LISTING_SCHEMA, OBJECT_SCHEMA, read_matches, start_match_stream


def test_every_object_is_reported_once(spark, tmp_path):
    # Made-up objects; times are minutes after midnight.
    at = lambda minute: None if minute is None else dt.datetime(2022, 12, 1) + dt.timedelta(minutes=minute)
    listing = [
        [("a", 0), ("b", 10), ("b", 10), ("folder/", 11), (None, 12), ("no time", None)],
        [("c", 120), ("far apart", 130)],
        [("d", 400), ("waits", 640)],
        [("last", 700)],
    ]
    objects = [[("a", 20), ("stray", 30)], [("c", 100), ("c", 101)], [("far apart", 300), ("d", 401)], [("last", 690)]]
    landing = [str(tmp_path / x) for x in ("listing", "objects")]
    path, checkpoint = str(tmp_path / "matches"), str(tmp_path / "checkpoint")
    for n, (listed, stored) in enumerate(zip(listing, objects)):
        spark.createDataFrame([(k, 5, at(m)) for k, m in listed], LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(landing[0])
        spark.createDataFrame([(k, at(m), "\u00e9") for k, m in stored], OBJECT_SCHEMA).coalesce(1).write.mode("append").parquet(landing[1])
        if n != 1:
            start_match_stream(spark, *landing, path, checkpoint).awaitTermination()
    start_match_stream(spark, *landing, path, checkpoint).awaitTermination()
    told = read_matches(spark, path).collect()
    assert sorted((r["object_key"], r["status"]) for r in told) == [
        ("a", "matched"),
        ("b", "missing"),
        ("c", "matched"),
        ("d", "matched"),
        ("far apart", "missing"),
        ("far apart", "unlisted"),
        ("last", "matched"),
        ("stray", "unlisted"),
    ]
    assert {(r["listed_at"], r["stored_at"], r["listed_bytes"], r["stored_bytes"]) for r in told if r["object_key"] == "a"} == {(at(0), at(20), 5, 2)}
