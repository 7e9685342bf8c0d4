"""Audits whose tasks hold a bounded number of small keys, and what they count as equal."""

from __future__ import annotations

import re

from tunestar.operators import listening, quality
from tunestar.session import tasks_for


def test_keys_are_counted_by_the_given_number_of_tasks(spark):
    keys = spark.createDataFrame([(i % 40,) for i in range(45)] + [(None,), (None,)], "k int")
    got = quality.duplicate_keys("t", keys, "k", tasks=13)
    assert got.rdd.getNumPartitions() == 13
    assert {(r.key_value, r.copies) for r in got.collect()} == {(str(i), 2) for i in range(5)}


def test_tasks_follow_the_rows_of_the_log(spark):
    rows = [("NextSong", f"song {i % 7}", "x", str(i % 3)) for i in range(50)]
    log = spark.createDataFrame(rows, "page string, song string, artist string, userId string")
    assert tasks_for(log, rows=2) == 25 and tasks_for(log) == 8
    catalog = spark.createDataFrame([("song 1", "x"), ("song 2", "y")], "title string, artist_name string")
    got = listening.unmatched_plays(log, catalog)
    assert "RepartitionByExpression [song#" in got._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.song, r.plays, r.listeners, r.title_known) for r in got.collect()} == {
        (f"song {i}", 8 if i == 0 else 7, 3, i == 2) for i in range(7) if i != 1}
