"""The lake job and its loads of new log files: exact counts, and nothing lost or repeated after a stop."""

from __future__ import annotations

import json
import os
import tempfile
from collections import defaultdict
from pathlib import Path

import pytest
from tunestar.queries import loads
from tunestar.sources.tables import read_table

LINES = "path string, line_no int, body string"


def _expected_counts(lines):
    songs, logs = [], []
    for r in lines.collect():
        parts = r.path.split("/")
        song = parts[0] == "song_data" and len(parts) == 5 and r.path.endswith(".json")
        try:
            value = json.loads(r.body)
        except ValueError:
            continue
        if isinstance(value, dict) and (song or parts[0] == "log_data"):
            (songs if song else logs).append(value)
    plays = [e for e in logs if e.get("page") == "NextSong"]
    users = {tuple(e.get(k) for k in ("userId", "firstName", "lastName", "gender", "level")) for e in plays if e.get("userId") is not None}
    titles = defaultdict(int)
    for s in songs:
        titles[s.get("title")] += s.get("song_id") is not None
    return {"songs": sum(s.get("song_id") is not None for s in songs), "artists": sum(s.get("artist_id") is not None for s in songs),
            "users": len(users), "time": len({int(float(e["ts"])) for e in plays if e.get("ts") is not None}),
            "songplays": sum(titles[e["song"]] for e in plays if e.get("ts") is not None and e.get("song") is not None)}


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_counts_follow_from_the_files(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = _expected_counts(read_table(spark, data_dir, "landing_lines"))
    assert _counts(loads.lake_star_load(spark, data_dir)) == expected
    assert {r.table_name: r.rows_after for r in loads.lake_refresh(spark, data_dir).collect()} == expected


def _files(out):
    return {str(p): p.stat().st_mtime_ns for p in Path(out).rglob("*.parquet") if "_loads" not in str(p)}
