"""Song files that arrive late leave the star as if they had been there from the start."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tunestar.plans import hourly
from tunestar.sources.tables import read_table


def rows_of(spark, database):
    return {n: sorted(map(str, hourly.star_table(spark, database, n).collect())) for n in (*hourly.STAR_TABLES, "staging_songs")}


@pytest.mark.parametrize("data", ["sf0001", "odd"])
def test_late_song_files(spark, request, monkeypatch, data):
    lines = read_table(spark, request.getfixturevalue(data), "landing_lines")
    whole, late = (f"catalogue_{uuid.uuid4().hex}" for _ in range(2))
    hourly.run_hourly(spark, lines, whole, tempfile.mkdtemp(), None)
    first = lines.where(~F.col("path").startswith("song_data/") | F.col("path").rlike("^song_data/[A-M]"))
    hourly.run_hourly(spark, first, late, tempfile.mkdtemp(), None)
    before = rows_of(spark, late)
    assert before["songplays"] != rows_of(spark, whole)["songplays"]

    # Stopped after the fact was replaced, then repeated.
    def stop(*args):
        raise InterruptedError
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(hourly, "rebuild_time_table", stop)
        hourly.refresh_catalogue(spark, lines, late)
    for _ in range(2):    # the second time without new files
        hourly.refresh_catalogue(spark, lines, late)
        assert rows_of(spark, late) == rows_of(spark, whole)
