"""Costly steps run once: finding a value in a log line, joining the fact, dealing its rows to number them."""

from __future__ import annotations

import re

from tunestar.queries import loads


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_batches_to_append_are_cut_from_a_stored_fact(spark, sf0001, monkeypatch):
    read, append = [], loads.append_rows

    def noting(df, table):
        read.extend(df.inputFiles())
        append(df, table)
    monkeypatch.setattr(loads, "append_rows", noting)
    assert loads.fact_append(spark, sf0001).count() > 0
    assert read and not [f for f in read if "play_log" in f]


def test_numbered_plays_are_not_ranked_again_when_read(spark, sf0001):
    plays = loads.dense_play_ids(spark, sf0001)
    assert "row_number" not in _plan(plays)
    assert sorted(r[0] for r in plays.select("songplay_id").collect()) == [*range(plays.count())]
