"""Sketch-based reports stay within their stated error bounds against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunestar.operators import approx
from tunestar.operators.listening import known_user
from tunestar.operators.star import plays
from tunestar.sources.tables import read_table


def test_listeners_within_bounds(spark, sf001):
    log = read_table(spark, sf001, "play_log")
    exact = {(r.song, r.artist): (r.plays, r.n) for r in
             plays(log).where("song is not null and artist is not null").groupBy("song", "artist")
             .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(known_user()).alias("n")).collect()}
    got = {(r.song, r.artist): (r.plays, r.listeners) for r in approx.approx_listeners_per_song(log).collect()}
    assert set(got) == set(exact)
    for key, (p, n) in exact.items():
        gp, gn = got[key]
        assert gp == p
        assert gn == n if n < 100 else abs(gn - n) <= 0.05 * n


def test_daily_users_within_bounds(spark, sf001):
    log = read_table(spark, sf001, "play_log")
    from tunestar.functions.timeparts import epoch_ms_to_date
    exact = {r.date: (r.rows, r.n) for r in log.where("ts is not null")
             .groupBy(epoch_ms_to_date(F.col("ts")).alias("date"))
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(known_user()).alias("n")).collect()}
    got = {r.date: (r.rows, r.users) for r in approx.approx_daily_users(log).collect()}
    assert set(got) == set(exact)
    for d, (rows, n) in exact.items():
        assert got[d][0] == rows and abs(got[d][1] - n) <= 0.02 * n


def test_quantiles_by_rank(spark, sf001):
    log = read_table(spark, sf001, "play_log")
    for r in approx.approx_length_quantiles(log).collect():
        values = sorted(x.length for x in plays(log).where(F.col("level") == r.level)
                        .where("length is not null").select("length").collect())
        n = len(values)
        assert r.plays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_heavy_hitters(spark, sf001):
    log = read_table(spark, sf001, "play_log")
    p = plays(log).where("song is not null and artist is not null")
    n = p.count()
    counts = {(r.song, r.artist): r["count"] for r in p.groupBy("song", "artist").count().collect()}
    got = {(r.song, r.artist): r.plays for r in approx.heavy_hitter_songs(log).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())
