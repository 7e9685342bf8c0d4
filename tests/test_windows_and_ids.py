"""Listening windows and dense ids against brute-force versions, on rows built here
(windows across midnight, a gap of exactly the limit, one very active user)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tunestar.functions.keys import dense_ids
from tunestar.streaming.logstreams import day_windows, keep_day_windows, latest_changes, listening_windows


def brute_windows(rows, gap=dt.timedelta(minutes=30)):
    out = []
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, times in by_user.items():
        times.sort()
        start = last = times[0]
        n = 1
        for t in times[1:]:
            if t - last > gap:
                out.append((u, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((u, start, last + gap, n))
    return sorted(out)


def test_windows_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    base = dt.datetime(2018, 11, 30, 22, 0, 0)
    rows = []
    # User 1 listens every 20 minutes across two midnights: one long window.
    rows += [(1, base + dt.timedelta(minutes=20 * i)) for i in range(200)]
    # User 2: gaps of exactly 30 minutes stay in one window; 31 minutes split.
    rows += [(2, base), (2, base + dt.timedelta(minutes=30)), (2, base + dt.timedelta(minutes=61)),
             (2, base + dt.timedelta(minutes=61))]
    # User 3: a very active user with random gaps, repeated plays included.
    t = base
    for _ in range(3000):
        t += dt.timedelta(seconds=rng.choice([5, 60, 900, 1799, 1800, 1801, 7200, 40000]))
        rows.append((3, t))
        if rng.random() < 0.05:
            rows.append((3, t))
    df = spark.createDataFrame(rows, "user_id int, ts timestamp_ntz")

    def windows(days):
        return sorted((r.user_id, r.window_start, r.window_end, r.plays) for r in listening_windows(days).collect())
    assert windows(day_windows(df)) == brute_windows(rows)

    # The same plays in mixed order, one file a batch; the job stops after two files and goes on with the others.
    rng.shuffle(rows)
    for i in range(5):
        spark.createDataFrame(rows[i::5], df.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "plays"))
        if i in (1, 4):
            stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "plays"))
            keep_day_windows(stream, str(tmp_path / "days"), str(tmp_path / "checkpoint"))
    assert len(list((tmp_path / "days").glob("batch=*"))) == 5
    days = latest_changes(spark, str(tmp_path / "days"), ["user_id", "day"])
    assert windows(days.selectExpr("user_id", "day", "inline(windows)")) == brute_windows(rows)


def test_dense_ids_gap_free_in_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b", "é"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, i int")
    order = [F.col("k").asc_nulls_first(), F.col("s").asc_nulls_first(), F.col("i")]
    out = dense_ids(df, order, "id", bucket=F.col("k"), start=10, step=2).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(10, 10 + 2 * len(rows), 2))

    def key(r):
        return (r.k is not None, r.k or 0, r.s is not None, r.s or "", r.i)
    assert [r.i for r in sorted(out, key=lambda r: r.id)] == [r.i for r in sorted(out, key=key)]


def test_file_manifest(spark, tmp_path):
    from tunestar.sources.profile import file_manifest
    (tmp_path / "log_data" / "2018").mkdir(parents=True)
    (tmp_path / "log_data" / "2018" / "a.json").write_text('{"a": 1}\n{"a": 2}\n')
    (tmp_path / "song_data").mkdir()
    (tmp_path / "song_data" / "b.json").write_text('{"b": 1}\n')
    got = {r.path: (r.lines, r.bytes) for r in file_manifest(spark, str(tmp_path), "log_data/").collect()}
    assert got == {"log_data/2018/a.json": (2, 18)}
