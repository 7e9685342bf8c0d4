"""Streaming jobs over a log split into many arriving files: same results as batch,
nothing lost or repeated across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import same_bag
from tunestar.operators import listening
from tunestar.schemas import PLAY_LOG
from tunestar.sources.tables import read_table
from tunestar.streaming import logstreams


@pytest.fixture(scope="module")
def arriving(spark, sf001):
    """play_log rewritten as several files, rows shuffled across them (arrival in any order)."""
    folder = tempfile.mkdtemp(prefix="arriving-")
    log = read_table(spark, sf001, "play_log")
    log.orderBy(F.rand(7)).repartition(6).write.parquet(f"{folder}/all")
    return folder, log


def _stream(spark, folder, sub="all"):
    return spark.readStream.schema(PLAY_LOG).option("maxFilesPerTrigger", 2).parquet(f"{folder}/{sub}")


def test_hourly_plays_across_batches_and_restart(spark, arriving):
    folder, log = arriving
    run = tempfile.mkdtemp(prefix="hourly-")
    first = f"{folder}/part1"
    os.makedirs(first)
    files = sorted(f for f in os.listdir(f"{folder}/all") if f.endswith(".parquet"))
    for f in files[:3]:
        os.link(f"{folder}/all/{f}", f"{first}/{f}")
    logstreams.write_changes(logstreams.hourly_plays_updates(_stream(spark, folder, "part1")),
                             f"{run}/changes", f"{run}/ckpt")
    for f in files[3:]:
        os.link(f"{folder}/all/{f}", f"{first}/{f}")
    # Restart on the same checkpoint: only the new files are read.
    logstreams.write_changes(logstreams.hourly_plays_updates(_stream(spark, folder, "part1")),
                             f"{run}/changes", f"{run}/ckpt")
    logstreams.write_changes(logstreams.hourly_plays_updates(_stream(spark, folder, "part1")),
                             f"{run}/changes", f"{run}/ckpt")
    got = logstreams.hourly_plays(logstreams.latest_changes(spark, f"{run}/changes", ["window_start", "listener"]))
    from tunestar.functions.timeparts import epoch_ms_to_ntz
    p = listening.plays(log).where("ts is not null")
    exp = (p.groupBy(epoch_ms_to_ntz(F.floor(F.col("ts") / 3600000) * 3600000).alias("window_start"))
           .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(listening.known_user()).alias("listeners")))
    assert same_bag(got.collect(), exp.collect())


def test_dedup_emits_each_distinct_row_once(spark, arriving):
    folder, log = arriving
    run = tempfile.mkdtemp(prefix="dedup-")
    for _ in range(2):
        logstreams.append_exactly_once(logstreams.distinct_rows(_stream(spark, folder)), f"{run}/rows",
                                       f"{run}/ckpt")
    got = spark.read.schema(PLAY_LOG).parquet(f"{run}/rows")
    assert same_bag(got.collect(), log.distinct().collect())


def test_latest_user_rows(spark, arriving):
    folder, log = arriving
    run = tempfile.mkdtemp(prefix="users-")
    logstreams.write_changes(logstreams.users_latest_updates(_stream(spark, folder)), f"{run}/changes",
                             f"{run}/ckpt")
    got = logstreams.users_latest(logstreams.latest_changes(spark, f"{run}/changes", ["user_id"]))
    batch = logstreams.users_latest(logstreams.users_latest_updates(log))
    assert same_bag(got.collect(), batch.collect())
