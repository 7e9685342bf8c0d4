"""Erasing users from stored tables, numbered inserts, the reload of a fact and the check of its keys."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import same_bag
from tunestar.operators import star
from tunestar.operators.quality import orphan_keys
from tunestar.plans.sinks import append_numbered, create_table, ensure_database, write_table
from tunestar.queries import loads
from tunestar.queries import star as star_queries
from tunestar.sources.tables import read_table


def _table(spark, by):
    # Made-up rows: user 8 fills one month alone, shares another, and 80 and '' must stay.
    rows = [("8", 1, 2018, 1), ("8", 2, 2018, 2), ("80", 3, 2018, 2), ("", 4, 2018, 2), (None, 5, None, 3), ("80", 3, 2018, 2), ("9", 6, 2017, 1)]
    df = spark.createDataFrame(rows, "user_id string, n int, year int, month int")
    path = f"{tempfile.mkdtemp()}/table"
    write_table(df, path, by)
    return df, path, [r for r in rows if r[0] != "8"]


def test_lake_tables_equal_those_of_the_cleaned_log(spark, sf0001):
    got = {r.table_name: (r.removed, r.kept) for r in loads.erase_users(spark, sf0001).collect()}
    log, songs = read_table(spark, sf0001, "play_log"), star.songs_lake(read_table(spark, sf0001, "song_catalog"))
    clean = log.where("userId <> '8'")
    build = {"log": lambda l: l, "users": star.users_lake, "songplays": lambda l: star.songplays_lake(l, songs)}
    expected = {name: (f(log).count(), f(clean).count()) for name, f in build.items()}
    assert got == {name: (before - after, after) for name, (before, after) in expected.items()} and got["log"][0] > 0


def test_numbers_go_on_and_lists_that_do_not_fit_add_nothing(spark):
    database = f"n_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, tempfile.mkdtemp())
    rows = spark.range(100).selectExpr("id * 2 AS a", "cast(id AS string) AS b").repartition(5)
    create_table(spark, database, "t", spark.createDataFrame([], "id long, a long, b string, c int").schema)
    table = f"{database}.t"
    append_numbered(rows, table, ["a", "b"], "id")
    for columns in (["a"], ["a", "b", "c"], ["a", "x"], ["a", "id"], ["a", "a"]):
        with pytest.raises(ValueError):
            append_numbered(rows, table, columns, "id")
    append_numbered(rows.select("b", "a"), table, ["b", "a"], "id")
    got = spark.table(table).collect()
    assert sorted(r.id for r in got) == list(range(200)) and all(r.a == 2 * int(r.b) and r.c is None for r in got)


def test_both_inserts_give_the_whole_fact(spark, sf001):
    got, expected = loads.insert_listed_columns(spark, sf001), star_queries.songplays_warehouse(spark, sf001)
    assert got.dtypes == expected.dtypes
    assert same_bag(got.drop("songplay_id").collect(), expected.drop("songplay_id").collect())
    assert got.select("songplay_id").distinct().count() == got.where("songplay_id IS NOT NULL").count() == got.count()


def test_reloaded_fact_equals_the_loaded_one(spark, sf0001):
    rows = {r.table_name: r[1:] for r in loads.fact_reload(spark, sf0001).collect()}
    assert len(rows) == 7 and all(loaded == again > 0 for loaded, _, again in rows.values())
    assert {name for name, (_, reset, _) in rows.items() if reset == 0} == {"staging_events", "staging_songs", "songplays"}


def test_orphans_and_missing_keys(spark):
    fact = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b"), (None, "")], "user int, song string")
    users, songs = spark.createDataFrame([(1,), (1,), (None,)], "id int"), spark.createDataFrame([("a",), ("1",)], "id string")
    got = orphan_keys({"plays": (fact, {"user": "users", "song": "songs"})}, {"users": (users, "id"), "songs": (songs, "id")})
    assert {tuple(r) for r in got.collect()} == {("plays", "user", 1, 2), ("plays", "song", 1, 2)}


def test_orphan_report_against_joins(spark, sf001):
    got = {(r.table_name, r.column_name): (r.null_keys, r.orphans) for r in loads.orphan_key_report(spark, sf001).collect()}
    assert len(got) == 11
    fact = star_queries.songplays_hourly(spark, sf001)
    for column, dimension, key in (("userid", loads.dimension_refresh(spark, sf001), "userid"), ("songid", star_queries.songs_hourly(spark, sf001), "songid")):
        known = dimension.select(F.col(key).alias(column)).distinct()
        missing = fact.where(F.col(column).isNotNull()).join(known, column, "left_anti").count()
        assert got["songplays_hourly", column] == (fact.where(F.col(column).isNull()).count(), missing)
    assert got["songplays_lake", "ts"] == (0, 0)


@pytest.fixture
def shared_title(spark, tmp_path):
    """Made-up tables in which three plays and five songs, one of them twice, have the same title."""
    plays = [("NextSong", 1000 * (i % 2), "Intro", str(i), i, "x", "y") for i in range(3)] + [("NextSong", 5000, "Home", None, 9, "x", "y")]
    songs = [(f"S{i % 4}", "Intro", f"A{i % 3}" if i else None, 0, 1.0) for i in range(5)] + [("S9", "Home", "A9", 0, 1.0), (None, "Home", "A8", 0, 1.0)]
    spark.createDataFrame(plays, "page string, ts long, song string, userId string, sessionId int, location string, userAgent string").write.parquet(f"{tmp_path}/play_log.parquet")
    spark.createDataFrame(songs, "song_id string, title string, artist_id string, year int, duration double").write.parquet(f"{tmp_path}/song_catalog.parquet")
    return str(tmp_path)


def test_lake_moments_come_from_one_row_for_each_play(spark, shared_title):
    plays, songs = loads._lake_plays(spark, shared_title)
    whole = star.songplays_lake(read_table(spark, shared_title, "play_log"), songs)
    assert (plays.count(), whole.count()) == (4, 16)
    assert same_bag(plays.select("session_id", "ts").collect(), whole.select("session_id", "ts").distinct().collect())


def test_lake_keys_are_counted_as_often_as_the_fact_holds_them(spark, shared_title):
    whole = star.songplays_lake(read_table(spark, shared_title, "play_log"), loads._lake_plays(spark, shared_title)[1])
    plays, artists = loads._lake_keys(spark, shared_title)
    for counted, columns in ((plays, ["ts", "user_id"]), (artists, ["artist_id"])):
        assert same_bag(counted.groupBy(*columns).agg(F.sum("copies")).collect(), whole.groupBy(*columns).count().collect())
