"""Inserts into catalogue tables, and folders of Parquet files."""

import tempfile
import uuid
from pathlib import Path

from tunestar.operators import star
from tunestar.plans.sinks import append_rows, create_table, ensure_database, write_partitioned, write_table


def test_append_to_listed_columns(spark):
    database = f"sinks_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, database, tempfile.mkdtemp())
    rows = spark.createDataFrame([(1, "a", 2.0)], "id int, name string, length double")
    create_table(spark, database, "plays", rows.schema)
    append_rows(rows, f"{database}.plays")
    append_rows(rows.select("length", "name"), f"{database}.plays", ["length", "name"])
    assert {tuple(r) for r in spark.table(f"{database}.plays").collect()} == {(1, "a", 2.0), (None, "a", 2.0)}


def test_many_small_folders_are_written_by_several_tasks(spark):
    out = tempfile.mkdtemp()
    write_partitioned(spark.range(200).selectExpr("id", "id % 50 AS folder"), out, ["folder"])
    tasks = {f.name.split("-")[1] for f in Path(out).rglob("part-*.parquet")}
    assert len(tasks) > 1 and spark.read.parquet(out).count() == 200


def test_local_folders_hold_no_checksum_files(spark):
    out = tempfile.mkdtemp()
    write_partitioned(spark.range(20).selectExpr("id", "id % 5 AS folder"), out, ["folder"])
    assert len([*Path(out).rglob("*.parquet")]) == 5 and not [*Path(out).rglob(".part-*.crc")]


def test_plays_of_a_common_title_take_little_space(spark):
    log = spark.range(300).selectExpr("'NextSong' AS page", "'Home' AS song", "1541000000000 + id * 20000000 AS ts", "string(id % 7) AS userId",
                                      "int(id % 11) AS sessionId", "'Here' AS location", "'Browser' AS userAgent")
    songs = spark.range(300).selectExpr("'Home' AS title", "'AR' || id AS artist_id")
    out = tempfile.mkdtemp()
    fact = write_table(star.songplays_lake(log, songs), out, ["year", "month"], gather=False)
    assert fact.count() == fact.select("id").distinct().count() == fact.select("ts", "artist_id").distinct().count() == 90_000
    assert sum(f.stat().st_size for f in Path(out).rglob("*.parquet")) < 2 * 90_000
