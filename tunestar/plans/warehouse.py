"""Warehouse job: reset tables, stage raw log and song JSON, build and load the star tables.

Staging tables and star tables are catalogue tables in one database whose
files live under a caller-given folder.  Lines that cannot load are kept in a
rejects table with their path, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunestar.operators import star
from tunestar.operators.quality import row_counts
from tunestar.plans.sinks import append_rows, create_table, drop_tables, ensure_database
from tunestar.schemas import REJECTS, STAGED_EVENTS, STAGED_SONGS
from tunestar.sources import landing

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")
STAGING_TABLES = ("staging_events", "staging_songs", "staging_rejects")


def reset_tables(spark: SparkSession, database: str, star_schemas: dict[str, StructType]) -> None:
    """Drop and recreate the staging and star tables."""
    drop_tables(spark, database, list(STAGING_TABLES) + list(STAR_TABLES))
    create_table(spark, database, "staging_events", STAGED_EVENTS)
    create_table(spark, database, "staging_songs", STAGED_SONGS)
    create_table(spark, database, "staging_rejects", REJECTS)
    for name, schema in star_schemas.items():
        create_table(spark, database, name, schema)


def build_star(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """The five warehouse tables over staged events and songs."""
    return {
        "songplays": star.songplays_warehouse(events, songs),
        "users": star.users_warehouse(events),
        "songs": star.songs_warehouse(songs),
        "artists": star.artists_warehouse(songs),
        "time": star.time_warehouse(events),
    }


def run_warehouse(spark: SparkSession, lines: DataFrame, database: str, location: str) -> DataFrame:
    """Run the whole warehouse load over landing lines; returns each star table's row count."""
    ensure_database(spark, database, location)
    empty_events = spark.createDataFrame([], STAGED_EVENTS)
    empty_songs = spark.createDataFrame([], STAGED_SONGS)
    reset_tables(spark, database, {k: v.schema for k, v in build_star(empty_events, empty_songs).items()})

    # Parsed once, then split into staged rows and rejects.
    events = landing.stage_log_lines(lines).persist()
    songs = landing.stage_song_files(lines).persist()
    append_rows(landing.loaded(events), f"{database}.staging_events")
    append_rows(landing.loaded(songs), f"{database}.staging_songs")
    append_rows(landing.rejected(events).unionByName(landing.rejected(songs)), f"{database}.staging_rejects")
    events.unpersist()
    songs.unpersist()

    staged = build_star(spark.table(f"{database}.staging_events"), spark.table(f"{database}.staging_songs"))
    for name in STAR_TABLES:
        append_rows(staged[name], f"{database}.{name}")
    return row_counts(spark, [(n, spark.table(f"{database}.{n}")) for n in STAR_TABLES])

