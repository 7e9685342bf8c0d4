"""Named star-schema queries over the activity log and song catalogue.

Each function takes ``(spark, data_dir)``, reads ``play_log`` and
``song_catalog`` from ``data_dir`` and returns one star table.  Lake tables are
also written as the lake layout prescribes (to a fresh folder under the
session's shared folder) and returned as read back from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.operators import star
from tunestar.operators.staging import stage_events, stage_songs
from tunestar.plans.sinks import write_table
from tunestar.session import fresh_dir
from tunestar.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def warehouse_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Log and catalogue staged by warehouse rules."""
    return stage_events(_log(spark, data_dir)), stage_songs(_catalog(spark, data_dir))


def hourly_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Log and catalogue staged by hourly rules (whole-number measures)."""
    return (stage_events(_log(spark, data_dir), whole_numbers=True),
            stage_songs(_catalog(spark, data_dir), whole_numbers=True))


# ---------------------------------------------------------------- warehouse

def songplays_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = warehouse_inputs(spark, data_dir)
    return star.songplays_warehouse(events, songs)


def users_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.users_warehouse(stage_events(_log(spark, data_dir)))


def songs_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.songs_warehouse(stage_songs(_catalog(spark, data_dir)))


def artists_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.artists_warehouse(stage_songs(_catalog(spark, data_dir)))


def time_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.time_warehouse(stage_events(_log(spark, data_dir)))


# ---------------------------------------------------------------- lake

def _written(spark: SparkSession, df: DataFrame, name: str, by: list[str] | None, gather: bool = True) -> DataFrame:
    """Write a lake table to a fresh folder and return it as read back, columns in order."""
    return write_table(df, fresh_dir(spark, f"lake_{name}"), by, gather)


def songs_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star.songs_lake(_catalog(spark, data_dir)), "songs", ["year", "artist_id"])


def artists_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star.artists_lake(_catalog(spark, data_dir)), "artists", None)


def users_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star.users_lake(_log(spark, data_dir)), "users", None)


def time_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, star.time_lake(_log(spark, data_dir)), "time", ["year", "month"])


def songplays_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    songs = star.songs_lake(_catalog(spark, data_dir))
    fact = star.songplays_lake(_log(spark, data_dir), songs)
    return _written(spark, fact, "songplays", ["year", "month"], gather=False)


# ---------------------------------------------------------------- hourly

def songplays_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = hourly_inputs(spark, data_dir)
    return star.songplays_hourly(events, songs)


def users_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.users_hourly(stage_events(_log(spark, data_dir), whole_numbers=True))


def songs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.songs_hourly(stage_songs(_catalog(spark, data_dir), whole_numbers=True))


def artists_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.artists_hourly(stage_songs(_catalog(spark, data_dir), whole_numbers=True))


def time_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.time_hourly(songplays_hourly(spark, data_dir))
