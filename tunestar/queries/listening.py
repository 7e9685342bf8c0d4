"""Named listening reports, audits, checks and sketches over the activity log and catalogue.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tunestar.operators import approx, habits, listening, logaudit, predictions, quality
from tunestar.operators import star as builders
from tunestar.plans.sinks import write_table
from tunestar.queries import star as star_queries
from tunestar.session import fresh_dir, tasks_for
from tunestar.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "play_log")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_catalog")


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.top_songs(_log(spark, data_dir), k=10)


def top_artists_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.top_artists_monthly(_log(spark, data_dir), k=5)


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.plays_by_hour_weekday(_log(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.daily_active_users(_log(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.session_summary(_log(spark, data_dir))


def user_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.user_listening_time(_log(spark, data_dir))


def repeat_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.repeat_listens(_log(spark, data_dir))


def location_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.location_plays(_log(spark, data_dir))


def song_rank_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.song_rank_monthly(_log(spark, data_dir))


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.plays_by_release_year(_log(spark, data_dir), _catalog(spark, data_dir))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.unmatched_plays(_log(spark, data_dir), _catalog(spark, data_dir))


def level_change_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.level_change_users(_log(spark, data_dir))


def artist_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return logaudit.artist_conflicts(_catalog(spark, data_dir))


def dirty_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return logaudit.dirty_text_report(_log(spark, data_dir))


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return logaudit.late_log_rows(_log(spark, data_dir))


def repeated_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return logaudit.repeated_log_rows(_log(spark, data_dir))


def play_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.play_id_collisions(star_queries.songplays_hourly(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared key values held by several rows across the warehouse and hourly tables."""
    wev, wso = star_queries.warehouse_inputs(spark, data_dir)
    hev, hso = star_queries.hourly_inputs(spark, data_dir)
    # The play ids and times that repeat are both read off the written fact.
    hfact = write_table(builders.songplays_hourly(hev, hso).select("playid", "start_time"), fresh_dir(spark, "hourly_keys"))
    # Every play has a key of its own in these tables, so the number of tasks follows the number of plays.
    tasks = tasks_for(hfact)
    times = wev.select("ts").repartition(max(tasks, tasks_for(wev)), "ts")
    checks = [
        ("users_warehouse", builders.users_warehouse(wev), "user_id"),
        ("songs_warehouse", builders.songs_warehouse(wso), "song_id"),
        ("artists_warehouse", builders.artists_warehouse(wso), "artist_id"),
        ("time_warehouse", builders.time_warehouse(times), "start_time"),
        ("songplays_hourly", hfact, "playid"),
        ("users_hourly", builders.users_hourly(hev), "userid"),
        ("songs_hourly", builders.songs_hourly(hso), "songid"),
        ("time_hourly", builders.time_hourly(hfact), "start_time"),
    ]
    out = None
    for name, df, key in checks:
        part = quality.duplicate_keys(name, df, key, tasks if name in ("songplays_hourly", "time_hourly") else None)
        out = part if out is None else out.unionByName(part)
    return out


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_listeners_per_song(_log(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_length_quantiles(_log(spark, data_dir))


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitter_songs(_log(spark, data_dir))


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_users(_log(spark, data_dir))


def artist_listeners_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.artist_listeners_monthly(_log(spark, data_dir))


def cancelled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.cancelled_users(_log(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening.session_funnel(_log(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.user_level_history(_log(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.listener_retention(_log(spark, data_dir))


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.songs_played_together(_log(spark, data_dir))


def skipped_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return habits.skipped_songs(_log(spark, data_dir))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listener the ten songs not yet played that go best with those played."""
    pairs = songs_played_together(spark, data_dir)
    return predictions.song_recommendations(_log(spark, data_dir), predictions.song_similarities(pairs))


def churn_scores(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2018, 11, 1)) -> DataFrame:
    """Chance of cancelling for the users of the month after ``month``, learned from who cancelled in it."""
    months = write_table(predictions.user_months(_log(spark, data_dir), month), fresh_dir(spark, "user_months"))
    return predictions.churn_scores(months)
