"""Scheduled star runs: one run per logical date, and a catch-up over a date range.

A run parses that date's log files plus all song files and checks that they
leave no dimension empty; a run that fails this check changes no star table.
Then it fills staging, appends the date's fact rows, replaces the user, song
and artist dimensions, and rebuilds time from the whole fact table.  Rows with
NULL in a NOT NULL column are set aside, not loaded, and lines that could not
be staged are kept in a rejects table with path, line number and reason.

The fact table is partitioned by run date.  A scheduled run appends to it, so
running a date twice repeats its rows, as an append-only load does.  The
catch-up records each completed date in a progress table and writes each
date's fact rows by replacing that date's partition: a restarted catch-up
continues with the first date not completed, and a date interrupted after its
fact was written replaces those rows instead of adding them twice.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tunestar.functions.keys import play_id
from tunestar.functions.timeparts import second_floor
from tunestar.operators import star
from tunestar.operators.quality import DataQualityError, check_non_empty, row_counts
from tunestar.plans.sinks import append_rows, create_table, drop_tables, ensure_database, replace_rows, write_table
from tunestar.schemas import REJECTS, STAGED_EVENTS, STAGED_SONGS
from tunestar.session import SMALL_METHODS, fresh_dir, settings
from tunestar.sources import landing

log = logging.getLogger(__name__)

WHOLE = "decimal(18,0)"
STAR_TABLES = ("songplays", "users", "songs", "artists", "time")
# NOT NULL columns of the hourly star tables.
REQUIRED = {
    "songplays": ["playid", "start_time", "userid"],
    "users": ["userid"],
    "songs": ["songid"],
    "artists": ["artistid"],
    "time": ["start_time"],
}
RUN_DATE = "run_date"
# Each song file as parsed, whether it could be staged or not; a file that is in here was processed.
PARSED_SONGS = StructType([*REJECTS.fields[:2], *STAGED_SONGS.fields, REJECTS["reason"]])
PROGRESS = StructType([StructField(RUN_DATE, DateType())])


def to_whole_numbers(events: DataFrame | None = None, songs: DataFrame | None = None):
    """Hourly staging types: measures as decimal(18,0), rounding half away from zero."""
    if events is not None:
        events = events.withColumn("length", F.col("length").cast(WHOLE))
    if songs is not None:
        songs = songs.withColumns({c: F.col(c).cast(WHOLE) for c in
                                   ("duration", "artist_latitude", "artist_longitude")})
    return events if songs is None else (songs if events is None else (events, songs))


def _empty_star(spark: SparkSession) -> dict[str, StructType]:
    ev, so = to_whole_numbers(spark.createDataFrame([], STAGED_EVENTS), spark.createDataFrame([], STAGED_SONGS))
    fact = star.songplays_hourly(ev, so)
    return {"songplays": fact.schema, "users": star.users_hourly(ev).schema,
            "songs": star.songs_hourly(so).schema, "artists": star.artists_hourly(so).schema,
            "time": star.time_hourly(fact).schema}


def create_star_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the staging, star, rejects and progress tables if missing."""
    ensure_database(spark, database, location)
    create_table(spark, database, "staging_events", STAGED_EVENTS)
    create_table(spark, database, "staging_songs", STAGED_SONGS)
    create_table(spark, database, "staging_rejects", REJECTS)
    create_table(spark, database, "song_files", PARSED_SONGS)
    for name, schema in _empty_star(spark).items():
        if name == "songplays":
            create_table(spark, database, name, StructType(schema.fields + [StructField(RUN_DATE, DateType())]),
                         partition_by=[RUN_DATE])
        else:
            create_table(spark, database, name, schema)
        create_table(spark, database, f"{name}_violations", schema)
    create_table(spark, database, "run_progress", PROGRESS)


def star_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A star table as its builder defines it (the fact without its run-date partition)."""
    df = spark.table(f"{database}.{name}")
    return df.drop(RUN_DATE) if name == "songplays" else df


def not_null(df: DataFrame, columns: list[str]):
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok), df.where(~ok)


def set_aside(bad: DataFrame, database: str, name: str) -> None:
    """Append rows that break a table's NOT NULL columns to its violations; nothing is written when there are none."""
    if bad.count():
        append_rows(bad, f"{database}.{name}_violations")


def load_checked(df: DataFrame, database: str, name: str, replace: bool) -> None:
    """Load rows satisfying the table's NOT NULL columns; set the rest aside.

    Rows are not cached: a cached table keeps all its shuffle partitions, each of which would become a small file.
    """
    good, bad = not_null(df, REQUIRED[name])
    set_aside(bad, database, name)
    (replace_rows if replace else append_rows)(good, f"{database}.{name}")


def replace_partition(rows: DataFrame, database: str, run_date: dt.date | None) -> None:
    """Replace the fact rows of one run date, or of runs over all dates at once."""
    value = f"DATE'{run_date.isoformat()}'" if run_date else "NULL"
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE `{database}`.`songplays` PARTITION ({RUN_DATE} = {value}) SELECT * FROM {{rows}}", rows=rows)


def load_fact(df: DataFrame, database: str, run_date: dt.date | None, replace_date: bool) -> None:
    """Load a run's fact rows into the run-date partition, appending or replacing that partition."""
    rows = df.persist()
    good, bad = not_null(rows, REQUIRED["songplays"])
    set_aside(bad, database, "songplays")
    if replace_date:
        replace_partition(good, database, run_date)
    else:
        append_rows(good.withColumn(RUN_DATE, F.lit(run_date).cast("date")), f"{database}.songplays")
    rows.unpersist()


def stage_songs(spark: SparkSession, lines: DataFrame, database: str) -> None:
    """Replace the staged songs by those of all song files, and the rejects by theirs."""
    replace_rows(landing.stage_song_files(lines).select(*PARSED_SONGS.names), f"{database}.song_files")
    songs = spark.table(f"{database}.song_files")
    replace_rows(landing.loaded(songs), f"{database}.staging_songs")
    replace_rows(landing.rejected(songs), f"{database}.staging_rejects")


def check_incoming(spark: SparkSession, events: DataFrame, songs: DataFrame | None) -> None:
    """Raise naming the first dimension that these staged rows would leave empty."""
    incoming = [("users", star.users_hourly(to_whole_numbers(events)))]
    if songs is not None:
        songs = to_whole_numbers(songs=songs)
        incoming += [("songs", star.songs_hourly(songs)), ("artists", star.artists_hourly(songs))]
    check_non_empty(spark, [(name, not_null(df, REQUIRED[name])[0]) for name, df in incoming])


def run_hourly(spark: SparkSession, lines: DataFrame, database: str, location: str, run_date: dt.date | None) -> DataFrame:
    """One scheduled run for ``run_date``, or for all dates at once without one; returns each star table's row count afterwards."""
    create_star_tables(spark, database, location)
    stage_songs(spark, lines, database)
    with settings(spark, SMALL_METHODS):
        _run_date(spark, lines, database, run_date, replace_date=False)
    return row_counts(spark, [(n, star_table(spark, database, n)) for n in STAR_TABLES])


def reload_fact(spark: SparkSession, lines: DataFrame, database: str) -> None:
    """Fill the staging and fact tables from all files, after ``reset_fact``; the dimensions are not written."""
    stage_songs(spark, lines, database)
    with settings(spark, SMALL_METHODS):
        _run_date(spark, lines, database, None, replace_date=False, dimensions=False)


def reset_fact(spark: SparkSession, database: str, location: str) -> None:
    """Drop and recreate the staging and fact tables; the dimensions keep their rows."""
    drop_tables(spark, database, ["staging_events", "staging_songs", "songplays"])
    create_star_tables(spark, database, location)


def _run_date(spark: SparkSession, lines: DataFrame, database: str, run_date: dt.date | None, replace_date: bool,
              refresh_songs: bool = True, rebuild_time: bool = True, parsed_logs: DataFrame | None = None,
              dimensions: bool = True) -> None:
    """Check and stage the date's log files, append the fact and refresh the dimensions.

    The songs staging table must already hold the staged song files.  A
    catch-up, whose song staging does not change between dates, refreshes the
    song and artist tables once and rebuilds time once from the final fact.
    ``parsed_logs`` may hold every log line already parsed (with its path), so
    a catch-up parses the log once and stages each date's slice from it.
    """
    if parsed_logs is not None:
        staged = landing.log_slice(parsed_logs, run_date).persist()
    else:
        staged = landing.stage_log_lines(landing.log_slice(lines, run_date) if run_date else lines).persist()
        append_rows(landing.rejected(staged), f"{database}.staging_rejects")
    check_incoming(spark, landing.loaded(staged), spark.table(f"{database}.staging_songs") if refresh_songs else None)
    replace_rows(landing.loaded(staged), f"{database}.staging_events")
    staged.unpersist()
    ev, so = to_whole_numbers(spark.table(f"{database}.staging_events"), spark.table(f"{database}.staging_songs"))
    load_fact(star.songplays_hourly(ev, so), database, run_date, replace_date)
    if not dimensions:
        return
    load_checked(star.users_hourly(ev), database, "users", replace=True)
    if refresh_songs:
        load_checked(star.songs_hourly(so), database, "songs", replace=True)
        load_checked(star.artists_hourly(so), database, "artists", replace=True)
    if rebuild_time:
        rebuild_time_table(spark, database)


def refresh_catalogue(spark: SparkSession, lines: DataFrame, database: str, run_date: dt.date | None = None) -> None:
    """Stage the song files that arrived since the last run and give the staged plays the songs they lacked.

    ``run_date`` is that of the run that staged the plays.  Only plays that match a new song are joined again, with
    all songs; their fact rows are replaced by the result, and all others stay as they are.  The new files are noted
    as processed at the very end.  A refresh that was stopped before can be repeated and leaves the same rows.
    """
    known = spark.table(f"{database}.song_files")
    fresh = landing.under(lines, landing.SONG_PREFIX).join(known.select("path").distinct(), "path", "left_anti")
    new = write_table(landing.stage_song_files(fresh).select(*PARSED_SONGS.names), fresh_dir(spark, "new_song_files"))
    if new.isEmpty():
        return
    replace_rows(landing.loaded(known.unionByName(new)), f"{database}.staging_songs")
    append_rows(landing.rejected(new), f"{database}.staging_rejects")
    ev, so = to_whole_numbers(spark.table(f"{database}.staging_events"), spark.table(f"{database}.staging_songs"))
    _replace_plays(spark, database, run_date, ev, so, to_whole_numbers(songs=landing.loaded(new)))
    load_checked(star.songs_hourly(so), database, "songs", replace=True)
    load_checked(star.artists_hourly(so), database, "artists", replace=True)
    rebuild_time_table(spark, database)
    append_rows(new, f"{database}.song_files")


def _replace_plays(spark: SparkSession, database: str, run_date: dt.date | None, events: DataFrame, songs: DataFrame,
                   new_songs: DataFrame) -> None:
    """Join the plays again that share a play id with one that matches a new song, and replace their fact rows."""
    keys = new_songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
    numbered = star.plays(events).withColumn("playid", play_id(F.col("sessionId"), second_floor(F.col("ts"))))
    changed = write_table(numbered.join(keys, keys.columns, "left_semi").select("playid").distinct(), fresh_dir(spark, "changed_plays"))
    again, _ = not_null(star.songplays_hourly(numbered.join(changed, "playid", "left_semi"), songs), REQUIRED["songplays"])
    part = F.col(RUN_DATE).eqNullSafe(F.lit(run_date).cast("date"))
    same = spark.table(f"{database}.songplays").where(part).drop(RUN_DATE).join(changed, "playid", "left_anti").select(*again.columns)
    # Stored first, as a table cannot be read while it is replaced.
    replace_partition(write_table(same.unionByName(again), fresh_dir(spark, "refreshed_plays")), database, run_date)


def rebuild_time_table(spark: SparkSession, database: str) -> None:
    """Replace the time table with one row per row of the whole fact table."""
    load_checked(star.time_hourly(star_table(spark, database, "songplays")), database, "time", replace=True)


def completed_dates(spark: SparkSession, database: str) -> set[dt.date]:
    return {r[0] for r in spark.table(f"{database}.run_progress").collect()}


def run_backfill(spark: SparkSession, lines: DataFrame, database: str, location: str,
                 first: dt.date, last: dt.date) -> DataFrame:
    """Run every date from ``first`` to ``last`` in order, skipping dates already completed.

    A failed check stops the catch-up with an error naming the date; tables
    keep what the earlier runs left.
    """
    create_star_tables(spark, database, location)
    done = completed_dates(spark, database)
    # Song files and log lines are parsed once; each date stages its own slice of the parsed log.
    stage_songs(spark, lines, database)
    parsed_path = f"{location.rstrip('/')}/_parsed_log_lines"
    landing.stage_log_lines(lines).write.mode("overwrite").parquet(parsed_path)
    parsed_logs = spark.read.parquet(parsed_path)
    append_rows(landing.rejected(parsed_logs), f"{database}.staging_rejects")
    day = first
    refresh_songs = True
    while day <= last:
        if day not in done:
            try:
                _run_date(spark, lines, database, day, replace_date=True, refresh_songs=refresh_songs,
                          rebuild_time=False, parsed_logs=parsed_logs)
            except DataQualityError as exc:
                rebuild_time_table(spark, database)
                raise DataQualityError(f"run for {day.isoformat()} failed: {exc}") from exc
            refresh_songs = False
            append_rows(spark.range(1).coalesce(1).select(F.lit(day).alias(RUN_DATE)), f"{database}.run_progress")
            log.info("completed run for %s", day)
        day += dt.timedelta(days=1)
    rebuild_time_table(spark, database)
    return row_counts(spark, [(n, star_table(spark, database, n)) for n in STAR_TABLES])
