"""Named load jobs, table-management steps, staging loads and source listings.

Each function takes ``(spark, data_dir)``.  Jobs write to a fresh folder (and,
for catalogue tables, a fresh database) under the session's shared folder and
return a small report of what they wrote, or the written table itself.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.keys import add_offsets, rank_in_buckets
from tunestar.functions.timeparts import minute_key, second_floor
from tunestar.operators import star
from tunestar.operators.quality import DataQualityError, check_non_empty, held_by_some, null_counts, orphan_keys, row_counts
from tunestar.plans import fundload, hourly, lake, warehouse
from tunestar.plans.erase import erasure_report
from tunestar.plans.sinks import (append_numbered, append_rows, create_table, ensure_database, replace_rows, write_clustered, write_parquet,
                                  write_partitioned, write_table)
from tunestar.queries import star as star_queries
from tunestar.schemas import SONGS_PARTITIONED, STAGED_EVENTS
from tunestar.session import SMALL_METHODS, fresh_dir, settings
from tunestar.sources import landing, profile
from tunestar.sources.tables import PROJECT_TABLES, read_table

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- jobs

def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.run_warehouse(spark, _lines(spark, data_dir), _database("warehouse"),
                                   fresh_dir(spark, "warehouse"))


def lake_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.run_lake(spark, _lines(spark, data_dir), fresh_dir(spark, "lake"))


def lake_refresh(spark: SparkSession, data_dir: str, arrived: dt.date = dt.date(2018, 12, 1)) -> DataFrame:
    """Rows of the lake tables with the log files dated before ``arrived``, and after the others were added."""
    lines, out = _lines(spark, data_dir), fresh_dir(spark, "lake_refresh")
    file_date = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    lake.start_lake(spark, lines, out)
    lake.add_log_files(spark, lines.where(file_date < arrived.isoformat()), out)
    counts = []
    for column in ("rows_before", "rows_after"):
        tables = [(name, lake.read_lake(spark, out, name)) for name in lake.PARTITIONS]
        # Counted now: the files of later loads are not part of this listing.
        counts.append(write_table(row_counts(spark, tables).withColumnRenamed("row_count", column), f"{out}/_counts/{column}"))
        lake.add_log_files(spark, lines, out)
    return counts[0].join(counts[1], "table_name")


def hourly_star_run(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2018, 11, 15)) -> DataFrame:
    return hourly.run_hourly(spark, _lines(spark, data_dir), _database("hourly"), fresh_dir(spark, "hourly"),
                             run_date)


def hourly_star_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.run_backfill(spark, _lines(spark, data_dir), _database("backfill"), fresh_dir(spark, "backfill"),
                               dt.date(2018, 11, 1), dt.date(2018, 12, 31))


def fact_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the hourly tables when everything is loaded, after the fact is reset, and after it is loaded again."""
    lines, database, location = _lines(spark, data_dir), _database("reload"), fresh_dir(spark, "reload")
    names = ["staging_events", "staging_songs", *hourly.STAR_TABLES]
    counts = []
    for stage in (lambda: hourly.run_hourly(spark, lines, database, location, None),
                  lambda: hourly.reset_fact(spark, database, location), lambda: hourly.reload_fact(spark, lines, database)):
        stage()
        counts.append([r.row_count for r in row_counts(spark, [(n, spark.table(f"{database}.{n}")) for n in names]).collect()])
    return spark.createDataFrame([*zip(names, *counts)], "table_name string, loaded bigint, after_reset bigint, reloaded bigint")


def catalogue_refresh(spark: SparkSession, data_dir: str, first_files: str = "^song_data/[A-M]") -> DataFrame:
    """Song plays a day, and those with a song, before and after the song files arrived that are not in ``first_files``."""
    lines, database, out = _lines(spark, data_dir), _database("catalogue"), fresh_dir(spark, "catalogue")
    early = ~F.col("path").startswith(landing.SONG_PREFIX) | F.col("path").rlike(first_files)
    hourly.run_hourly(spark, lines.where(early), database, out, None)
    days = []
    for when in ("before", "after"):
        plays = hourly.star_table(spark, database, "songplays").groupBy(F.to_date("start_time").alias("date"))
        # Counted now, as the refresh replaces the table's files.
        days.append(write_table(plays.agg(F.count("*").alias(f"rows_{when}"), F.count("songid").alias(f"matched_{when}")), f"{out}/_days/{when}"))
        if when == "before":
            hourly.refresh_catalogue(spark, lines, database)
    return days[0].join(days[1], "date")


def fund_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return fundload.run_fund_load(spark, read_table(spark, data_dir, "fund_filings"), fresh_dir(spark, "funds"))


def register_fund_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four fund tables, register them by name and report what the names show."""
    out = fresh_dir(spark, "funds")
    fundload.run_fund_load(spark, read_table(spark, data_dir, "fund_filings"), out)
    database = _database("funds")
    ensure_database(spark, database, f"{out}/_catalog")
    parts = []
    for name in fundload.TABLES:
        table = fundload.register_dataset(spark, database, name, f"{out}/{name}")
        parts.append(spark.table(table).agg(F.countDistinct("year").cast("int").alias("years"),
                                            F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "years", "row_count"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def fund_year_range(spark: SparkSession, data_dir: str, first: int = 2014, last: int = 2016) -> DataFrame:
    """Holdings of the years first..last, read from the year-partitioned holdings folder."""
    out = fresh_dir(spark, "funds")
    fundload.run_fund_load(spark, read_table(spark, data_dir, "fund_filings"), out)
    return fundload.holdings_for_years(spark, f"{out}/holdings", first, last)


def fund_csv_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings CSV files compacted into one typed table partitioned by year."""
    out = fresh_dir(spark, "csv_holdings")
    parsed = landing.parse_holdings_csv(_lines(spark, data_dir))
    write_parquet(landing.rejected(parsed), f"{out}/rejects")
    good = landing.loaded(parsed)
    write_partitioned(good, f"{out}/holdings", ["year"])
    return spark.read.schema(good.schema).parquet(f"{out}/holdings").select(*good.columns)


# ---------------------------------------------------------------- checks

def tables_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input table, failing on the first that is empty or cannot be read."""
    tables = []
    for name in PROJECT_TABLES:
        try:
            tables.append((name, read_table(spark, data_dir, name)))
        except Exception as exc:
            check_non_empty(spark, tables)  # an empty table before this one is named first
            raise DataQualityError(f"Data quality check failed: {name} could not be read ({exc})") from exc
    return check_non_empty(spark, tables)


def _lake_plays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lake fact with one song for each title, and all lake songs.

    The whole fact pairs each play with every song of its title, which grows with the square of the tables.
    """
    songs = star.songs_lake(read_table(spark, data_dir, "song_catalog"))
    return star.songplays_lake(read_table(spark, data_dir, "play_log"), songs.dropDuplicates(["title"])), songs


def _lake_keys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Keys of the lake fact's rows, as (plays, artists), with the number of rows that hold them in ``copies``."""
    plays, songs = _lake_plays(spark, data_dir)
    songs = songs.withColumnRenamed("title", "song")
    artists = plays.groupBy("song").agg(F.count("*").alias("plays")).join(songs.groupBy("song", "artist_id").agg(F.count("*").alias("songs")), "song")
    return (plays.join(songs.groupBy("song").agg(F.count("*").alias("copies")), "song").select("ts", "user_id", "copies"),
            artists.select("artist_id", (F.col("plays") * F.col("songs")).alias("copies")))


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the three star schemas whose keys are missing or in no dimension."""
    q = star_queries
    hourly_fact = write_table(q.songplays_hourly(spark, data_dir), fresh_dir(spark, "hourly_fact"))
    dimensions = {
        "users_warehouse": (q.users_warehouse(spark, data_dir), "user_id"), "songs_warehouse": (q.songs_warehouse(spark, data_dir), "song_id"),
        "artists_warehouse": (q.artists_warehouse(spark, data_dir), "artist_id"), "time_warehouse": (q.time_warehouse(spark, data_dir), "start_time"),
        "users_hourly": (dimension_refresh(spark, data_dir), "userid"), "songs_hourly": (q.songs_hourly(spark, data_dir), "songid"),
        "artists_hourly": (q.artists_hourly(spark, data_dir), "artistid"), "time_hourly": (star.time_hourly(hourly_fact), "start_time"),
        "users_lake": (star.users_lake(read_table(spark, data_dir, "play_log")), "user_id"),
        "artists_lake": (star.artists_lake(read_table(spark, data_dir, "song_catalog")), "artist_id"),
        "time_lake": (star.time_lake(read_table(spark, data_dir, "play_log")), "start_time"),
    }
    keys = {"warehouse": {"start_time": "time", "user_id": "users", "song_id": "songs", "artist_id": "artists"},
            "hourly": {"start_time": "time", "userid": "users", "songid": "songs", "artistid": "artists"}}
    facts = {"warehouse": q.songplays_warehouse(spark, data_dir), "hourly": hourly_fact}
    lake_plays, lake_artists = _lake_keys(spark, data_dir)
    return orphan_keys({f"songplays_{kind}": (df, {column: f"{name}_{kind}" for column, name in keys[kind].items()})
                        for kind, df in facts.items()}, dimensions,
                       [("songplays_lake", lake_plays, {"ts": "time_lake", "user_id": "users_lake"}),
                        ("songplays_lake", lake_artists, {"artist_id": "artists_lake"})])


def fact_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments of a session that one or two of the three song-play facts hold, and which ones."""
    q = star_queries
    hourly_fact = q.songplays_hourly(spark, data_dir).where("songid IS NOT NULL")
    facts = {"in_warehouse": (q.songplays_warehouse(spark, data_dir), "session_id", "start_time"),
             "in_lake": (_lake_plays(spark, data_dir)[0], "session_id", "ts"), "in_hourly": (hourly_fact, "sessionid", "start_time")}
    return held_by_some({name: df.select(F.col(session).alias("session_id"), second_floor(F.col(time)).alias("start_time"))
                         for name, (df, session, time) in facts.items()})


def required_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the hourly tables' required columns; tables without NULLs are written."""
    ev, so = star_queries.hourly_inputs(spark, data_dir)
    fact = star.songplays_hourly(ev, so)
    tables = {"songplays": fact, "users": star.users_hourly(ev), "songs": star.songs_hourly(so),
              "artists": star.artists_hourly(so), "time": star.time_hourly(fact)}
    out, report = fresh_dir(spark, "checked"), []
    for name, df in tables.items():
        df.persist()    # built once for the check and the write
        counts = null_counts(name, df, hourly.REQUIRED[name])
        report += counts.collect()
        if not any(r.rejected for r in report if r.table_name == name):
            write_parquet(df, f"{out}/{name}")
        if name != "songplays":    # time is built from it
            df.unpersist()
    fact.unpersist()
    return spark.createDataFrame(report, counts.schema)


# ---------------------------------------------------------------- table management

def songs_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lake songs by (year, artist_id) and list the rows each partition holds."""
    return read_songs_partitioned(spark, data_dir).groupBy("year", "artist_id").agg(F.count(F.lit(1)).alias("rows"))


def read_songs_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake songs written by (year, artist_id), read back with declared types."""
    songs = star.songs_lake(read_table(spark, data_dir, "song_catalog"))
    return write_table(songs, fresh_dir(spark, "songs"), ["year", "artist_id"]).select(*SONGS_PARTITIONED.names)


def _hourly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_queries.songplays_hourly(spark, data_dir)


def fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """November plays appended once, December plays appended twice (a replayed batch)."""
    # Written once, as all three batches are cut from it.
    with settings(spark, SMALL_METHODS):
        fact = write_table(_hourly_fact(spark, data_dir), fresh_dir(spark, "fact_to_append"))
    database = _database("facts")
    ensure_database(spark, database, fresh_dir(spark, "facts"))
    create_table(spark, database, "songplays", fact.schema)
    cut = F.expr("TIMESTAMP_NTZ'2018-12-01 00:00:00'")
    nov, dec = fact.where(F.col("start_time") < cut), fact.where(F.col("start_time") >= cut)
    for batch in (nov, dec, dec):
        append_rows(batch, f"{database}.songplays")
    return spark.table(f"{database}.songplays")


def insert_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse fact filled by two inserts that name eight columns, in two orders; the table numbers the rows."""
    fact = star_queries.songplays_warehouse(spark, data_dir)
    database = _database("numbered")
    ensure_database(spark, database, fresh_dir(spark, "numbered"))
    create_table(spark, database, "songplays", fact.schema)
    # Written once, as both batches are cut from it.
    rows = write_table(fact.drop("songplay_id"), fresh_dir(spark, "numbered_fact"))
    early = F.coalesce(F.col("start_time") < F.expr("TIMESTAMP_NTZ'2018-12-01 00:00:00'"), F.lit(False))
    for batch, columns in ((rows.where(early), rows.columns), (rows.where(~early), rows.columns[::-1])):
        append_numbered(batch.select(*columns), f"{database}.songplays", columns, "songplay_id")
    return spark.table(f"{database}.songplays")


def erase_users(spark: SparkSession, data_dir: str, user_ids: tuple[str, ...] = ("8",)) -> DataFrame:
    """Rows that go and stay when users are erased from the stored log and the lake tables built from it.

    The log is stored by a hash of the user, so an erasure reads and rewrites only a few of its folders.
    """
    log, songs = read_table(spark, data_dir, "play_log"), star.songs_lake(read_table(spark, data_dir, "song_catalog"))
    tables = [("log", log.withColumn("bucket", F.pmod(F.hash("userId"), F.lit(64))), ["bucket"], "userId"),
              ("users", star.users_lake(log), [], "user_id"),
              ("songplays", star.songplays_lake(log, songs), ["year", "month"], "user_id")]
    out = fresh_dir(spark, "erasure")
    stored = [(name, write_table(df, f"{out}/{name}", by, gather=name != "songplays"), f"{out}/{name}", by, column) for name, df, by, column in tables]
    return erasure_report(spark, stored, list(user_ids))


def dimension_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users refreshed from November plays, then replaced by December plays' users."""
    ev = star_queries.hourly_inputs(spark, data_dir)[0]
    database = _database("dims")
    ensure_database(spark, database, fresh_dir(spark, "dims"))
    users = star.users_hourly(ev)
    create_table(spark, database, "users", users.schema)
    cut = F.expr("TIMESTAMP_NTZ'2018-12-01 00:00:00'")
    replace_rows(star.users_hourly(ev.where(F.col("ts") < cut)), f"{database}.users")
    replace_rows(star.users_hourly(ev.where(F.col("ts") >= cut)), f"{database}.users")
    return spark.table(f"{database}.users")


def clustered_star_layout(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Warehouse tables stored bucketed on their distribution key and sorted on their sort key.

    Without a number there are as many buckets as the session has shuffle partitions, so joins on them need no shuffle.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ev, so = star_queries.warehouse_inputs(spark, data_dir)
    database = _database("clustered")
    ensure_database(spark, database, fresh_dir(spark, "clustered"))
    layouts = {
        "songplays": (star.songplays_warehouse(ev, so), None, "songplay_id"),
        "users": (star.users_warehouse(ev), "user_id", None),
        "songs": (star.songs_warehouse(so), "artist_id", None),
        "artists": (star.artists_warehouse(so), "artist_id", None),
        "time": (star.time_warehouse(ev), "start_time", "start_time"),
    }
    for name, (df, dist, sort) in layouts.items():
        write_clustered(df, f"{database}.{name}", buckets, dist, sort)
    return row_counts(spark, [(n, spark.table(f"{database}.{n}")) for n in layouts])


def dense_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse fact numbered 0, 1, 2, ... in a fixed total order, computed in parallel.

    Matches are dealt by the minute once; repeats are dropped and rows ranked where they lie then.
    """
    matches = star.matches_warehouse(*star_queries.warehouse_inputs(spark, data_dir))
    order = [F.col(c).asc_nulls_first() for c in
             ("start_time", "user_id", "session_id", "song_id", "artist_id", "level", "location", "user_agent")]
    # Rows without a time come first and are ordered by user, so they are dealt by user, below all minutes.
    by_user = F.coalesce(F.col("user_id").cast("bigint"), F.lit(-(1 << 32))) - (1 << 40)
    dealt = matches.withColumn("_bucket", F.coalesce(minute_key(F.col("start_time")), by_user)).repartition("_bucket")
    ranked = write_table(rank_in_buckets(dealt.distinct(), order), fresh_dir(spark, "ranked_fact"))
    return add_offsets(ranked, "songplay_id").select("songplay_id", *matches.columns)


# ---------------------------------------------------------------- staging and sources

def _staged(spark: SparkSession, parsed: DataFrame, name: str) -> DataFrame:
    """Write the rows that load and the lines that do not to folders of their own; return the former."""
    out = fresh_dir(spark, "staging")
    parsed.persist()
    write_parquet(landing.rejected(parsed), f"{out}/rejects")
    staged = write_table(landing.loaded(parsed), f"{out}/staging_{name}")
    parsed.unpersist()
    return staged


def stage_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events staged from every log line; rejected lines written aside."""
    return _staged(spark, landing.stage_log_lines(_lines(spark, data_dir)), "events")


def stage_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed songs staged from every song file; rejected files written aside."""
    return _staged(spark, landing.stage_song_files(_lines(spark, data_dir)), "songs")


def stage_log_lines_by_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events staged through an ordered JSON path list, one path per column."""
    lines = landing.under(_lines(spark, data_dir), landing.LOG_PREFIX)
    return _staged(spark, landing.parse_json_paths(lines, landing.default_json_paths(STAGED_EVENTS), STAGED_EVENTS), "events")


def stage_log_slice(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2018, 11, 15)) -> DataFrame:
    """Typed events of one run date's log files only."""
    return landing.loaded(landing.stage_log_lines(landing.log_slice(_lines(spark, data_dir), run_date)))


def source_manifest(spark: SparkSession, data_dir: str, prefix: str = "log_data/2018/11/") -> DataFrame:
    return profile.source_manifest(_lines(spark, data_dir), prefix)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.source_profile(_lines(spark, data_dir))
