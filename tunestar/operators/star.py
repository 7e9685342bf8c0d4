"""Star-schema builders: one song-play fact and four dimensions, in three flavours.

* warehouse: staged text, every log row joined on title and artist name, rows
  de-duplicated, generated ids;
* lake: rows as read, plays joined on title alone, repeats kept, partitioned output;
* hourly: staged text and whole-number measures, every play left-joined on
  title, artist and length, hashed play ids, no de-duplication.

All builders are pure DataFrame functions; joins are left to the optimizer
(adaptive execution broadcasts a small catalogue side at run time and splits
skewed keys), and de-duplication is a hash aggregate with map-side partial
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.keys import play_id, unique_id
from tunestar.functions.timeparts import (calendar_parts, epoch_ms_to_ntz, second_floor,
                                          weekday_sunday_one, weekday_sunday_zero)

PLAY_PAGE = "NextSong"
TITLE_PARTS = 16


def plays(events: DataFrame) -> DataFrame:
    """Rows that record a song play; a NULL page is not a play."""
    return events.where(F.col("page") == PLAY_PAGE)


# ---------------------------------------------------------------- warehouse

def matches_warehouse(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Staged events and songs: every log row (no page filter) paired with each catalogue
    record of equal title and artist name; time cut to seconds; repeats kept."""
    ev = events.select(
        second_floor(F.col("ts")).alias("start_time"), F.col("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        "song", "artist")
    catalogue = songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    joined = ev.join(catalogue, (ev.song == catalogue.title) & (ev.artist == catalogue.artist_name))
    return joined.select("start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                         "location", "user_agent")


def songplays_warehouse(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact: the distinct matches of log rows and catalogue records, each with a unique ``songplay_id``."""
    rows = matches_warehouse(events, songs).distinct()
    return rows.select(unique_id().alias("songplay_id"), *rows.columns)


def users_warehouse(events: DataFrame) -> DataFrame:
    """Distinct user attributes of all log rows with a user id, level included."""
    return (events.where(F.col("userId").isNotNull())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def songs_warehouse(songs: DataFrame) -> DataFrame:
    """Distinct song records with a song id."""
    return (songs.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration").distinct())


def artists_warehouse(songs: DataFrame) -> DataFrame:
    """Distinct artist attributes of records with an artist id."""
    return (songs.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def time_warehouse(events: DataFrame) -> DataFrame:
    """Each distinct event time of all log rows, in milliseconds, with calendar parts
    (weekday Sunday = 0)."""
    ts = F.col("start_time")
    return (events.where(F.col("ts").isNotNull()).select(F.col("ts").alias("start_time")).distinct()
            .select(ts, *calendar_parts(ts, weekday_sunday_zero(ts))))


# ---------------------------------------------------------------- lake

def songs_lake(catalog: DataFrame) -> DataFrame:
    """Every record with a song id, repeats kept."""
    return (catalog.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration"))


def artists_lake(catalog: DataFrame) -> DataFrame:
    """One row per record with an artist id, renamed, not de-duplicated."""
    return (catalog.where(F.col("artist_id").isNotNull())
            .select("artist_id", F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude")))


def users_lake(log: DataFrame) -> DataFrame:
    """Distinct user attributes of plays whose user id is not NULL ('' is kept)."""
    return (plays(log).where(F.col("userId").isNotNull())
            .select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def time_lake(log: DataFrame) -> DataFrame:
    """Distinct play times (milliseconds) with calendar parts, weekday Sunday = 1."""
    ts = F.col("start_time")
    return (plays(log).where(F.col("ts").isNotNull()).select("ts").distinct()
            .select(epoch_ms_to_ntz(F.col("ts")).alias("start_time"))
            .select(ts, *calendar_parts(ts, weekday_sunday_one(ts))))


def songplays_lake(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays with a time joined to the lake songs table on title alone.

    Repeats on either side multiply rows; unmatched plays are dropped.  ``songs``
    is the lake songs table (as built, or read back from its folder).  The plays of
    a title are dealt to several parts, each of which meets all its songs, so a title
    that many songs share does not fill one task.
    """
    p = plays(log).where(F.col("ts").isNotNull()).select(
        F.col("song"), epoch_ms_to_ntz(F.col("ts")).alias("ts"), F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    p = p.withColumn("part", F.pmod(F.hash("ts", "user_id", "session_id"), F.lit(TITLE_PARTS)))
    s = songs.select(F.col("title").alias("song"), "artist_id", F.explode(F.sequence(F.lit(0), F.lit(TITLE_PARTS - 1))).alias("part"))
    # The parts of the date are taken for each play, not for each of its songs.
    p = p.select("*", F.year("ts").cast("int").alias("year"), F.month("ts").cast("int").alias("month"), F.dayofmonth("ts").cast("int").alias("day"))
    return p.join(s, ["song", "part"]).select("song", "artist_id", "ts", "year", "month", "day", "user_id", "session_id", "location",
                                              "user_agent", unique_id().alias("id"))


# ---------------------------------------------------------------- hourly

def songplays_hourly(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every staged play left-joined to staged songs on title, artist and whole-second
    length; time cut to seconds; hashed play id; no de-duplication."""
    p = plays(events).select(
        second_floor(F.col("ts")).alias("start_time"), F.col("userId").alias("userid"), "level",
        F.col("sessionId").alias("sessionid"), "location", F.col("userAgent").alias("user_agent"),
        "song", "artist", "length")
    s = songs.select("title", "artist_name", "duration", F.col("song_id").alias("songid"),
                     F.col("artist_id").alias("artistid"))
    cond = (p.song == s.title) & (p.artist == s.artist_name) & (p.length == s.duration)
    joined = p.join(s, cond, "left")
    return joined.select(
        play_id(F.col("sessionid"), F.col("start_time")).alias("playid"), "start_time", "userid",
        "level", "songid", "artistid", "sessionid", "location", "user_agent")


def users_hourly(events: DataFrame) -> DataFrame:
    """Distinct user attributes of staged plays, NULL user ids included."""
    return (plays(events)
            .select(F.col("userId").alias("userid"), F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"), "gender", "level")
            .distinct())


def songs_hourly(songs: DataFrame) -> DataFrame:
    """Distinct staged song records (whole-second durations), NULL ids included."""
    return songs.select(F.col("song_id").alias("songid"), "title", F.col("artist_id").alias("artistid"),
                        "year", "duration").distinct()


def artists_hourly(songs: DataFrame) -> DataFrame:
    """Distinct staged artist attributes (whole-degree coordinates), NULL ids included."""
    return songs.select(F.col("artist_id").alias("artistid"), F.col("artist_name").alias("name"),
                        F.col("artist_location").alias("location"),
                        F.col("artist_latitude").alias("latitude"),
                        F.col("artist_longitude").alias("longitude")).distinct()


def time_hourly(songplays: DataFrame) -> DataFrame:
    """One row per loaded fact row with a time; month and weekday (Sunday = '0') as text."""
    ts = F.col("start_time")
    return songplays.where(ts.isNotNull()).select(
        ts, F.hour(ts).cast("int").alias("hour"), F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"), F.month(ts).cast("string").alias("month"),
        F.year(ts).cast("int").alias("year"), weekday_sunday_zero(ts).cast("string").alias("weekday"))
