"""Listening reports over the activity log: charts, activity, sessions, users, locations.

The log is taken as is: repeated rows count each time.  Every report
aggregates first (hash aggregation with map-side partial results) and ranks or
joins only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.text import trim_ws
from tunestar.functions.timeparts import epoch_ms_to_date, epoch_ms_to_ntz, weekday_sunday_zero, year_month
from tunestar.operators.star import plays
from tunestar.session import tasks_for


def known_user(c=None):
    """The user id when it is not empty, else NULL (guests and logged-out rows have '')."""
    c = F.col("userId") if c is None else c
    return F.when(c != "", c)


def top_songs(log: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (song, artist) pairs, ties by song then artist; with listeners."""
    counts = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
              .groupBy("song", "artist")
              .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(known_user()).alias("listeners")))
    top = counts.orderBy(F.desc("plays"), "song", "artist").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("plays"), "song", "artist")))
    return ranked.select(F.col("rank").cast("int"), "song", "artist", "plays", "listeners")


def top_artists_monthly(log: DataFrame, k: int = 5) -> DataFrame:
    """Top k artists by plays in each calendar month, ties by artist."""
    p = plays(log).where(F.col("artist").isNotNull() & F.col("ts").isNotNull())
    counts = (p.groupBy(year_month(epoch_ms_to_ntz(F.col("ts"))).alias("month"), "artist")
              .agg(F.count(F.lit(1)).alias("plays")))
    w = Window.partitionBy("month").orderBy(F.desc("plays"), "artist")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "artist", "plays"))


def plays_by_hour_weekday(log: DataFrame) -> DataFrame:
    """Plays per (weekday Sunday = 0, hour) and their share of all timed plays."""
    ts = epoch_ms_to_ntz(F.col("ts"))
    counts = (plays(log).where(F.col("ts").isNotNull())
              .groupBy(weekday_sunday_zero(ts).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour"))
              .agg(F.count(F.lit(1)).alias("plays")))
    # At most 168 aggregated rows, so one window over all of them is cheap.
    total = F.sum("plays").over(Window.partitionBy())
    return counts.select("weekday", "hour", "plays", (F.col("plays") / total).cast("double").alias("share"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC date: active users (any page), playing users, plays and paid plays."""
    is_play = F.col("page") == "NextSong"
    return (log.where(F.col("ts").isNotNull())
            .groupBy(epoch_ms_to_date(F.col("ts")).alias("date"))
            .agg(F.countDistinct(known_user()).alias("active_users"),
                 F.countDistinct(F.when(is_play, known_user())).alias("playing_users"),
                 F.count(F.when(is_play, 1)).alias("plays"),
                 F.count(F.when(is_play & (F.col("level") == "paid"), 1)).alias("paid_plays")))


def session_summary(log: DataFrame) -> DataFrame:
    """Per session: its user, first and last time, rows, plays and seconds played."""
    is_play = F.col("page") == "NextSong"
    return (log.groupBy(F.col("sessionId").alias("session_id"))
            .agg(F.max(known_user()).cast("int").alias("user_id"),
                 F.min("ts").alias("_start"), F.max("ts").alias("_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.count(F.when(is_play, 1)).alias("plays"),
                 F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("play_seconds"))
            .select("session_id", "user_id", epoch_ms_to_ntz(F.col("_start")).alias("start_time"),
                    epoch_ms_to_ntz(F.col("_end")).alias("end_time"), "events", "plays", "play_seconds"))


def user_listening_time(log: DataFrame) -> DataFrame:
    """Per known user with plays: plays, seconds, distinct songs, first and last play."""
    p = plays(log).where(known_user().isNotNull())
    pair = F.when(F.col("song").isNotNull(), F.struct("song", "artist"))
    return (p.groupBy(F.col("userId").cast("int").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum("length"), F.lit(0.0)).alias("play_seconds"),
                 F.countDistinct(pair).alias("songs"),
                 F.min("ts").alias("_first"), F.max("ts").alias("_last"))
            .select("user_id", "plays", "play_seconds", "songs",
                    epoch_ms_to_ntz(F.col("_first")).alias("first_play"),
                    epoch_ms_to_ntz(F.col("_last")).alias("last_play")))


def repeat_listens(log: DataFrame) -> DataFrame:
    """(user, song, artist) played at least twice, with plays and last play time."""
    p = plays(log).where(known_user().isNotNull() & F.col("song").isNotNull() & F.col("artist").isNotNull())
    return (p.groupBy(F.col("userId").cast("int").alias("user_id"), "song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"), F.max("ts").alias("_last"))
            .where(F.col("plays") >= 2)
            .select("user_id", "song", "artist", "plays", epoch_ms_to_ntz(F.col("_last")).alias("last_play")))


def location_plays(log: DataFrame) -> DataFrame:
    """Plays and listeners per trimmed user location; empty or blank forms the NULL group."""
    loc = trim_ws(F.col("location"))
    return (plays(log).groupBy(F.when(loc != "", loc).alias("location"))
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(known_user()).alias("listeners")))


def song_rank_monthly(log: DataFrame) -> DataFrame:
    """Every played (song, artist) per month with its dense rank by plays.

    A dense rank is one plus the number of distinct higher play counts in the
    month.  The distinct counts of a month are few (their sum cannot exceed
    the month's plays), so they are ranked on their own and joined back on
    (month, plays): no window has to hold all songs of a month.
    """
    p = plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("ts").isNotNull())
    counts = (p.groupBy(year_month(epoch_ms_to_ntz(F.col("ts"))).alias("month"), "song", "artist")
              .agg(F.count(F.lit(1)).alias("plays")))
    levels = counts.select("month", "plays").distinct()
    ranks = levels.withColumn("rank", F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("plays"))))
    return (counts.join(ranks, ["month", "plays"])
            .select("month", "song", "artist", "plays", F.col("rank").cast("int")))


def plays_by_release_year(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and distinct songs per release year of the catalogue records the plays match.

    Plays are first counted per (song, artist), so the join pairs aggregated
    rows with the distinct catalogue records rather than raw log rows.
    """
    pc = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
          .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n")))
    records = catalog.where(F.col("song_id").isNotNull()).distinct()
    joined = pc.join(records, (pc.song == records.title) & (pc.artist == records.artist_name))
    return (joined.groupBy("year")
            .agg(F.sum("n").alias("plays"), F.countDistinct("song_id").alias("songs")))


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist) pairs played but absent from the catalogue, with plays, listeners and
    whether the title alone is known.  The number of tasks that count them follows the size of the log."""
    pc = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
          .select("song", "artist", "userId").repartition(tasks_for(log), "song", "artist")
          .groupBy("song", "artist")
          .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(known_user()).alias("listeners")))
    pairs = catalog.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    missing = pc.join(pairs, ["song", "artist"], "left_anti")
    titles = catalog.select(F.col("title").alias("song")).where(F.col("song").isNotNull()).distinct() \
        .withColumn("title_known", F.lit(True))
    return (missing.join(titles, "song", "left")
            .select("song", "artist", "plays", "listeners",
                    F.coalesce(F.col("title_known"), F.lit(False)).alias("title_known")))


def level_change_users(log: DataFrame) -> DataFrame:
    """Users seen with both levels: level switches, first paid time and last level.

    Rows are ordered by (ts, itemInSession, level), free before paid; rows equal
    on all three count once.  To keep a very active user from landing in one
    task, switches are counted inside (user, day) slices in parallel, then the
    slices are chained: a switch also happens where a slice's first level differs
    from the previous slice's last level.
    """
    rows = (log.where(known_user().isNotNull() & F.col("ts").isNotNull())
            .select(F.col("userId").cast("int").alias("user_id"), "ts", "itemInSession", "level")
            .distinct()
            .withColumn("day", F.floor(F.col("ts") / F.lit(86_400_000))))
    order = F.struct("ts", "itemInSession", "level")
    inner = Window.partitionBy("user_id", "day").orderBy("ts", "itemInSession", "level")
    marked = rows.withColumn("changed", (F.col("level") != F.lag("level").over(inner)).cast("int"))
    slices = (marked.groupBy("user_id", "day")
              .agg(F.coalesce(F.sum("changed"), F.lit(0)).alias("inner"),
                   F.min_by("level", order).alias("first_level"),
                   F.max_by("level", order).alias("last_level"),
                   F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("first_paid"),
                   F.min("level").alias("lo"), F.max("level").alias("hi")))
    chain = Window.partitionBy("user_id").orderBy("day")
    linked = slices.withColumn(
        "boundary", (F.col("first_level") != F.lag("last_level").over(chain)).cast("int"))
    users = (linked.groupBy("user_id")
             .agg((F.sum("inner") + F.coalesce(F.sum("boundary"), F.lit(0))).cast("bigint").alias("switches"),
                  F.min("first_paid").alias("_first_paid"),
                  F.max_by("last_level", F.col("day")).alias("last_level"),
                  F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    return (users.where(F.col("lo") != F.col("hi"))
            .select("user_id", "switches", epoch_ms_to_ntz(F.col("_first_paid")).alias("first_paid"),
                    "last_level"))


def artist_listeners_monthly(log: DataFrame) -> DataFrame:
    """Per (month, artist): plays, distinct listeners, and the listeners of the calendar
    month before (NULL when the artist had no plays then).

    The previous month is found by an equi-join of the monthly table with itself
    shifted one month, so no window has to hold an artist's whole history.
    """
    ts = epoch_ms_to_ntz(F.col("ts"))
    p = plays(log).where(F.col("artist").isNotNull() & F.col("ts").isNotNull())
    monthly = (p.groupBy(F.trunc(F.to_date(ts), "month").alias("m"), "artist")
               .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct(known_user()).alias("listeners")))
    before = monthly.select(F.add_months("m", 1).alias("m"), "artist", F.col("listeners").alias("prev_listeners"))
    return (monthly.join(before, ["m", "artist"], "left")
            .select(F.format_string("%04d-%02d", F.year("m"), F.month("m")).alias("month"), "artist", "plays",
                    "listeners", "prev_listeners"))


def cancelled_users(log: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation: when they first did, their plays before it,
    and the level of their last row before it."""
    known = log.where(known_user().isNotNull() & F.col("ts").isNotNull())
    cancelled = (known.where(F.col("page") == "Cancellation Confirmation")
                 .groupBy("userId").agg(F.min("ts").alias("cancel_ts")))
    before = known.join(cancelled, "userId").where(F.col("ts") < F.col("cancel_ts"))
    stats = before.groupBy("userId").agg(
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays_before"),
        F.max_by("level", F.struct("ts", "itemInSession", "level")).alias("last_level"))
    return (cancelled.join(stats, "userId", "left")
            .select(F.col("userId").cast("int").alias("user_id"), epoch_ms_to_ntz(F.col("cancel_ts")).alias("cancelled_at"),
                    F.coalesce(F.col("plays_before"), F.lit(0)).alias("plays_before"), "last_level"))


def session_funnel(log: DataFrame) -> DataFrame:
    """Per UTC date of a session's first row: sessions, and how many reached a play, the
    upgrade page and a submitted upgrade, for conversion tracking.

    Each session is reduced to one row of flags first (map-side combined), so
    the daily counts add up small rows.
    """
    page = F.col("page")
    per_session = (log.where(F.col("ts").isNotNull()).groupBy("sessionId")
                   .agg(F.min("ts").alias("first_ts"),
                        F.max((page == "NextSong").cast("int")).alias("played"),
                        F.max((page == "Upgrade").cast("int")).alias("upgrade_page"),
                        F.max((page == "Submit Upgrade").cast("int")).alias("upgraded")))
    return (per_session.groupBy(epoch_ms_to_date(F.col("first_ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("played") == 1).alias("with_play"),
                 F.count_if(F.col("upgrade_page") == 1).alias("with_upgrade_page"),
                 F.count_if(F.col("upgraded") == 1).alias("with_upgrade")))
