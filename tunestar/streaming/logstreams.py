"""Incremental versions of the log jobs with Structured Streaming.

Sources may deliver rows in any order and in batches of any size, and rows can
be days late; no row is ever dropped as late, so no query relies on a
watermark for correctness.  Every query keeps its progress in a checkpoint
folder, so a restart neither loses nor repeats input.

Outputs are exactly once: append-only results go to Spark's file sink, whose
commit log makes a replayed batch invisible; keyed results that change over
time are written per micro-batch (a replay overwrites its own batch folder) as
a change log, and the current table is the latest change per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import epoch_ms_to_ntz
from tunestar.operators.listening import known_user
from tunestar.operators.star import plays
from tunestar.sources import landing

BATCH = "batch"


def run_available(query_writer) -> None:
    """Start a stream writer over everything available now and wait until it is processed."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_changes(updates: DataFrame, sink: str, checkpoint: str) -> None:
    """Write an update-mode aggregation as a change log, one folder per micro-batch.

    A replayed batch overwrites its own folder, so each batch lands exactly once.
    """
    def save(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}")

    run_available(updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(save))


def latest_changes(spark: SparkSession, sink: str, keys: list[str], before: int | None = None) -> DataFrame:
    """Current table from a change log, or the one ``before`` a batch: for each key, the row of the latest batch."""
    log = spark.read.parquet(sink)
    if before is not None:
        log = log.where(F.col(BATCH) < before)
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    return log.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n", BATCH)


def append_exactly_once(rows: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stream's rows to a Parquet folder through the file sink."""
    run_available(rows.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", checkpoint).option("path", sink))


# ---------------------------------------------------------------- queries over a log stream

def hourly_plays_updates(log_stream: DataFrame) -> DataFrame:
    """Running plays per (UTC hour, listener); the NULL listener collects guests' plays."""
    p = plays(log_stream).where(F.col("ts").isNotNull())
    start = epoch_ms_to_ntz(F.floor(F.col("ts") / F.lit(3_600_000)) * F.lit(3_600_000))
    return (p.groupBy(start.alias("window_start"), known_user().alias("listener"))
            .agg(F.count(F.lit(1)).alias("plays")))


def hourly_plays(changes: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour from the current (hour, listener) counts."""
    return (changes.groupBy("window_start")
            .agg(F.sum("plays").alias("plays"), F.count("listener").alias("listeners")))


def users_latest_updates(log_stream: DataFrame) -> DataFrame:
    """Running latest row per known user.

    Latest is the greatest (ts, itemInSession), then 'paid' over 'free', then
    the greatest (firstName, lastName, gender, location) with NULLs lowest:
    exactly the ordering of one struct, so a plain ``max`` of the struct is the
    latest row and merges correctly in any arrival order.
    """
    rows = log_stream.where(known_user().isNotNull() & F.col("ts").isNotNull())
    latest = F.max(F.struct(F.col("ts"), F.col("itemInSession"), (F.col("level") == "paid").alias("paid"),
                            "firstName", "lastName", "gender", "location", "level"))
    return rows.groupBy(F.col("userId").cast("int").alias("user_id")).agg(latest.alias("r"))


def users_latest(changes: DataFrame) -> DataFrame:
    return changes.select("user_id", F.col("r.firstName").alias("first_name"), F.col("r.lastName").alias("last_name"),
                          F.col("r.gender").alias("gender"), F.col("r.level").alias("level"),
                          F.col("r.location").alias("location"), epoch_ms_to_ntz(F.col("r.ts")).alias("last_seen"))


def distinct_rows(log_stream: DataFrame) -> DataFrame:
    """Each distinct row once, in arrival order; copies (all columns equal, NULLs equal) are dropped."""
    return log_stream.dropDuplicates(log_stream.columns)


def timed_plays(log_stream: DataFrame) -> DataFrame:
    """Plays of known users with a time, as (user_id, ts)."""
    return (plays(log_stream).where(known_user().isNotNull() & F.col("ts").isNotNull())
            .select(F.col("userId").cast("int").alias("user_id"), epoch_ms_to_ntz(F.col("ts")).alias("ts")))


def joined_windows(windows: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    """Windows (first, last, plays) of the same ``by``, made one where at most the gap lies between them."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    return (windows.withColumn("new", new.cast("int"))
            .withColumn("wid", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*by, "wid").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("plays").alias("plays")).drop("wid"))


def day_windows(play_times: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Plays grouped into windows inside each (user, day): ``user_id, day, first, last, plays``."""
    return (play_times.groupBy("user_id", F.to_date("ts").alias("day"), F.session_window("ts", f"{gap_minutes} minutes").alias("w"))
            .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("plays")).drop("w"))


def listening_windows(sliced: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, plays grouped into windows closed by ``gap_minutes`` of silence, from their ``day_windows``.

    window_end is the last play plus the gap.  Only the first and last window of a day can continue into the
    neighbouring day; those edge windows (at most two per user and day) are chained per user, and the windows
    inside a day pass through unchanged.  So a very active user is spread over many tasks.
    """
    # A day holds few windows: they are separated by more than the gap.
    in_day = Window.partitionBy("user_id", "day")
    edge = (F.col("first") == F.min("first").over(in_day)) | (F.col("last") == F.max("last").over(in_day))
    marked = sliced.withColumn("edge", edge)
    inner = marked.where(~F.col("edge")).select("user_id", "first", "last", "plays")
    windows = joined_windows(marked.where("edge"), ["user_id"], gap_minutes).unionByName(inner)
    return windows.select("user_id", F.col("first").alias("window_start"),
                          (F.col("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("window_end"),
                          F.col("plays").cast("bigint").alias("plays"))


def keep_day_windows(play_times: DataFrame, sink: str, checkpoint: str, gap_minutes: int = 30) -> None:
    """Keep the windows of each (user, day) up to date as plays stream in, as a change log.

    A batch reads and writes only the days that it has plays for: their windows so far are joined with the new ones.
    Plays may come in any order; one between two windows makes them one.
    """
    key = ["user_id", "day"]

    def save(batch_df: DataFrame, batch_id: int) -> None:
        spark, new = batch_df.sparkSession, day_windows(batch_df, gap_minutes)
        if batch_id:
            # Only earlier batches count, so a replayed batch comes to the same result.
            known = latest_changes(spark, sink, key, before=batch_id).join(new.select(*key).distinct(), key, "left_semi")
            new = joined_windows(new.unionByName(known.select(*key, F.inline("windows"))), key, gap_minutes)
        (new.groupBy(*key).agg(F.collect_list(F.struct("first", "last", "plays")).alias("windows"))
         .write.mode("overwrite").parquet(f"{sink}/{BATCH}={batch_id}"))

    run_available(play_times.writeStream.option("checkpointLocation", checkpoint).foreachBatch(save))


def stage_landing_stream(lines_stream: DataFrame, staged_sink: str, rejects_sink: str, checkpoint: str) -> None:
    """Stage landing log lines as they arrive: typed rows to one folder, rejects to another.

    Each micro-batch writes both outputs into its own batch folder, so a
    replayed batch replaces itself and every line lands once.
    """
    def save(batch_df: DataFrame, batch_id: int) -> None:
        parsed = landing.stage_log_lines(batch_df).persist()
        landing.loaded(parsed).write.mode("overwrite").parquet(f"{staged_sink}/{BATCH}={batch_id}")
        landing.rejected(parsed).write.mode("overwrite").parquet(f"{rejects_sink}/{BATCH}={batch_id}")
        parsed.unpersist()

    run_available(lines_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(save))

