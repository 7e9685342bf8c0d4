"""Named streaming queries: each reads its table as a file stream, runs everything
available, and returns the final result read from the exactly-once sink.

``max_files`` of ``table_stream`` bounds the files per micro-batch; without it, one
batch takes all files that are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestar.schemas import PLAY_LOG
from tunestar.session import fresh_dir
from tunestar.sources.tables import read_table
from tunestar.streaming import fundstream, logstreams


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name``: ``<name>.parquet`` under ``data_dir``, a file or a folder of parts."""
    schema = PLAY_LOG if name == "play_log" else read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern the path may name one file; a plain path must be a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def hourly_plays_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "hourly_plays")
    logstreams.write_changes(logstreams.hourly_plays_updates(table_stream(spark, data_dir, "play_log")),
                             f"{run}/changes", f"{run}/checkpoint")
    return logstreams.hourly_plays(logstreams.latest_changes(spark, f"{run}/changes", ["window_start", "listener"]))


def users_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "users_latest")
    logstreams.write_changes(logstreams.users_latest_updates(table_stream(spark, data_dir, "play_log")),
                             f"{run}/changes", f"{run}/checkpoint")
    return logstreams.users_latest(logstreams.latest_changes(spark, f"{run}/changes", ["user_id"]))


def dedup_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "dedup")
    logstreams.append_exactly_once(logstreams.distinct_rows(table_stream(spark, data_dir, "play_log")),
                                   f"{run}/rows", f"{run}/checkpoint")
    return spark.read.schema(PLAY_LOG).parquet(f"{run}/rows")


def session_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening windows, kept for each user and day as plays stream in and chained over midnight when read."""
    run = fresh_dir(spark, "sessions")
    logstreams.keep_day_windows(logstreams.timed_plays(table_stream(spark, data_dir, "play_log")), f"{run}/days", f"{run}/checkpoint")
    days = logstreams.latest_changes(spark, f"{run}/days", ["user_id", "day"])
    return logstreams.listening_windows(days.selectExpr("user_id", "day", "inline(windows)"))


def landing_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "landing")
    logstreams.stage_landing_stream(table_stream(spark, data_dir, "landing_lines"), f"{run}/staged",
                                    f"{run}/rejects", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/staged").drop(logstreams.BATCH)


def fund_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fresh_dir(spark, "fund_ingest")
    fundstream.ingest_new_filings(spark, table_stream(spark, data_dir, "fund_filings"), f"{run}/tables",
                                  f"{run}/checkpoint")
    return fundstream.table_counts(spark, f"{run}/tables")
