"""Data-quality checks: non-empty tables, required columns, declared keys, play-id collisions.

Checks aggregate on the executors; only one small summary row per table or
column reaches the Spark driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.timeparts import millisecond_text

log = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """A table failed a check; the message names the table."""


def row_counts(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table with its row count, in the given order, from one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count"), F.lit(i).alias("_pos"))
        for i, (name, df) in enumerate(tables)]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def check_non_empty(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Count each table; raise naming the first table (in list order) that has no rows
    or cannot be read.  Logs every count and returns the counts."""
    try:
        # All counts in one Spark job.
        counted = [(r.table_name, r.row_count) for r in row_counts(spark, tables).collect()]
    except Exception:
        counted = []
        for name, df in tables:
            try:
                counted.append((name, df.count()))
            except Exception as exc:
                raise DataQualityError(f"Data quality check failed: {name} could not be read ({exc})") from exc
            if not counted[-1][1]:
                break
    for name, n in counted:
        log.info("Data quality: %s has %d rows", name, n)
    for name, n in counted:
        if n == 0:
            raise DataQualityError(f"Data quality check failed: {name} returned no rows")
    return spark.createDataFrame(counted, "table_name string, row_count bigint")


def null_counts(table_name: str, df: DataFrame, required: list[str]) -> DataFrame:
    """NULL count per required column, and whether the table is rejected."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"`{c}`").alias("null_count")) for c in required]
    return (wide.select(F.inline(F.array(*rows)))
            .withColumn("rejected", F.col("null_count") > 0))


def duplicate_keys(table_name: str, df: DataFrame, key: str, tasks: int | None = None) -> DataFrame:
    """Key values held by more than one row (NULL keys are not reported), counted by that many tasks if given.

    Timestamps are shown as 'yyyy-MM-dd HH:mm:ss.SSS'."""
    dtype = df.schema[key].dataType.simpleString()
    text = millisecond_text(F.col(key)) if dtype.startswith("timestamp") else F.col(key).cast("string")
    # Grouped as they are; only the few that repeat become text.
    keys = df.where(F.col(key).isNotNull()).select(key)
    return ((keys.repartition(tasks, key) if tasks else keys).groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), text.alias("key_value"), "copies"))


def play_id_collisions(songplays: DataFrame) -> DataFrame:
    """Play ids shared by several fact rows; distinct_rows > 1 means different plays collide."""
    full = F.struct(*[F.col(c) for c in songplays.columns])
    return (songplays.where(F.col("playid").isNotNull()).groupBy("playid")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(full).alias("distinct_rows"))
            .where(F.col("rows") > 1))


def orphan_keys(facts: dict[str, tuple[DataFrame, dict[str, str]]], dimensions: dict[str, tuple[DataFrame, str]],
                counted: Iterable[tuple[str, DataFrame, dict[str, str]]] = ()) -> DataFrame:
    """For each key column of each fact: rows without a key, and rows whose key is not in its dimension.

    ``facts`` maps a table's name to its rows and, for each key column, the name of its dimension; ``dimensions``
    maps a name to rows and key.  All keys are tagged and meet in one join, instead of one for each.
    Every fact is read once, and a key that many of its rows hold is counted before it is shuffled.
    ``counted`` holds further (table, rows, key columns), each row standing for as many as its column ``copies`` says.
    """
    def keys(df: DataFrame, columns: dict[str, str], table: str) -> DataFrame:
        tagged = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(d).alias("dimension"),
                           F.col(c).cast("string").alias("key")) for c, d in columns.items()]
        return df.select("copies", F.inline(F.array(*tagged)))

    held = None
    for table, df, columns in [*((t, df.withColumn("copies", F.lit(1)), c) for t, (df, c) in facts.items()), *counted]:
        part = keys(df, columns, table).groupBy("table_name", "column_name", "dimension", "key").agg(F.sum("copies").alias("rows"))
        held = part if held is None else held.unionByName(part)
    known = None
    for name, (df, column) in dimensions.items():
        part = df.select(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("key"))
        known = part if known is None else known.unionByName(part)
    known = known.distinct().withColumn("known", F.lit(True))
    missing = F.col("key").isNotNull() & F.col("known").isNull()
    return (held.join(known, ["dimension", "key"], "left").groupBy("table_name", "column_name")
            .agg(F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(0)).alias("null_keys"),
                 F.sum(F.when(missing, F.col("rows")).otherwise(0)).alias("orphans")))


def held_by_some(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows without NULL that at least one of the tables holds and at least one lacks, with a flag named for each table.

    All tables have the same columns; their rows meet in one grouping.
    """
    columns, every = next(iter(tables.values())).columns, None
    for name, df in tables.items():
        part = df.dropna().select(*columns, *[F.lit(name == other).alias(other) for other in tables])
        every = part if every is None else every.unionByName(part)
    held = every.groupBy(*columns).agg(*[F.max(name).alias(name) for name in tables])
    return held.where(~F.expr(" AND ".join(tables)))
