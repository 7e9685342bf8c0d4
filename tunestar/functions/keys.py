"""Row keys: hashed play ids, unique ids and dense ordered ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.functions.timeparts import second_text


def play_id(session_id: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the session number followed by the second-resolution time.

    NULL when either part is NULL, as text concatenation is.
    """
    text = F.concat(session_id.cast("string"), second_text(start_time))
    return F.md5(text)


def unique_id() -> Column:
    """A unique 64-bit id per row; values depend on partitioning and have gaps."""
    return F.monotonically_increasing_id()


def sorted_ids(df: DataFrame, order: list[str], id_col: str = "id") -> DataFrame:
    """A unique 64-bit id per row that rises in the given order, with gaps.  Ids may change when computed again: store them."""
    return df.orderBy(*order).select(F.monotonically_increasing_id().alias(id_col), *df.columns)


def dense_ids(df: DataFrame, order: list[Column], id_col: str = "id", bucket: Column | None = None,
              start: int = 0, step: int = 1) -> DataFrame:
    """Number rows start, start + step, ... without gaps in the given total order, at scale.

    A plain ``row_number`` over the whole table runs in one task.  Instead rows
    are split into ordered buckets (``bucket`` must be monotone in ``order``: if
    row a sorts before row b then bucket(a) <= bucket(b)); rows are numbered
    inside each bucket in parallel, and each bucket's offset is the running total
    of the smaller buckets' sizes.  Only the per-bucket counts are combined in
    one window, and there are few of them.
    """
    return add_offsets(rank_in_buckets(df.withColumn("_bucket", F.lit(0) if bucket is None else bucket), order), id_col, start, step)


def rank_in_buckets(df: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of each ``_bucket`` from 1 in ``_rank``; rows that lie together by ``_bucket`` already are not shuffled."""
    return df.withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))


def add_offsets(ranked: DataFrame, id_col: str = "id", start: int = 0, step: int = 1) -> DataFrame:
    """Turn the ranks inside ordered buckets into ids without gaps.  Reads ``ranked`` twice: store it if it is costly."""
    sizes = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        F.col("_bucket").alias("_b"),
        (F.sum("_size").over(Window.orderBy(F.col("_bucket").asc_nulls_first())
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    joined = ranked.join(offsets, ranked["_bucket"].eqNullSafe(offsets["_b"]))
    position = F.col("_offset") + F.col("_rank") - 1
    return (joined.withColumn(id_col, (F.lit(start) + F.lit(step) * position).cast("bigint"))
            .drop("_bucket", "_b", "_rank", "_offset"))
