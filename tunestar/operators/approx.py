"""Approximate listening statistics with mergeable sketches, for dashboards over the full log.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): small groups keep
an exact list of hashed ids, large ones a fixed-size sketch, so memory per group
is bounded whatever the data size.  Quantiles use Spark's streaming quantile
summary (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.functions.timeparts import epoch_ms_to_date
from tunestar.operators.listening import known_user
from tunestar.operators.star import plays


def approx_listeners_per_song(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact plays and estimated distinct listeners per (song, artist)."""
    return (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
            .groupBy("song", "artist")
            .agg(F.count(F.lit(1)).alias("plays"), F.hll_sketch_agg(known_user(), lg_k).alias("_s"))
            .select("song", "artist", "plays", F.hll_sketch_estimate("_s").alias("listeners")))


def approx_length_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact plays and approximate median, p90 and p99 of play length per level."""
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (plays(log).where(F.col("length").isNotNull()).groupBy("level")
            .agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
            .select("level", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_daily_users(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact rows and estimated distinct users per UTC date, all pages."""
    return (log.where(F.col("ts").isNotNull())
            .groupBy(epoch_ms_to_date(F.col("ts")).alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(known_user(), lg_k).alias("_s"))
            .select("date", "rows", F.hll_sketch_estimate("_s").alias("users")))


def heavy_hitter_songs(log: DataFrame, support: float = 0.01) -> DataFrame:
    """(song, artist) pairs that hold at least ``support`` of all plays with song and artist, and their estimated plays.

    One pass with a frequent-items sketch, whose size does not depend on the number of songs.  No pair with that
    share is missed, and none with less than half of it is returned: an estimate is off by far less than that.
    """
    pair = F.to_json(F.struct("song", "artist"))
    tracked = 1 << int(40 / support).bit_length()
    top = (plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
           .agg(F.call_function("approx_top_k", pair, F.lit(int(2 / support)), F.lit(tracked)).alias("top"), F.count("*").alias("total")))
    return (top.select(F.explode("top").alias("t"), "total").where(F.col("t.count") >= 0.75 * support * F.col("total"))
            .select(F.from_json("t.item", "song string, artist string").alias("pair"), F.col("t.count").alias("plays"))
            .select("pair.song", "pair.artist", "plays"))
