"""Mix sources to target sizes by balanced sampling.

Each source has a target number of words.  Its documents get one expected number
of copies, target / source size.  The whole part of it is certain; the fraction is
drawn with the cube method: the vector of inclusion probabilities moves, at random
and without changing the expected number of words or documents, along the
directions that keep both totals, until nearly all entries are 0 or 1.  What is
left of one block of documents (two at most) meets what is left of the others, and
only the last two documents of a source are rounded to the nearer total.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.store import stored

BLOCK_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"
_UNIT = "doc_id long, tag int, place int, size long, share double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Target of each source: ``source, place, n_docs, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last, take the
    ``weights`` in turn and divide ``share`` times all words by them.  A target stops at
    ``most`` times its source's size; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    # From the source that its limit binds first: a limit holds if what is left of the total would
    # give the source more.  The first source without one has the final words for each unit of weight.
    limit = F.col("source_size") * most
    fill = Window.orderBy(limit / F.col("weight"), "place")
    before, whole = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("place", F.row_number().over(order) - 1).withColumn("weight", weight)
            .withColumn("level", left / open_weight)
            .withColumn("full", limit <= F.col("weight") * F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(whole))
            .select("source", "place", "n_docs", "source_size",
                    F.when(F.col("full"), limit).otherwise(F.col("weight") * F.col("level")).alias("target")))


def settle(size: list[int], share: list[float], draw: random.Random, last: bool) -> list[float]:
    """Move the shares to 0 or 1, keeping their sum and the expected words; at most two stay open.

    ``last`` also rounds those two, to the totals nearest to the expected words.
    """
    share, active = list(share), []

    def move(direction: list[float]) -> None:
        up = down = float("inf")
        for i, v in zip(active, direction):
            if v > 0:
                up, down = min(up, (1 - share[i]) / v), min(down, share[i] / v)
            elif v < 0:
                up, down = min(up, share[i] / -v), min(down, (1 - share[i]) / -v)
        step = up if draw.random() * (up + down) < down else -down
        for i, v in zip(active, direction):
            share[i] += step * v
            if share[i] < 1e-9 or share[i] > 1 - 1e-9:
                share[i] = float(round(share[i]))

    for i, x in enumerate(share):
        if 0 < x < 1:
            active.append(i)
        while len(active) == 3:
            a, b, c = (size[i] for i in active)
            move([b - c, c - a, a - b] if not a == b == c else [1, -1, 0])
            active = [i for i in active if 0 < share[i] < 1]
    if last and active:
        want = sum(size[i] * share[i] for i in active)
        choices = [(0,), (1,)] if len(active) == 1 else [(0, 0), (0, 1), (1, 0), (1, 1)]
        best = min(choices, key=lambda c: abs(sum(size[i] * x for i, x in zip(active, c)) - want))
        for i, x in zip(active, best):
            share[i] = float(x)
    return share


def _settle_block(last: bool):
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: those still open at the end are short, so rounding them costs little.
        rows = rows.sort_values(["size", "doc_id", "tag"], ascending=False, na_position="last")
        draw = random.Random(f"{rows.place.iloc[0]} {len(rows)} {rows['size'].sum()}")
        rows["share"] = settle(rows["size"].tolist(), rows.share.tolist(), draw, last)
        return rows[["doc_id", "tag", "place", "size", "share"]]
    return block


def _levels(n: int) -> Iterator[int]:
    """Rows that a source can still have open before each round, down to one block."""
    while n > BLOCK_ROWS:
        yield n
        n = 2 * -(-n // BLOCK_ROWS)
    yield n


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``; returns one row for each input row: ``doc_id, tag,
    size, source_size, target, copies, taken``.  ``size`` counts words (a null text has none),
    ``taken`` is ``copies * size`` and ``copies`` never exceeds ``most``, which must be a whole
    number.  ``tag`` hashes the text, to find a row whose id is not unique.  The draw depends only
    on the rows, so a rerun gives the same mix.  Other columns are ignored.
    """
    if most != int(most) or not 0 < share <= most:
        raise ValueError("most must be a whole number, and share lie above 0 and not above most")
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tag"), "source",
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   "mix_sizes")
    targets = stored(source_targets(sizes, weights, share, most), "mix_targets")
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
             .select("doc_id", "tag", "place", "size", (each - F.floor(each)).alias("share")))
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    levels, settled = list(_levels(largest)), None
    for k, n in enumerate(levels):
        block = F.pmod(F.xxhash64("doc_id", "tag", F.lit(k)), F.lit(-(-n // BLOCK_ROWS) or 1))
        units = units.groupBy("place", block.alias("block")).applyInPandas(_settle_block(k == len(levels) - 1), _UNIT)
        if k < len(levels) - 1:
            units = stored(units, "mix_units")
            done = units.where(F.col("share").isin(0.0, 1.0))
            settled = done if settled is None else settled.unionByName(done)
            units = units.where(~F.col("share").isin(0.0, 1.0))
    drawn = units if settled is None else settled.unionByName(units)
    copies = (F.floor(each) + F.round("share")).cast("long")
    return (drawn.join(targets, "place")
            .select("doc_id", "tag", "size", "source_size", "target", copies.alias("copies"),
                    (copies * F.col("size")).alias("taken")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as ``plan_mix`` takes it, with all their columns.

    Rows that repeat both id and text share their copies evenly, rounded.
    """
    plan = (plan_mix(docs, **options).groupBy(F.col("doc_id").alias("mix_id"), F.col("tag").alias("mix_tag"))
            .agg(F.round(F.avg("copies")).cast("int").alias("mix_copies")).where("mix_copies > 0"))
    same = docs["doc_id"].cast("long").eqNullSafe(plan["mix_id"]) & (F.hash(docs["text"]) == plan["mix_tag"])
    # The row travels as one value, so its columns may have any name.
    return (docs.join(plan, same).select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                                         F.explode(F.sequence(F.lit(1), plan["mix_copies"]))).select("row.*"))
