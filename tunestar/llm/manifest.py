"""Manifest of a dataset: one hash tree over its records, with a proof for each of them.

Every record is a leaf.  The leaves of a source, by ascending id, form a tree in which three
consecutive nodes have one parent; the tops of the sources, by name, form another one above.
A tree is cut into blocks of 3^``levels`` consecutive nodes, each made by one task; the tops of the
blocks are the nodes of the next tier, so no task holds more than a block.

Trees are persistent: a record that somebody altered makes a new version, which copies only the
nodes between the leaf and the root and shares all others.  Inside its block a version is built
on the block's own nodes; above, it goes on over the route that all versions of the block share.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.store import stored

FAN = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_ROUTE = "array<struct<before:string,after:string>>"


def record_hash(*values: Column) -> Column:
    """Hash of a record: each value as its length in bytes, ``:`` and text, or as ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Block:
    """The nodes above some consecutive nodes of a tree, level by level."""

    def __init__(self, nodes: list[str], size: int, levels: int):
        """A tree of ``size`` nodes may end below the block's ``levels``."""
        self.levels = [nodes]
        while size > 1 and len(self.levels) <= levels:
            below = self.levels[-1]
            self.levels.append([_hash("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
            size = -(-size // FAN)

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def route(self, place: int) -> list[tuple[str, str]]:
        """The text before and after a node's own in what is hashed at each level."""
        found = []
        for level in self.levels[:-1]:
            first = place - place % FAN
            found.append(("".join(level[first:place]), "".join(level[place + 1:first + FAN])))
            place //= FAN
        return found


def version(digest: str, route: list[tuple[str, str]]) -> str:
    """Top of the version that has ``digest`` in place of a node; its other nodes are those beside the route."""
    for before, after in route:
        digest = _hash(before + digest + after)
    return digest


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with the ``place`` of each in its ``tree`` and the tree's ``size``, without a task for a whole tree."""
    at = F.col("at")
    rows = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "manifest_order")
    rows = rows.withColumn("part", F.shiftright(at, 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = (rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
            .select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")))
    return rows.join(runs, ["tree", "part"]).withColumn("place", at + F.col("shift")).drop("at", "part", "shift")


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN ** levels))


def _read_block(rows: pa.Table, levels: int) -> tuple[pa.Table, Block]:
    rows = rows.sort_by("place")
    return rows, Block(rows["node"].to_pylist(), rows["size"][0].as_py(), levels)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The next tier: the top of each block as ``tree, place, size, node``."""
    def top(rows: pa.Table) -> pa.Table:
        rows, block = _read_block(rows, levels)
        size = -(-rows["size"][0].as_py() // FAN ** levels)
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "size": [size], "node": [block.top]})
    return stored(_in_blocks(nodes, levels).select("tree", "block", "place", "size", "node").groupBy("tree", "block")
                  .applyInArrow(top, "tree string, place long, size long, node string"), "manifest_tops")


def _routes(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, place, node, route, top`` of the nodes of a tier: the way up to the top of the whole tree."""
    def routes(rows: pa.Table) -> pa.Table:
        rows, block = _read_block(rows, levels)
        route = [[{"before": b, "after": a} for b, a in block.route(i)] for i in range(len(rows))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": rows["tree"], "place": rows["place"], "node": rows["node"], "block": rows["block"],
                         "route": pa.array(route, kind), "top": [block.top] * len(rows)})
    here = stored(_in_blocks(nodes, levels).select("tree", "block", "place", "size", "node").groupBy("tree", "block")
                  .applyInArrow(routes, f"tree string, place long, node string, block long, route {_ROUTE}, top string"), "manifest_routes")
    if nodes.where(F.col("size") > FAN ** levels).isEmpty():
        return here.drop("block")
    above = _routes(_tops(nodes, levels), levels).select("tree", F.col("place").alias("block"), F.col("route").alias("rest"), F.col("top").alias("end"))
    return here.join(above, ["tree", "block"]).select("tree", "place", "node", F.concat("route", "rest").alias("route"), F.col("end").alias("top"))


def _prove(rows: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Proof of each leaf of a block, and the root of the version that its altered record makes."""
    rows, block = _read_block(rows, levels)
    above = above.to_pylist()[0]
    rest = [(step["before"], step["after"]) for step in above["route"]]
    width = len(_hash(""))
    proofs, roots = [], []
    for place, (leaf, held) in enumerate(zip(block.levels[0], rows["held"].to_pylist())):
        route = block.route(place) + rest
        beside = "".join(before + after for before, after in route)
        proofs.append([beside[i:i + width] for i in range(0, len(beside), width)])
        roots.append(above["root"] if held == leaf else version(held, route))
    many = len(rows)
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": [above["subroot"]] * many, "root": [above["root"]] * many,
                     "proof": pa.array(proofs, pa.list_(pa.string())), "held_root": pa.array(roots, pa.string())})


def dataset_manifest(docs: DataFrame, held_text: Column | None = None, levels: int = 8) -> DataFrame:
    """Hash tree over ``docs``: ``doc_id, leaf, subroot, root, proof, held_root`` for each row.

    Reads the columns in ``FIELDS``; others are ignored.  ``subroot`` is the top of the source's tree
    and ``root`` that of the whole dataset; ``proof`` lists the hashes beside the way from the leaf
    to the root.  ``held_text`` is the text that somebody holds of each record: ``held_root`` is the
    root which follows from it and the proof, and differs from ``root`` if the text was altered.

    Rows without a source form a tree of their own, which comes first; rows without an id come first
    in their tree, and rows with the same id are ordered by their hash.  An empty table has no rows.
    """
    held_text = F.col("text") if held_text is None else held_text
    leaf = record_hash(*[F.col(c) for c in FIELDS])
    held = F.when(~held_text.eqNullSafe(F.col("text")), record_hash(*[F.col(c) for c in FIELDS[:-1]], held_text))
    # Names of trees sort like the sources' bytes, with the missing source first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf.alias("node"), held.alias("held"))
    leaves = stored(leaves.withColumn("held", F.coalesce("held", "node")), "manifest_leaves")
    leaves = stored(_in_blocks(_numbered(leaves, ["doc_id", "node"]), levels), "manifest_placed")
    blocks = _routes(_tops(leaves, levels), levels)
    sources = blocks.groupBy("tree").agg(F.first("top").alias("node"))
    sources = stored(_numbered(sources.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), ["source"]), "manifest_sources")
    whole = _routes(sources, levels).select("place", F.col("route").alias("rest"), F.col("top").alias("root"))
    ends = sources.join(whole, "place").select(F.col("source").alias("tree"), "rest", "root")
    above = (blocks.join(ends, "tree")
             .select("tree", F.col("place").alias("block"), F.concat("route", "rest").alias("route"), F.col("top").alias("subroot"), "root"))
    return (leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
            .applyInArrow(lambda rows, above: _prove(rows, above, levels), "doc_id long, leaf string, subroot string, root string, proof array<string>, held_root string"))
