"""Find documents with equal texts through an extendible-hash index on shared files.

A bucket of the index is a range of 64-bit text hashes.  The directory starts with about
one bucket for each ``capacity`` of different texts; a bucket that holds more is split in
two by the next bit, and so on, while all others stay as they are.  One task owns each
bucket and builds its chains: texts with the same hash, told apart by all bytes of their
SHA-256 digests.  The texts themselves are read once and never moved.

Each reading task's copies of a text are combined first, so a text that a large share of
the documents holds costs its owner one row for each task that read some of them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.store import stored

SPLITS = 4    # times that a first bucket can be split before its keys are counted again


def ascii_lower(text: Column) -> Column:
    """Lower-case the letters A-Z and leave all others as they are."""
    only_ascii = F.octet_length(text) == F.length(text)
    return (F.when(only_ascii, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def cell_of(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(key, 64 - bits)


def build_directory(keys: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """The bucket of each cell of the directory, ``cell, bucket, depth``, and the bits that name a cell.

    ``keys`` holds distinct hashes.  A bucket is named by its first cell and takes in all cells that share its
    first ``depth`` bits.  It holds at most ``capacity`` keys, and the bucket it was split from held more.
    """
    start = max(0, (keys.count() // capacity).bit_length() - 1)
    bits = start
    while True:
        bits = min(bits + SPLITS, 63)
        cells = stored(keys.groupBy(cell_of(F.col("key"), bits).alias("cell")).agg(F.count("*").alias("n")), "dedup_cells")
        if bits == 63 or cells.where(F.col("n") > capacity).isEmpty():
            break
    # What each cell's bucket would hold at each depth; the first that is not overfull is the bucket.
    depths = cells.select("cell", "n", F.explode(F.sequence(F.lit(start), F.lit(bits))).alias("depth"))
    first = F.expr(f"shiftleft(shiftright(cell, {bits} - depth), {bits} - depth)")
    held = depths.withColumn("bucket", first).withColumn("held", F.sum("n").over(Window.partitionBy("depth", "bucket")))
    fits = held.where((F.col("held") <= capacity) | (F.col("depth") == bits))
    return fits.groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("b")).select("cell", "b.bucket", "b.depth"), bits


def exact_duplicates(docs: DataFrame, capacity: int = 1 << 14) -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Reads ``doc_id`` and ``text`` (null counts as empty); returns one row for each input row:
    ``doc_id, keep_id, group_size, kept, text_sha256``.  The row with the largest id stays; of
    rows that repeat both id and text, one stays.  A null id is smaller than all others.
    Other columns are ignored.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    entries = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
                     .select("doc_id", F.xxhash64("text").alias("key"), F.unhex(F.sha2("text", 256)).alias("digest"),
                             F.monotonically_increasing_id().alias("row")), "dedup_entries")
    # The upper bits of a row's number are those of the task that read it.
    copies = stored(entries.groupBy(F.shiftright("row", 33).alias("task"), "key", "digest")
                    .agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("n")).drop("task"), "dedup_copies")
    directory, bits = build_directory(copies.select("key").distinct(), capacity)
    # Spread by bucket alone, so the grouping below needs no further shuffle and each bucket has one owner.
    owned = copies.withColumn("cell", cell_of(F.col("key"), bits)).join(directory, "cell").repartition("bucket")
    index = stored(owned.groupBy("bucket", "key", "digest").agg(F.max("last").alias("last"), F.sum("n").alias("group_size")), "dedup_index")
    return (entries.join(index.drop("bucket"), ["key", "digest"])
            .select("doc_id", F.col("last.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("last.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
