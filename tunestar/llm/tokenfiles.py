"""Token ids of a corpus in files with constant-time access by document id.

A token folder holds two Parquet tables.  ``shards`` has one row for each few million
ids: the raw ids of its documents, end to end in ascending ``doc_id`` order, and an
index over them.  ``starts`` has each shard's first and last document and the number of
ids before it.

The index is a minimal perfect hash function: keys take slots 0 to n-1, with no slot
free or shared.  Each level hashes the keys that are left into a bit array; a key alone
at its bit stays there, the others go on to the next level.  A key's slot is the number
of set bits before its own.  A slot holds a fingerprint of its key, the position of the
document's ids and their number, so a look-up touches a few bits and one slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm.tokenizing import encoder
from tunestar.llm.words import mix

SHARD_IDS = 4_000_000
_NULL_KEY = np.uint64(0x5851F42D4C957F2D)
_SHARD = pa.schema([
    ("shard", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("n_ids", pa.int64()),
    ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("levels", pa.list_(pa.int64())),
    ("bits", pa.binary()), ("fingerprints", pa.binary()), ("positions", pa.binary()), ("lengths", pa.binary()),
    ("ids", pa.binary())])
_SHARD_DDL = ("shard long, first_doc long, last_doc long, n_ids long, id_bytes int, doc_ids array<long>, "
              "levels array<long>, bits binary, fingerprints binary, positions binary, lengths binary, ids binary")


def document_keys(doc_ids: pa.Array) -> np.ndarray:
    """A distinct 64-bit key for each entry of a sorted id column; repeated ids count up."""
    ids = np.asarray(doc_ids.fill_null(0)).astype(np.int64).view(np.uint64) ^ (
        np.asarray(doc_ids.is_null()).astype(np.uint64) * _NULL_KEY)
    new = np.append(True, ids[1:] != ids[:-1])
    copy = np.arange(len(ids)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return mix(ids) + copy.astype(np.uint64)


def build_index(keys: np.ndarray) -> tuple[list[int], bytes]:
    """Sizes of the levels and the bits of all levels for distinct keys."""
    levels, bits = [], []
    while len(keys):
        size = len(keys) * 3 // 2 + 1
        at = mix(keys + np.uint64(len(levels))) % np.uint64(size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(size)
        bits.append(alone)
        keys = keys[~alone[at.astype(np.int64)]]
    return levels, np.packbits(np.concatenate(bits)).tobytes() if bits else b""


def find_slots(keys: np.ndarray, levels: list[int], bits: bytes) -> np.ndarray:
    """The slot of each key; a key that is not in the index gets any slot or -1."""
    is_set = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
    rank = np.cumsum(is_set) - 1
    slots, first = np.full(len(keys), -1), 0
    for level, size in enumerate(levels):
        at = first + (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)
        hit = (slots < 0) & is_set[at]
        slots[hit] = rank[at[hit]]
        first += size
    return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


def _pack(doc_ids: list[int | None], texts: list[bytes], number: int, id_bytes: int) -> pa.RecordBatch:
    column = pa.array(doc_ids, pa.int64())
    keys = document_keys(column)
    levels, bits = build_index(keys)
    slots = find_slots(keys, levels, bits)
    length = np.array([len(x) // id_bytes for x in texts], dtype=np.int64)
    table = {"fingerprints": _fingerprints(keys), "positions": np.cumsum(length) - length, "lengths": length}
    by_slot = np.argsort(slots)
    known = [x for x in doc_ids if x is not None]
    row = {"shard": number, "first_doc": known[0] if known else None, "last_doc": known[-1] if known else None,
           "n_ids": int(length.sum()), "id_bytes": id_bytes, "doc_ids": doc_ids, "levels": levels, "bits": bits,
           "ids": b"".join(texts), **{name: values[by_slot].tobytes() for name, values in table.items()}}
    return pa.RecordBatch.from_pylist([row], schema=_SHARD)


def _encode_shards(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_file)
    end = np.array([end_id], encode.dtype).tobytes()
    number = TaskContext.get().partitionId() << 32
    doc_ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            # A shard ends between two ids, so the copies of a repeated id stay together.
            if size >= SHARD_IDS * encode.dtype.itemsize and doc_id.as_py() != doc_ids[-1]:
                yield _pack(doc_ids, texts, number, encode.dtype.itemsize)
                number, doc_ids, texts, size = number + 1, [], [], 0
            doc_ids.append(doc_id.as_py())
            texts.append(encode.encode(text.as_py() or "") + end)
            size += len(texts[-1])
    if doc_ids:
        yield _pack(doc_ids, texts, number, encode.dtype.itemsize)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``text`` of every document and write the ids, in ascending ``doc_id`` order, to ``path``.

    Each document's ids end with ``end_id``; a null or empty text has that one only.  Null ids
    come first; rows that share an id stand next to each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(parts, F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
     .mapInArrow(lambda b: _encode_shards(b, tokenizer_file, end_id), _SHARD_DDL)
     .write.parquet(f"{path}/shards"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.schema(_SHARD_DDL).parquet(f"{path}/shards").select("shard", "first_doc", "last_doc", "n_ids")
     .withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
     .write.parquet(f"{path}/starts"))


def _read(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Documents of the shards, each found through the index: all of them or the wanted ids."""
    for batch in batches:
        for row in range(batch.num_rows):
            get = {name: batch[name][row] for name in batch.schema.names}
            doc_ids = get["doc_ids"].values if wanted is None else pa.array(wanted, pa.int64())
            keys = document_keys(doc_ids)
            slots = find_slots(keys, get["levels"].as_py(), get["bits"].as_buffer())
            table = {name: np.frombuffer(get[name].as_buffer(), dtype) for name, dtype in
                     (("fingerprints", np.uint32), ("positions", np.int64), ("lengths", np.int64))}
            there = (slots >= 0) & (table["fingerprints"][slots] == _fingerprints(keys))
            doc_ids, slots = doc_ids.filter(pa.array(there)), slots[there]
            ids = np.frombuffer(get["ids"].as_buffer(), f"<u{get['id_bytes'].as_py()}")
            for lo in range(0, len(slots), 500):
                position, length = (table[n][slots[lo:lo + 500]] for n in ("positions", "lengths"))
                found = [ids[p:p + n].astype("<u4") for p, n in zip(position, length)]
                yield pa.RecordBatch.from_arrays([
                    doc_ids[lo:lo + 500], pa.array(np.full(len(found), get["shard"].as_py())), pa.array(position),
                    pa.array([x.tobytes() for x in found], pa.binary()),
                    pa.array([zlib.crc32(x) for x in found], pa.int64())],
                    names=["doc_id", "shard", "position", "ids", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token folder: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` is the number of ids before the document in the whole folder, ``ids`` holds
    unsigned 32-bit little-endian integers and ``ids_crc32`` is their checksum.  With
    ``doc_ids``, only shards whose range holds one of these ids are read, and of a repeated
    id the first row is found.
    """
    shards = spark.read.schema(_SHARD_DDL).parquet(f"{path}/shards")
    wanted = None if doc_ids is None else np.unique(np.array(doc_ids, dtype=np.int64))
    if wanted is not None:
        ranges = F.lit(False)
        for x in wanted.tolist():
            ranges = ranges | ((F.col("first_doc") <= x) & (F.col("last_doc") >= x))
        shards = shards.where(ranges)
    found = shards.mapInArrow(lambda b: _read(b, wanted),
                              "doc_id long, shard long, position long, ids binary, ids_crc32 long")
    starts = spark.read.parquet(f"{path}/starts").select("shard", "start")
    return (found.join(starts, "shard")
            .select("doc_id", (F.col("start") + F.col("position")).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids_crc32", "ids"))
