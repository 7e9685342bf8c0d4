"""Find benchmark items inside training documents, also where some words were replaced.

A spaced seed hashes some words of a short stretch and ignores the others, so a
replaced word on an ignored position leaves the hash as it was.  The seeds of the
benchmark's items are looked up among those of the documents.  Around each hit the
item is laid over the document, and counts where enough aligned words agree.

The benchmark is read in blocks of a fixed size, each of which goes to all tasks and
meets all documents; the documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tunestar.llm.packed import ranges
from tunestar.llm.words import Words, find_words, mix, slices

#: Words that each seed compares.  Two replaced words among any 10 and three among any 15 leave at least one
#: seed intact, and every stretch of 9 words or more of which 80 % agree holds such a 10 or 15 or fits into one.
MASKS = ((0, 1, 2, 3, 6, 7), (0, 1, 5, 7, 8, 9), (0, 1, 3, 4, 5, 6), (0, 1, 2, 3, 4, 5), (0, 1, 2, 6, 8, 9))
SHORT = 9    # items with fewer words have seeds made for their length
BLOCK_WORDS = 500_000
_LAID_WORDS = 4_000_000
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                    ("n_words", pa.int64()), ("n_same", pa.int64())])


@dataclass
class Items:
    """One block of benchmark items with the seeds of their words."""

    item_id: list[int | None]
    words: Words
    masks: list[tuple[int, ...]]
    seeds: list[tuple[np.ndarray, np.ndarray]]  # per mask: sorted hashes, position of each
    filters: list[np.ndarray]                   # per mask: which low bits some seed has


def masks_for(length: int) -> tuple[tuple[int, ...], ...]:
    """Masks for items of ``length`` words.

    Of fewer than 5 words all must agree; of 5 to 8 one may be replaced, and one of three masks leaves it out.
    """
    if length >= SHORT:
        return MASKS
    if length < 5:
        return (tuple(range(length)),)
    left = ([i for i in range(length) if i % 3 != out] for out in range(3))
    return tuple(tuple(i - mask[0] for i in mask) for mask in left)


def seed_hashes(words: Words, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the masked words from each position whose stretch lies in one text, and the positions."""
    n = max(0, len(words) - mask[-1])
    total = np.zeros(n, dtype=np.uint64)
    for i in mask:
        total = (total + words.hash[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
    at = np.flatnonzero(words.text[:n] == words.text[mask[-1]:])
    return mix(total[at]), at


def _low_bits(hashes: np.ndarray, there: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(len(there) - 1)).astype(np.int64)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of about BLOCK_WORDS words."""
    def block(rows: list) -> Items:
        words = find_words(pa.array([r.text for r in rows], pa.string()), lower=True)
        length = np.minimum(np.diff(words.first), SHORT)
        lengths: dict[tuple[int, ...], list[int]] = {}
        for n in np.unique(length[length > 0]).tolist():
            for mask in masks_for(n):
                lengths.setdefault(mask, []).append(n)
        seeds, filters = [], []
        for mask, own in lengths.items():
            hashes, at = seed_hashes(words, mask)
            use = np.isin(length[words.text[at]], own)
            hashes, at = hashes[use], at[use]
            order = np.argsort(hashes)
            seeds.append((hashes[order], at[order]))
            filters.append(np.zeros(1 << (32 * len(hashes)).bit_length(), dtype=bool))
            filters[-1][_low_bits(hashes, filters[-1])] = True
        return Items([r.item_id for r in rows], words, list(lengths), seeds, filters)

    rows, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        rows.append(row)
        size += len((row.text or "").split())
        if size >= BLOCK_WORDS:
            yield block(rows)
            rows, size = [], 0
    if rows:
        yield block(rows)


def best_overlap(same: np.ndarray, least: int, share: float) -> tuple[int, int] | None:
    """The stretch with the most agreeing words among all of which ``share`` agree; None if too few agree."""
    agree = np.concatenate(([0], np.cumsum(same)))
    # A stretch qualifies if this does not fall from its start to its end.
    ahead = agree - share * np.arange(len(agree))
    # The earliest start that qualifies has the most agreeing words for each end.
    first = np.searchsorted(-np.minimum.accumulate(ahead), -ahead - 1e-9)
    end = int(np.argmax(agree - agree[first]))
    count = agree[end] - agree[first[end]]
    if not count or count < share * least - 1e-9:
        return None
    inside = np.flatnonzero(same[first[end]:end]) + first[end]
    return int(inside[0]), int(inside[-1]) + 1


def find_items(words: Words, items: Items, least: int, share: float) -> dict[tuple[int, int], tuple[int, int, int]]:
    """(text, item) -> (first word, words, agreeing words) of the best overlap of each pair."""
    laid = [np.zeros((2, 0), dtype=np.int64)]
    for mask, (known, item_at), there in zip(items.masks, items.seeds, items.filters):
        hashes, at = seed_hashes(words, mask)
        maybe = there[_low_bits(hashes, there)]
        hashes, at = hashes[maybe], at[maybe]
        lo, hi = np.searchsorted(known, hashes), np.searchsorted(known, hashes, "right")
        laid.append(np.stack([np.repeat(at, hi - lo), item_at[ranges(lo, hi - lo)]]))
    at, item_at = np.concatenate(laid, axis=1)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    if not len(at):
        return found
    item = items.words.text[item_at]
    # Where the item's first word falls; all hits on one diagonal are one overlap.
    text, item, start = np.unique(np.stack([words.text[at], item, at - (item_at - items.words.first[item])]), axis=1)
    size = np.diff(items.words.first)[item]
    lo, hi = np.maximum(start, words.first[text]), np.minimum(start + size, words.first[text + 1])
    needed = share * np.minimum(least, size) - 1e-9
    group = np.cumsum(hi - lo) // _LAID_WORDS
    for rows in np.split(np.arange(len(lo)), np.flatnonzero(np.diff(group)) + 1):
        length = hi[rows] - lo[rows]
        own = ranges(lo[rows], length)
        same = words.hash[own] == items.words.hash[own + np.repeat(items.words.first[item[rows]] - start[rows], length)]
        edge = np.cumsum(length) - length
        count = np.add.reduceat(same, edge, dtype=np.int64)
        enough = np.flatnonzero(count >= needed[rows])
        for i in enough[np.argsort(-count[enough], kind="stable")].tolist():
            row = rows[i]
            pair = int(text[row]), int(item[row])
            if count[i] <= found.get(pair, (0, 0, 0))[2]:
                continue
            agree = same[edge[i]:edge[i] + length[i]]
            if overlap := best_overlap(agree, min(least, int(size[row])), share):
                first, end = overlap
                value = (int(lo[row] + first - words.first[text[row]]), end - first, int(agree[first:end].sum()))
                if value[2] > found.get(pair, (0, 0, 0))[2]:
                    found[pair] = value
    return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: int = 13, share: float = 0.8) -> DataFrame:
    """Overlaps between documents and benchmark items: ``doc_id, item_id, first_word, n_words, n_same``.

    Reads ``doc_id, text`` and ``item_id, text``.  Words are compared after lower-casing A-Z.  An
    overlap counts if ``share`` of its aligned words agree, and as many as ``share`` of ``least`` words
    or of the whole item if that is shorter.  There is one row for each pair of rows that overlap, with the
    longest agreement.  Null and empty texts overlap with nothing.  With a ``share`` under 0.8, overlaps
    whose replaced words leave no seed intact are not found.
    """
    def search(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            found = find_items(find_words(batch["text"], lower=True), items, least, share)
            if found:
                text, item = zip(*found)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(text)), pa.array([items.item_id[i] for i in item], pa.int64()),
                    *(pa.array(x, pa.int64()) for x in zip(*found.values()))], schema=_FOUND)

    ddl = "doc_id long, item_id long, first_word long, n_words long, n_same long"
    result = docs.sparkSession.createDataFrame([], ddl)
    for items in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        result = result.unionByName(docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text").mapInArrow(
            lambda b, shared=shared: search(b, shared.value), ddl))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: int = 13, share: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that no benchmark item overlaps."""
    schema = to_arrow_schema(docs.schema)

    def keep(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            found = find_items(find_words(batch["text"], lower=True), items, least, share)
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[text for text, _ in found]] = False
            yield batch.filter(pa.array(clean)).cast(schema)

    for items in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)
        docs = docs.mapInArrow(lambda b, shared=shared: keep(b, shared.value), docs.schema)
    return docs
