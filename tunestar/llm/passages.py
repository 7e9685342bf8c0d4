"""Remove passages that an earlier document already holds.

A window is ``length`` consecutive words of one document.  A word goes when a
window covers it whose word sequence also starts in a document with a smaller
``doc_id``.  All documents are both searched and searched for.

Every window is routed by its anchor, the smallest hash among the short word
groups inside it, so equal windows meet wherever they stand and neighbouring
windows mostly travel together: one anchor, document and position for a run of
windows, and the hash of all its words for each window.  A task first settles the runs that
repeat within its own slice of documents, so a passage that a large share of
the documents holds reaches its owner once for each slice, not once for each copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.packed import destinations, gather, pieces, ranges, to_bytes
from tunestar.llm.words import find_words, runs_hash, slices

ANCHOR_WORDS = 4
_RUN = {"anchor": np.uint64, "doc": np.int64, "tag": np.int32, "pos": np.int32, "size": np.int32}
_KNOWN = {"k_doc": np.int64, "k_tag": np.int32, "k_pos": np.int32, "k_size": np.int32}
_PACKED = pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in (*_RUN, "windows", *_KNOWN))])
_FOUND = pa.schema([("doc", pa.int64()), ("tag", pa.int32()), ("pos", pa.int32()), ("size", pa.int32())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                   ("text", pa.string())])
_LAST = np.iinfo(np.int64).max


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _runs(batch: pa.RecordBatch, length: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Runs of neighbouring windows with one anchor, and the hashes of all their windows."""
    words = find_words(batch["text"])
    if len(words) < length:
        return {n: np.zeros(0, t) for n, t in _RUN.items()}, np.zeros(0, np.uint64)
    inside = np.flatnonzero(words.text[:len(words) - length + 1] == words.text[length - 1:])
    anchor = _smallest(runs_hash(words.hash, ANCHOR_WORDS), length - ANCHOR_WORDS + 1)[inside]
    text = words.text[inside]
    new = np.ones(len(inside), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    head = np.flatnonzero(new)
    doc = np.asarray(batch["doc_id"].fill_null(_LAST))
    return {
        "anchor": anchor[head], "doc": doc[text[head]], "tag": np.asarray(batch["tag"])[text[head]],
        "pos": (inside[head] - words.first[text[head]]).astype(np.int32),
        "size": np.diff(np.append(head, len(inside))).astype(np.int32),
    }, runs_hash(words.hash, length)[inside]


def _send(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        run, window = _runs(batch, length)
        if not len(window):
            continue
        first = np.cumsum(run["size"]) - run["size"]
        # Runs with the same windows: all but those of the smallest document are settled here.
        same = np.add.reduceat(window, first) + run["anchor"]
        order = np.lexsort((run["pos"], run["tag"], run["doc"], same))
        sorted_doc = run["doc"][order]
        head = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
        smallest = np.repeat(sorted_doc[head], np.diff(np.append(head, len(order))))
        again = np.append(False, np.all([x[order][1:] == x[order][:-1] for x in
                                         (same, run["doc"], run["tag"], run["pos"])], axis=0))
        known, asked = order[(sorted_doc > smallest) & ~again], order[(sorted_doc == smallest) & ~again]

        part = (run["anchor"][asked] % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((run["anchor"][asked], part))
        asked, part = asked[order], part[order]
        rows = []
        for p, lo, hi in pieces(part):
            own = asked[lo:hi]
            rows.append({"part": p, "windows": to_bytes(window[ranges(first[own], run["size"][own])]),
                         **{n: to_bytes(run[n][own]) for n in _RUN}})
        if len(known):
            # What is already settled travels along with any of the rows.
            rows.append({"part": int(run["anchor"][known[0]] % np.uint64(parts)),
                         **{f"k_{n}": to_bytes(run[n][known]) for n in ("doc", "tag", "pos", "size")}})
        yield pa.RecordBatch.from_pylist(rows, schema=_PACKED)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that also start in a document with a smaller id."""
    got = gather(batches, {**_RUN, "windows": np.uint64, **_KNOWN})
    if len(got["k_doc"]):
        yield pa.RecordBatch.from_arrays([pa.array(got[n]) for n in _KNOWN], schema=_FOUND)
    run, size = np.repeat(np.arange(len(got["size"])), got["size"]), got["size"]
    if not len(run):
        return
    # Windows are equal if both the anchor and the hash of all words are.
    anchor, window = got["anchor"][run], got.pop("windows")
    order = np.lexsort((anchor, window))
    anchor, window = anchor[order], window[order]
    head = np.flatnonzero(np.append(True, (window[1:] != window[:-1]) | (anchor[1:] != anchor[:-1])))
    doc = got["doc"][run[order]]
    repeated = np.zeros(len(run), dtype=bool)
    repeated[order] = doc > np.repeat(np.minimum.reduceat(doc, head), np.diff(np.append(head, len(doc))))
    at = np.flatnonzero(repeated)
    if len(at):
        new = np.append(True, (at[1:] != at[:-1] + 1) | (run[at[1:]] != run[at[:-1]]))
        head = np.flatnonzero(new)
        own = run[at[head]]
        first = (np.cumsum(size) - size)[own]
        yield pa.RecordBatch.from_arrays([
            pa.array(got["doc"][own]), pa.array(got["tag"][own]),
            pa.array((got["pos"][own] + at[head] - first).astype(np.int32)),
            pa.array(np.diff(np.append(head, len(at))).astype(np.int32))], schema=_FOUND)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        texts, words, removed = [], [], []
        for text, found in zip(batch["text"], batch["found"]):
            own = (text.as_py() or "").encode().split()
            words.append(len(own))
            if found.is_valid:
                gone = np.zeros(len(own) + 1, dtype=np.int64)
                pos = found.values.field("pos").to_numpy()
                np.add.at(gone, pos, 1)
                np.add.at(gone, pos + found.values.field("size").to_numpy() + length - 1, -1)
                own = [own[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            removed.append(words[-1] - len(own))
            texts.append(b" ".join(own).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words, pa.int64()),
                                          pa.array(removed, pa.int64()), pa.array(texts, pa.string())], schema=_KEPT)


def remove_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Documents without the words of passages that a document with a smaller id also holds.

    Reads ``doc_id`` and ``text``; returns ``doc_id, n_words, n_removed, text``, one row for
    each input row, where ``text`` is the kept words joined by one space.  Windows are judged
    on the input, not on what is left.  A null text has no words; a null ``doc_id`` counts as
    larger than all others; rows that share a ``doc_id`` never remove each other's words.
    Other columns are ignored.
    """
    if length <= ANCHOR_WORDS:
        raise ValueError(f"length must be over {ANCHOR_WORDS}")
    parts = destinations(docs)
    # Documents that share an id are told apart by a hash of their text.
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.hash("text").alias("tag"))
    packed = keyed.mapInArrow(lambda b: _send(b, length, parts),
                              "part int, " + ", ".join(f"{n} binary" for n in _PACKED.names[1:]))
    found = (packed.repartitionById(parts, F.col("part"))
             .mapInArrow(_settle, "doc long, tag int, pos int, size int")
             .groupBy("doc", "tag").agg(F.collect_list(F.struct("pos", "size")).alias("found")))
    same = (F.coalesce("doc_id", F.lit(_LAST)) == F.col("doc")) & (keyed["tag"] == found["tag"])
    return (keyed.join(found, same, "left").select("doc_id", "text", "found")
            .mapInArrow(lambda b: _cut(b, length), "doc_id long, n_words long, n_removed long, text string"))
