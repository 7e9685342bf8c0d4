"""Link documents whose sets of word shingles overlap, and group them by their links.

Two documents link when ``percent`` of their united shingles are common.  Then the sets
differ in few shingles, at most D.  A set's parity sketch deals its shingles to as many
places as its size band has and keeps the XOR of their hashes at each.  A shingle that only
one of two sets holds changes one place, so linked sketches differ in at most D places, and
of any D + 1 places that one of them orders first, they agree on at least one (pigeonhole).
Places with several shingles come first: they are rarer than those with one.

It shows some places more than D + 1, and so they agree on several: a few common passages
are not enough to make two documents candidates.

1. Equal sets are one node.  Nodes meet at the places that they share; those with too few such
   places cannot have a link and are left out before any text is moved.
2. Each node names one that it meets often as its hub.  Pairs of node and hub are verified on
   the texts, and the links joined to groups.
3. Where a meeting still holds more than one group, pairs between groups whose bit sketches do
   not rule them out are verified: first the closest pair of each node, then all that are left.
   No pair that could link is left out, and pairs inside a group need no look.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.packed import destinations, gather, pieces, to_bytes
from tunestar.llm.store import stored
from tunestar.llm.words import find_words, mix, runs_hash, slices

SHINGLE = 5
SMALLEST_SKETCH = 64
SMALLEST_BITS = 256
SHORT, LONG = 2, 4     # bits of a bit sketch for each shingle, at least
FEWEST_SHARED = 20     # linked sets share one place for so many shingles, at least
BLOCK_MEMBERS = 5_000    # of a meeting that one task compares with as many others
HELD_PAIRS = 200_000
SLICE = 1 << 20        # bytes of text looked at together, where nothing is packed
_NO_ID = np.iinfo(np.int64).max
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, 48-bit shingle hash) of each text's distinct shingles in order, and the size of each set.

    A text with fewer words than a shingle has one: all its words.  There may be 65,536 texts.
    """
    words = find_words(texts, lower=True)
    n = max(0, len(words) - SHINGLE + 1)
    at = np.flatnonzero(words.text[:n] == words.text[SHINGLE - 1:]) if n else np.zeros(0, np.int64)
    text, hashes = [words.text[at]], [runs_hash(words.hash, SHINGLE)[at]]
    count = np.diff(words.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(count == size)
        text.append(short)
        hashes.append(runs_hash(words.hash, size)[words.first[short]] if len(short) else np.zeros(0, np.uint64))
    # Text and hash in one number: sorting numbers is much faster than sorting pairs.
    both = _distinct(_join(np.concatenate(text), np.concatenate(hashes) >> np.uint64(16)))
    text, hashes = _split(both)
    return text, hashes, np.bincount(text, minlength=len(texts))


def _join(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    return (text.astype(np.uint64) << np.uint64(48)) | value


def _split(both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (both >> np.uint64(48)).astype(np.int64), both & np.uint64((1 << 48) - 1)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def set_names(text: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set: equal sets have equal names."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + _ODD), dtype=np.uint64)))
    end = np.cumsum(size)
    return (mix(total[end] - total[end - size]) + size.astype(np.uint64)).view(np.int64)


def bit_sketches(text: np.ndarray, hashes: np.ndarray, size: np.ndarray, bits_each: int = LONG) -> list[np.ndarray]:
    """For each set: parity of its shingles at ``bits_each`` to twice that times as many places, in 64-bit words."""
    bits = np.maximum(SMALLEST_BITS, 1 << np.ceil(np.log2(bits_each * np.maximum(size, 1))).astype(np.int64))
    end = np.cumsum(bits)
    cell, count = np.unique((end - bits)[text] + (hashes.astype(np.int64) & (bits[text] - 1)), return_counts=True)
    cell = cell[count % 2 == 1]
    sketch = np.zeros(int(bits.sum()) // 64, dtype=np.uint64)
    np.bitwise_or.at(sketch, cell // 64, np.uint64(1) << (cell % 64).astype(np.uint64))
    return np.split(sketch, end[:-1] // 64)


def folded(sketches: np.ndarray) -> np.ndarray:
    """Sketches of half the length: parities of half as many places."""
    half = sketches.shape[-1] // 2
    return sketches[..., :half] ^ sketches[..., half:]


def sketch_places(text: np.ndarray, hashes: np.ndarray, size: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, place value) of the places that each set shows to others, once for each band it can link in."""
    largest = size * 100 // percent
    band = np.where(size < SMALLEST_SKETCH, 0, np.floor(np.log2(np.maximum(size, 1))).astype(np.int64))
    for step in (0, 1):
        # The larger of two sets names their band; a set also shows itself one band above if a partner may be there.
        own = band if step == 0 else np.where(band == 0, int(np.log2(SMALLEST_SKETCH)), band + 1)
        there = size > 0 if step == 0 else largest >= 1 << own
        top = np.where(own == 0, SMALLEST_SKETCH, 2 << own) - 1
        differ = (size + np.minimum(largest, top)) * (100 - percent) // (100 + percent)
        use = there[text]
        t, h = text[use], hashes[use]
        if not len(t):
            continue
        # The first bits of a hash are its place, so places are in order already.  In the lowest
        # band every shingle has a place of its own.
        place = h >> np.where(own == 0, 0, 48 - own).astype(np.uint64)[t]
        head = np.flatnonzero(np.append(True, (t[1:] != t[:-1]) | (place[1:] != place[:-1])))
        count = np.diff(np.append(head, len(t)))
        value = np.bitwise_xor.reduceat(mix(h), head)
        value = mix(value + place[head] * _ODD + own[t[head]].astype(np.uint64)) >> np.uint64(20)
        value |= (15 - np.minimum(count, 15)).astype(np.uint64) << np.uint64(44)
        t, value = _split(np.sort(_join(t[head], value)))
        shown = np.arange(len(t)) - np.searchsorted(t, t) <= (differ + differ // 4)[t]
        yield t[shown], value[shown]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, size=SLICE)):
        text, hashes, size = shingle_sets(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["tag"], pa.array(size), pa.array(set_names(text, hashes, size))],
            names=["doc_id", "tag", "n_shingles", "node"])


def _show(batches: Iterator[pa.RecordBatch], percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b)):
        text, hashes, size = shingle_sets(batch["text"])
        # Equal sets are one node: the first of them stands for all in this slice.
        first = np.zeros(batch.num_rows, dtype=bool)
        first[np.unique(set_names(text, hashes, size), return_index=True)[1]] = True
        use = first[text]
        shown = list(sketch_places(text[use], hashes[use], size, percent))
        if not shown:
            continue
        text, value = (np.concatenate(x) for x in zip(*shown))
        part = (value % np.uint64(parts)).astype(np.int64)
        order = np.argsort(_join(part, value)) if parts <= 1 << 16 else np.lexsort((value, part))
        doc, value, part = np.asarray(batch["doc_id"].fill_null(_NO_ID))[text[order]], value[order], part[order]
        cuts = list(pieces(part))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _, _ in cuts], pa.int32()),
                                          pa.array([to_bytes(value[a:b]) for _, a, b in cuts], pa.binary()),
                                          pa.array([to_bytes(doc[a:b]) for _, a, b in cuts], pa.binary())],
                                         names=["part", "value", "doc"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents that share a place, and how many places they share.

    A meeting is named by its documents, so the many places that the same ones share are one meeting.
    """
    got = gather(batches, {"value": np.uint64, "doc": np.int64})
    if not len(got["doc"]):
        return
    order = np.argsort(got["value"])
    value, doc = got["value"][order], got["doc"][order]
    head = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    count = np.diff(np.append(head, len(value)))
    members = np.add.reduceat(mix(doc.view(np.uint64)), head)
    _, once, places = np.unique(members, return_index=True, return_counts=True)
    weight = np.zeros(len(head), dtype=np.int64)
    weight[once] = places
    weight[count == 1] = 0
    use = np.repeat(weight > 0, count)
    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(members.view(np.int64), count)[use]), pa.array(doc[use]),
                                      pa.array(np.repeat(weight, count)[use])], names=["meeting", "doc", "places"])


def candidates(met: DataFrame, nodes: DataFrame) -> DataFrame:
    """``meeting, node, places`` of the nodes that share enough places with others to have a link.

    ``nodes`` names the node and size of each document.
    """
    # The same documents may meet in the ranges of several tasks.
    met = met.groupBy("meeting", "doc").agg(F.sum("places").alias("places"))
    members = (met.join(nodes.select("doc", "node", "n_shingles"), "doc")
               .groupBy("meeting", "node").agg(F.max("places").alias("places"), F.max("n_shingles").alias("size")))
    members = stored(members, "near_meetings")
    alive = (members.groupBy("node").agg(F.sum("places").alias("n"), F.max("size").alias("size"))
             .where(F.col("n") >= F.floor(F.col("size") / FEWEST_SHARED)).select("node"))
    left = stored(members.drop("size").join(alive, "node"), "near_members")
    several = left.groupBy("meeting").agg(F.count("*").alias("n")).where("n > 1").select("meeting")
    return stored(left.join(several, "meeting"), "near_members")


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (s for b in batches for s in slices(b, size=SLICE)):
        text, hashes, size = shingle_sets(batch["text"])
        names = set_names(text, hashes, size)
        sketches = [pa.array([x.tobytes() for x in bit_sketches(text, hashes, size, n)], pa.binary()) for n in (SHORT, LONG)]
        # An id may have several texts; only the one that stands for its node is wanted.
        wanted = pa.array(names == batch["node"].to_numpy())
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(size), *sketches, batch["text"]],
                                         names=["node", "size", "short", "long", "text"]).filter(wanted)


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that link, by their sets' names."""
    for batch in (s for b in batches for s in slices(b, "text_a", "text_b", size=SLICE)):
        text_a, hash_a, size_a = shingle_sets(batch["text_a"])
        text_b, hash_b, size_b = shingle_sets(batch["text_b"])
        every = np.sort(np.concatenate((_join(text_a, hash_a), _join(text_b, hash_b))))
        both = _split(every[1:][every[1:] == every[:-1]])[0]
        common = np.bincount(both, minlength=batch.num_rows)
        link = (common > 0) & (100 * common >= percent * (size_a + size_b - common))
        yield batch.select(["a", "b"]).filter(pa.array(link))


def _between_groups(batches: Iterator[pa.RecordBatch], percent: int, closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes of one block but different groups that their bit sketches do not rule out.

    Nodes of side 1 are compared with those of side 0, and nodes of side 2 with each other.  ``closest``
    keeps only the pair with the most similar sketches of each node.  A pair may come more than once.
    """
    rest, seen = None, set()

    def found() -> pa.RecordBatch:
        a, b = zip(*seen)
        seen.clear()
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def heads(rows: pa.Table) -> list[int]:
        meeting, block = rows["meeting"].to_numpy(), rows["block"].to_numpy()
        return [0, *(np.flatnonzero((meeting[1:] != meeting[:-1]) | (block[1:] != block[:-1])) + 1).tolist()]

    def compare(node: np.ndarray, group: np.ndarray, size: np.ndarray, side: np.ndarray, sketches: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        length = np.array([len(x) for x in sketches])
        # Sketches are as long as their set's size asks for; linked sets differ by one step at most.
        rows = {n: np.flatnonzero(length == n) for n in np.unique(length).tolist()}
        stack = {n: np.stack([sketches[i] for i in at]) for n, at in rows.items()}
        halves = {n: folded(x) for n, x in stack.items() if n // 2 in rows}
        for i in np.flatnonzero(side > 0):
            n, best = int(length[i]), (2.0, 0)
            for other in (n // 2, n, 2 * n):
                if other not in rows:
                    continue
                at = rows[other]
                mine, theirs = (folded(sketches[i]) if other < n else sketches[i]), (halves[other] if other > n else stack[other])
                limit = (size[i] + size[at]) * (100 - percent) // (100 + percent)
                near = (group[at] != group[i]) & (np.abs(size[at] - size[i]) <= limit) & ((side[at] == 0) | ((side[i] == 2) & (closest | (at > i))))
                at, limit = at[near], limit[near]
                if not len(at):
                    continue
                differ = np.bitwise_count(theirs[near] ^ mine).sum(axis=1) / np.maximum(limit, 0.5)
                if closest:
                    k = int(np.argmin(differ))
                    best = min(best, (float(differ[k]), int(node[at[k]])))
                else:
                    seen.update((min(node[i], x), max(node[i], x)) for x in node[at[differ <= 1]].tolist())
            if best[0] <= 1:
                seen.add((min(node[i], best[1]), max(node[i], best[1])))
            if len(seen) >= HELD_PAIRS:
                yield found()

    def blocks(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [rows[c].to_numpy() for c in ("node", "root", "size", "side")]
        sketches = [np.frombuffer(x, np.uint64) for x in rows["sketch"].to_pylist()]
        edges = [*heads(rows), rows.num_rows] if rows.num_rows else []
        for lo, hi in zip(edges, edges[1:]):
            yield from compare(*[c[lo:hi] for c in columns], sketches[lo:hi])

    for batch in batches:
        rows = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        last = heads(rows)[-1]
        yield from blocks(rows.slice(0, last))
        rest = rows.slice(last)
    if rest is not None and rest.num_rows:
        yield from blocks(rest)
    if seen:
        yield found()


def open_meetings(members: DataFrame) -> DataFrame:
    """Members (meeting, node, root) of meetings with more than one group.

    ``top`` marks the largest group, whose members need no look at each other.  They are dealt to ``tops``
    blocks and all others to ``others`` blocks.
    """
    largest = (members.groupBy("meeting", "root").agg(F.count("*").alias("n")).groupBy("meeting")
               .agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("top")).where("groups > 1"))
    blocks = lambda n: F.ceil(n / BLOCK_MEMBERS).cast("int")
    largest = largest.select("meeting", F.col("top.root").alias("top"), blocks(F.col("top.n")).alias("tops"),
                             blocks(F.col("n") - F.col("top.n")).alias("others"))
    return members.join(largest, "meeting").select("meeting", "node", "root", (F.col("root") == F.col("top")).alias("top"), "tops", "others")


def in_blocks(members: DataFrame) -> DataFrame:
    """One row for each ``block`` that a member of an open meeting is compared in, and its ``side`` there.

    Each block of the largest group meets each block of the others, and these meet each other, so every
    pair is in one block and no task compares more than two blocks.
    """
    own = F.pmod(F.xxhash64("node"), F.when(F.col("top"), F.col("tops")).otherwise(F.col("others"))).cast("int")
    every = lambda n, f: F.transform(F.sequence(F.lit(0), F.col(n) - 1), f)
    name = lambda kind, i, j: F.concat_ws(" ", F.lit(kind), i, j)
    place = lambda block, side: F.struct(block.alias("block"), F.lit(side).alias("side") if isinstance(side, int) else side.alias("side"))
    with_others = every("others", lambda j: place(name("top", F.col("own"), j), 0))
    with_top = every("tops", lambda i: place(name("top", i, F.col("own")), 1))
    among = every("others", lambda j: place(name("rest", F.least("own", j), F.greatest("own", j)),
                                            F.when(F.col("own") == j, 2).otherwise((F.col("own") > j).cast("int"))))
    return (members.withColumn("own", own).select("meeting", "node", "root", F.inline(F.when(F.col("top"), with_others)
                                                                                      .otherwise(F.concat(with_top, among)))))


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (a, b): nodes joined by edges share the smallest node as root."""
    both = stored(edges.union(edges.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
                   .select("node", F.least("node", "root").alias("root")), "roots")
    while True:
        near = (both.join(roots, both["b"] == roots["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        step = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("above"))
        new = stored(step.join(above, "next").select("node", F.least("next", "above").alias("root"), "old"), "roots")
        if new.where("root <> old").isEmpty():
            return new.select("node", "root")
        roots = new.select("node", "root")


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, tag, n_shingles, root`` of every row: linked rows have the same root; ``tag`` hashes the text."""
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = stored(texts.withColumn("tag", F.hash("text"))
                     .mapInArrow(_profile, "doc_id long, tag int, n_shingles long, node long"), "near_profile")
    parts = destinations(docs)
    met = (texts.mapInArrow(lambda b: _show(b, percent, parts), "part int, value binary, doc binary")
           .repartitionById(parts, F.col("part")).mapInArrow(_meet, "meeting long, doc long, places long"))
    nodes = profile.where("n_shingles > 0").select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), "node", "n_shingles")
    meetings = candidates(stored(met, "near_places"), nodes)
    # One document stands for each node; only its text is moved.
    chosen = stored(nodes.join(meetings.select("node").distinct(), "node").groupBy("node").agg(F.min("doc").alias("doc")), "near_chosen")
    described = stored(texts.withColumn("doc", F.coalesce("doc_id", F.lit(_NO_ID))).join(chosen, "doc").select("node", "text")
                       .mapInArrow(_describe, "node long, size long, short binary, long binary, text string"), "near_texts")

    def verified(pairs: DataFrame) -> DataFrame:
        # Written first, so that Spark knows how few they are: then texts without a pair stay in place.
        pairs = stored(pairs, "near_pairs")
        for s in "ab":
            pairs = pairs.join(described.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")), s)
        return stored(pairs.select("a", "b", "text_a", "text_b").mapInArrow(lambda b: _verify(b, percent), "a long, b long"), "near_links")

    first = meetings.groupBy("meeting").agg(F.min("node").alias("hub"))
    hubs = (meetings.join(first, "meeting").where("node <> hub").groupBy("node", "hub").agg(F.sum("places").alias("n"))
            .groupBy("node").agg(F.max_by("hub", "n").alias("hub")))
    found = verified(hubs.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    roots = connected(found)
    # Most groups that belong together join over their closest pairs; only then are all pairs looked at.
    members = meetings.select("meeting", "node")
    for closest, sketch in ((True, "short"), (False, "long")):
        grouped = members.join(roots, "node", "left").select("meeting", "node", F.coalesce("root", "node").alias("root"))
        pairs = (in_blocks(open_meetings(grouped)).join(described.select("node", "size", F.col(sketch).alias("sketch")), "node")
                 .repartition(parts, "meeting", "block").sortWithinPartitions("meeting", "block")
                 .mapInArrow(lambda b, closest=closest: _between_groups(b, percent, closest), "a long, b long"))
        more = verified(pairs.distinct())
        if not more.isEmpty():
            found = found.unionByName(more)
            roots = connected(found)
    return (profile.join(roots, "node", "left")
            .select("doc_id", "tag", "n_shingles", F.coalesce("root", "node").alias("root")))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents that link, directly or through others.

    Reads ``doc_id`` and ``text``; returns one row for each input row: ``doc_id, n_shingles,
    component_id``.  Words are lower-cased in A-Z; a set holds the distinct runs of five words, or all
    words of a shorter text.  Documents link when ``percent`` of their united shingles are common.
    ``component_id`` is the smallest id in the group.  A text without words has an empty set and links
    with nothing; a null id is never the smallest of a group.  Other columns are ignored.
    """
    grouped = _grouped(docs, percent)
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return (grouped.join(smallest, "root")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def keep_one_of_each(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents, with all their columns, less all but one of each group of near duplicates.

    The row with the smallest id stays (null counts as largest).  Texts without words all stay.
    """
    grouped = stored(_grouped(docs, percent).where("n_shingles > 0")
                     .select("root", F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "tag").alias("row")), "near_groups")
    first = grouped.groupBy("root").agg(F.min("row").alias("first"))
    rows = stored(grouped.join(first, "root").groupBy("row").agg(F.count("*").alias("n"), F.any_value(F.col("row") == F.col("first"))
                                                                 .alias("stays")), "near_rows")
    row = F.struct(F.coalesce(docs["doc_id"].cast("long"), F.lit(_NO_ID)).alias("id"), F.hash(docs["text"]).alias("tag"))
    gone, again = (rows.where(which).select("row") for which in ("NOT stays", "stays AND n > 1"))
    kept = docs.join(gone, row == gone["row"], "left_anti")
    if again.isEmpty():
        return kept
    # Rows that repeat both id and text are told apart by nothing; one of them stays.
    return (kept.join(again, row == again["row"], "left_anti")
            .unionByName(kept.join(again, row == again["row"], "left_semi").dropDuplicates(["doc_id", "text"])))
