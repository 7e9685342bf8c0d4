"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tunestar.llm import near


def sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=75):
    group, found = list(range(len(rows))), [sets(t) for _, t in rows]

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(found):
        for j, b in enumerate(found[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    ids = {}
    for i, (d, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(d)
    low = lambda i: min((d for d in ids[root(i)] if d is not None), default=None)
    return [(d, len(found[i]), low(i) if found[i] else d) for i, (d, _) in enumerate(rows)]


def made_up_rows():
    """Families of edited copies, some near the border, and a passage that many unrelated texts share."""
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(1, 5)))
    passage, rows = [word() for _ in range(60)], []
    for _ in range(45):
        base = [word() for _ in range(rnd.choice([3, 6, 12, 40, 70, 130, 300, 700]))]
        for _ in range(rnd.choice([1, 2, 3, 12])):
            text = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 35)):
                at = rnd.randrange(len(text) + 1)
                text[at:at + rnd.randint(0, 2)] = [word() for _ in range(rnd.randint(0, 2))]
            rows.append(" ".join(text).upper() if rnd.random() < 0.2 else "\n".join(text))
    for _ in range(120):
        own = [word() for _ in range(rnd.choice([10, 100, 200]))]
        at = rnd.randrange(len(own))
        rows.append(" ".join(own[:at] + passage + own[at:]))
    rows += ["", None, " \n", "a", "A", "a b", "a b c d", "a b c d e", rows[0], rows[0]]
    rnd.shuffle(rows)
    rows = [(i * 3, t) for i, t in enumerate(rows)]
    return rows + [(6, rows[9][1]), (6, "other words here"), (None, rows[5][1]), (None, "alone in the world today ok"), rows[7]]


@pytest.mark.parametrize("block", [near.BLOCK_MEMBERS, 2])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_MEMBERS", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int").repartition(4)
    key = lambda r: tuple((x is not None, x) for x in r)
    got = sorted(map(tuple, near.near_duplicates(docs).collect()), key=key)
    assert got == sorted(expected(rows), key=key)


@pytest.mark.parametrize("group", [lambda d: 0 if d < 1000 else d, lambda d: d, lambda d: d % 2])
def test_every_pair_between_groups_is_in_one_small_block(spark, monkeypatch, group):
    """One large group, many groups of one, and two large groups."""
    monkeypatch.setattr(near, "BLOCK_MEMBERS", 100)
    rows = [(1, d, group(d)) for d in range(1003)] + [(2, d, 0) for d in range(50)]
    members = spark.createDataFrame(rows, "meeting long, node long, root long")
    blocks = {}
    for r in near.in_blocks(near.open_meetings(members)).collect():
        assert r.meeting == 1
        blocks.setdefault(r.block, []).append((r.node, r.side))
    assert max(map(len, blocks.values())) < 300
    seen = set()
    for b in blocks.values():
        compared = [(x, y) for x, s in b if s for y, t in b if t == 0 or (s == 2 and t == 2 and x < y)]
        pairs = {(min(p), max(p)) for p in compared}
        assert not pairs & seen
        seen |= pairs
    assert seen >= {(x, y) for x in range(1003) for y in range(x + 1, 1003) if group(x) != group(y)}


def test_one_of_each_group_stays(spark):
    rows = [r for r in made_up_rows() if r[1] != "other words here"]
    docs = spark.createDataFrame([(d, t, i) for i, (d, t) in enumerate(rows)], "doc_id long, text string, row int")
    kept = near.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    want = expected(rows)
    groups = {c for (d, n, c), (_, t) in zip(want, rows) if n and c is not None}
    empty = [r for r in rows if not (r[1] or "").strip()]
    alone = [r for r in rows if r[1] == "alone in the world today ok"]
    assert sorted(d for d, t in got if (t or "").strip() and d is not None) == sorted(groups)
    assert [r for r in got if r[0] is None] == alone
    assert len(got) == len(groups) + len(alone) + len(empty)


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("size", [1, 5, 47, 48, 63, 64, 90, 127, 128, 500, 2000])
def test_sets_at_the_border_meet(size):
    """Sets that just link share as many places as candidates must, whichever of them is larger."""
    rnd = np.random.default_rng(size)
    for _ in range(30):
        a = rnd.integers(0, 1 << 48, size, dtype=np.uint64)
        lost = rnd.integers(0, size // 4 + 1)
        room = (100 * (size - lost) // 75) - size
        b = np.concatenate((a[lost:], rnd.integers(0, 1 << 48, rnd.integers(0, room + 1) if room > 0 else 0, dtype=np.uint64)))
        assert 100 * (size - lost) >= 75 * (len(a) + len(b) - (size - lost))
        shown = []
        for x in (a, b):
            places = near.sketch_places(np.zeros(len(x), np.int64), np.sort(x), np.array([len(x)]), 75)
            shown.append({int(v) for _, values in places for v in values})
        assert len(shown[0] & shown[1]) >= max(1, max(len(a), len(b)) // near.FEWEST_SHARED)


def test_bit_sketches_never_rule_out_a_link():
    texts = pa.array([t for _, t in made_up_rows()[:120]])
    text, hashes, size = near.shingle_sets(texts)
    sketch = near.bit_sketches(text, hashes, size)
    found = [sets(t) for t in texts.to_pylist()]
    assert size.tolist() == [len(s) for s in found]
    use = np.flatnonzero(size)
    for i in use:
        for j in use[use < i]:
            a, b = sorted((sketch[i], sketch[j]), key=len)
            while len(b) > len(a):
                b = near.folded(b)
            assert np.bitwise_count(a ^ b).sum() <= len(found[i] ^ found[j])
    block = pa.record_batch({"meeting": np.zeros(len(use), int), "block": np.zeros(len(use), int), "node": use, "root": use, "size": size[use],
                             "side": np.full(len(use), 2), "sketch": pa.array([sketch[i].tobytes() for i in use], pa.binary())})
    links = {(j, i) for i in use for j in use[use < i] if 100 * len(found[i] & found[j]) >= 75 * len(found[i] | found[j])}
    pairs = lambda closest: {(r["a"], r["b"]) for b in near._between_groups(iter([block]), 75, closest) for r in b.to_pylist()}
    assert links and links <= pairs(False) and len(pairs(False)) < 2 * len(links)
    assert {x for p in links for x in p} <= {x for p in pairs(True) for x in p}
