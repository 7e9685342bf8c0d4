"""Benchmark search: planted items with replaced words are found, clean texts are not."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tunestar.llm import benchmarks


def made_up_texts():
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(1, 6)))
    items = [(i, [word() for _ in range(rnd.randint(13, 50))]) for i in range(40)]
    items[7] = (7, items[6][1])
    docs, want = [], set()
    for d in range(300):
        words = [word() for _ in range(rnd.choice([0, 3, 30, 200]))]
        if d % 3 == 0:
            item, text = rnd.choice(items)
            text = list(text)
            for first in range(0, len(text), 13):
                # One word in 13 at random places: any stretch of 13 words has at most two.
                text[min(len(text) - 1, first + rnd.randrange(13))] = "REPLACED"
            at = rnd.randint(0, len(words))
            words[at:at] = [w.upper() for w in text]
            want |= {(d, item)} if item not in (6, 7) else {(d, 6), (d, 7)}
        docs.append((d, rnd.choice([" ", "\n"]).join(words)))
    return docs, [(i, " ".join(w)) for i, w in items], want


def test_planted_items_are_found(spark, monkeypatch):
    docs, items, want = made_up_texts()
    items += [(100, None), (101, ""), (102, "too short")]
    docs += [(1000, None), (None, items[0][1]), (1001, "too short")]
    want.add((1001, 102))
    docs_df = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, item_id int").repartition(3)
    items_df = spark.createDataFrame(items, "item_id long, text string")
    for size in (500_000, 300):
        monkeypatch.setattr(benchmarks, "BLOCK_WORDS", size)
        got = benchmarks.find_benchmark_items(docs_df, items_df).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.item_id) for r in got) == sorted(want | {(-1, 0)})
        assert all(0.8 * r.n_words <= r.n_same <= r.n_words for r in got)
        clean = benchmarks.drop_contaminated(docs_df, items_df)
        assert clean.columns == docs_df.columns
        assert sorted(r.doc_id for r in clean.collect()) == sorted(d for d, _ in docs if d is not None and d not in {w for w, _ in want})


def test_two_replaced_words_among_thirteen_leave_a_seed():
    for gone in itertools.combinations(range(13), 2):
        assert any(not set(gone) & {first + i for i in mask}
                   for mask in benchmarks.MASKS for first in range(13 - mask[-1]))


def test_every_valid_stretch_leaves_a_seed():
    for size, replaced in ((9, 1), (10, 2), (15, 3), (20, 4)):
        for gone in itertools.combinations(range(size), replaced):
            assert any(not set(gone) & {first + i for i in mask}
                       for mask in benchmarks.MASKS for first in range(size - mask[-1]))


def test_best_overlap_tries_every_stretch():
    # 11 of the first 13 words agree and 8 of the next 13.
    assert benchmarks.best_overlap(np.array([*map(int, "1101111011111" "0101101101101")], bool), 13, 0.8)
    rnd = random.Random(3)
    for _ in range(500):
        same = np.array([rnd.random() < 0.75 for _ in range(rnd.randint(1, 40))])
        most = max((int(same[a:b].sum()) for a in range(len(same)) for b in range(a + 1, len(same) + 1)
                    if 5 * same[a:b].sum() >= 4 * max(13, b - a)), default=0)
        got = benchmarks.best_overlap(same, 13, 0.8)
        assert most == (int(same[slice(*got)].sum()) if got else 0)
        assert not got or 5 * most >= 4 * (got[1] - got[0])


@pytest.mark.parametrize("length", range(1, 13))
def test_short_items_are_found(spark, length):
    item = [f"w{i}" for i in range(length)]
    [items] = benchmarks.benchmark_blocks(spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    for replaced in range(3):
        for gone in itertools.combinations(range(length), replaced):
            text = " ".join(["x", *("y" if i in gone else w for i, w in enumerate(item)), "z"])
            found = benchmarks.find_items(benchmarks.find_words(pa.array([text])), items, 13, 0.8)
            assert bool(found) == (5 * (length - replaced) >= 4 * length)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 20)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a " * 20)], "item_id long, text string")
    assert benchmarks.find_benchmark_items(docs.limit(0), items).count() == 0
    assert benchmarks.find_benchmark_items(docs, items.limit(0)).count() == 0
    assert benchmarks.drop_contaminated(docs, items.limit(0)).count() == 1
