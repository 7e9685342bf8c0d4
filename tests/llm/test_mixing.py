"""The source mix: targets by hand, totals near them, limits, reruns."""

import random
from collections import defaultdict

import pytest

from tunestar.llm import mixing


def targets_by_hand(sizes, weights, share, most):
    """Give out the total by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def made_up_docs():
    rnd = random.Random(2)
    names = ["a", "B", "é", "zz", None, "\U0001F600", "�"]
    rows = [(i, "w " * int(rnd.expovariate(1 / 60)), names[min(int(rnd.expovariate(0.6)), 6)]) for i in range(3000)]
    return rows + [(5, None, "a"), (None, "x y", "B"), (3000, "", "a"), (3001, "q", "only"), *rows[:4]]


@pytest.mark.parametrize("block", [20_000, 100])
def test_totals_meet_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = targets_by_hand(sizes, (3, 1, 2), 1.5, 2)
    got = mixing.plan_mix(docs).collect()
    assert len(got) == len(rows)
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in got)
    taken = defaultdict(int)
    for r in got:
        taken[r.source_size, round(r.target, 3)] += r.taken
    assert set(taken) == {(sizes[s], round(t, 3)) for s, t in want.items()}
    for (_, target), n in taken.items():
        assert abs(n - target) <= max(3, 0.01 * target)
    assert sorted(map(str, got)) == sorted(map(str, mixing.plan_mix(docs.repartition(7)).collect()))


def test_mixed_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", i) for i in range(100)] + [(7, None, None, 1)],
                                 "doc_id long, text string, source string, place int")
    got = mixing.mix_sources(docs)
    assert got.columns == docs.columns
    assert 149 <= got.count() <= 151


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.plan_mix(empty).count() == 0 == mixing.mix_sources(empty).count()


def test_cube_keeps_both_totals():
    rnd = random.Random(1)
    size = [rnd.randint(1, 500) for _ in range(400)]
    share = mixing.settle(size, [0.3] * 400, rnd, last=False)
    assert sum(0 < x < 1 for x in share) <= 2
    assert sum(share) == pytest.approx(120)
    assert sum(s * x for s, x in zip(size, share)) == pytest.approx(0.3 * sum(size))
