"""The divergence of sources against a plain count over every term and every two sources."""

from __future__ import annotations

import random
import re
from collections import Counter

from tunestar.llm import divergence

SCHEMA = "lang string, source string, text string, term int, n int"
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _expected(rows):
    rows = [tuple(v or "" for v in r[:3]) for r in rows]
    out = []
    for lang in {r[0] for r in rows}:
        texts = [(s, [_lower(t) for t in TERMS.findall(text)]) for l, s, text in rows if l == lang]
        docs = Counter(t for _, found in texts for t in set(found))
        kept = [t for t, n in docs.items() if n >= 3]
        groups = {s: Counter(t for s2, found in texts if s2 == s for t in found) for s in {s for s, _ in texts}}
        whole = Counter(t for _, found in texts for t in found)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // (total + len(kept)) for t in kept}
        p = {s: shares(c) for s, c in groups.items()}
        q = shares(whole)
        gap = lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = [(x, sum(gap(p[s][t], p[x][t]) for t in kept)) for x in groups if x != s]
            best = [(t, gap(p[s][t], q[t])) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", best, 200)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered)]
    return sorted(out)


def _same(spark, rows):
    got = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), held_terms=50)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == _expected(rows)
    return _expected(rows)


def test_random_texts(spark):
    rng = random.Random(5)
    words = [f"w{a}{b}" for a in "abcdefghijklmnopqrst" for b in "éAbcdefghijklmnopq"] + ["Été", "don't", "x1y", "中文", " a"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "é", "", None]),
             " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randrange(80))), 1, 1) for _ in range(300)]
    rows += [("en", "no words", "12 !?", 1, 1), ("en", "b", None, 1, 1), ("de", "alone", "a a a", 1, 1), ("de", "other", "", 1, 1)]
    expected = _same(spark, rows)
    assert {r[5] for r in expected if r[2] == "term"} >= {1, 50}


def test_no_kept_terms_and_no_rows(spark):
    assert [r[4] for r in _same(spark, [("en", "a", "x", 1, 1), ("en", "b", "y", 1, 1)])] == [0, 0]
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_large_counts(spark):
    row = spark.range(1).selectExpr("30000000000000L n", "70000000000001L total", "5L kinds")
    from pyspark.sql import functions as F
    got = row.select(divergence.per_billion(F.col("n"), F.col("total"), F.col("kinds"))).first()[0]
    assert got == 1 + 1_000_000_000 * 30000000000001 // 70000000000006
