"""URL rules by hand, character models against a plain version, held-out URLs."""

import math
import random
from collections import Counter, defaultdict

from tunestar.llm.urls import _gram_scores, filter_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def by_hand(urls, labels, order):
    """Scores by the same formula, one character at a time."""
    counts = {s: [Counter() for _ in range(order + 1)] for s in ("allow", "block")}
    text = lambda u: "\x02" * order + (u or "").lower() + "\x03"
    for u, s in zip(urls, labels):
        for i in range(order, len(text(u))) if s else ():
            for k in range(order + 1):
                counts[s][k][text(u)[i - k:i + 1]] += 1
    followers = {s: [defaultdict(list) for _ in range(order + 1)] for s in counts}
    for s in counts:
        for k in range(order + 1):
            for g, n in counts[s][k].items():
                followers[s][k][g[:-1]].append(n)

    def chance(s, t, i):
        p = 1e-4
        for k in range(order + 1):
            if after := followers[s][k].get(t[i - k:i]):
                p = (counts[s][k][t[i - k:i + 1]] + len(after) * p) / (sum(after) + len(after))
        return p
    out = []
    for u in urls:
        t = text(u)
        out.append(sum(math.log(chance("allow", t, i) / chance("block", t, i)) for i in range(order, len(t))) / (len(t) - order))
    return out


def test_rules_hosts_and_paths(spark):
    cases = [  # url, host, path, rule, verdict by rule
        ("http://A.net/x", "a.net", "/x", "net/", "block"), ("http://a.net", "a.net", "", None, None),
        ("https://b.example.NET/en/1?q", "b.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://myexample.net/en/1#f", "myexample.net", "/en/1", "net/", "block"),
        ("ftp://example.com/de/?a=://b.net/", "example.com", "/de/", "example.com/de/", "block"),
        ("x.org/fr/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("http://É.org/fr/x", "É.org", "/fr/x", "org/fr/", "allow"), ("a\nb://q.org/fr/", "q.org", "/fr/", "org/fr/", "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_models_match_plain_version_and_judge_unseen_hosts(spark):
    rnd = random.Random(4)
    word = lambda letters: "".join(rnd.choice(letters) for _ in range(8))
    urls = [f"http://{word('casino')}.net/{word('casino')}" for _ in range(150)]
    urls += [f"http://{word('librae')}.org/fr/{word('librae')}" for _ in range(150)]
    urls += [f"http://{word('casino')}.com/{word('casino')}" for _ in range(50)]
    urls += [f"http://{word('librae')}.com/{word('librae')}" for _ in range(50)] + urls[:3]
    labels = ["block"] * 150 + ["allow"] * 150 + [None] * 100 + ["block"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in filter_urls(pages, RULES, order=2).collect()}
    assert len(got) == len(urls)
    for i, want in enumerate(by_hand(urls, labels, 2)):
        assert math.isclose(got[i].score, want, abs_tol=1e-9)
    right = sum(got[i].verdict == ("block" if i < 350 else "allow") for i in range(300, 400))
    assert right >= 95


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0


def test_gram_counts_are_not_broadcast(spark, capsys):
    counts = spark.createDataFrame([("abc", 2, 0), ("abd", 0, 1)], "gram string, allow long, block long")
    _gram_scores(counts.select("gram"), counts, order=2).explain()
    assert "Broadcast" not in capsys.readouterr().out
