"""The manifest against a plain recursive hash tree, with blocks small enough to need several tiers."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from tunestar.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, at int"


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _record(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(nodes):
    """Top of ``nodes`` and the hashes beside the way up from each."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
    top, above = _tree([_hash("".join(r)) for r in runs])
    return top, [run[:i] + run[i + 1:] + above[n] for n, run in enumerate(runs) for i in range(len(run))]


def _expected(rows):
    """doc_id -> (leaf, subroot, root, proof)"""
    by_source = {}
    for r in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(r[1], []).append(r)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_record(*r[:5]) for r in by_source[s]]) for s in order}
    root, above = _tree([trees[s][0] for s in order])
    return {r[0]: (_record(*r[:5]), trees[s][0], root, beside + above[n])
            for n, s in enumerate(order) for r, beside in zip(by_source[s], trees[s][1])}


def _rows():
    # Made-up records: one large source, one with a single record, an empty and a missing one.
    rows = [(i * 7, "hot", "en", i, f"text {i}\nline", 1) for i in range(100)]
    rows += [(1, "lone", None, None, None, 1), (2, None, "de", 3, "ä\n", 1), (4, None, "de", 3, "", 1), (3, "", "fr", 0, "é" * 5000, 1)]
    return rows + [(1000 + i, f"s{i}", "en", 1, "x", 1) for i in range(12)]


def test_same_tree_as_a_recursive_one(spark):
    rows = _rows()
    got = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA), levels=2).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == _expected(rows)
    assert all(r.held_root == r.root for r in got)


def test_altered_texts_change_the_root_that_follows(spark):
    rows = _rows()
    held = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"))).otherwise(F.col("text"))
    got = manifest.dataset_manifest(spark.createDataFrame(rows, SCHEMA), held, levels=2).collect()
    altered = {r[0]: r[4].replace("\n", "") for r in rows if r[4] and r[0] % 2 == 0 and "\n" in r[4]}
    assert {r.doc_id for r in got if r.held_root != r.root} == set(altered) and altered
    for doc_id in (0, 2, 98 * 7):
        changed = [(*r[:4], altered[doc_id], 1) if r[0] == doc_id else r for r in rows]
        assert next(r.held_root for r in got if r.doc_id == doc_id) == _expected(changed)[doc_id][2]


def test_few_and_odd_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.dataset_manifest(none).collect() == []
    lone = manifest.dataset_manifest(spark.createDataFrame([(5, None, None, None, None, 0)], SCHEMA)).collect()
    assert [(r.leaf, r.root, r.proof) for r in lone] == [(_record(5, None, None, None, None),) * 2 + ([],)]
    # Repeated rows and missing ids are leaves like all others.
    odd = manifest.dataset_manifest(spark.createDataFrame([(None, "a", "en", 1, "x", 0), (1, "a", "en", 1, "x", 0), (1, "a", "en", 1, "x", 0)], SCHEMA))
    assert len(odd.collect()) == 3 and odd.where("held_root <> root").isEmpty()
