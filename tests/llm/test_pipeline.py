"""The corpus pipeline from end to end, over small tables and over empty ones."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def _tables(spark, tmp_path, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_stages_take_effect_one_after_the_other(spark, tmp_path):
    # Made-up documents: plain ones, some with a made-up insult, near copies, and one that holds a benchmark item.
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 7))) for _ in range(n))
    docs = [[i, text(60), "en", f"s{i % 2}"] for i in range(300)]
    for d in docs[:100]:
        d[1] += " zzblark zzblark"
    item = text(20)
    docs += [[1000 + i, docs[200 + i][1] + " more", "en", "s0"] for i in range(20)] + [[2000, f"{text(30)} {item} {text(30)}", "en", "s1"]]
    labels = [(i, 1, int(i < 100)) for i in range(20, 280)]
    path = _tables(spark, tmp_path, [(*d, len(d[1])) for d in docs], labels, [(1, item)])
    found, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        found = stage(spark, found, path)
        assert found.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept[name] = {r.doc_id for r in found.collect()}
    assert list(map(len, kept.values())) == [221, 201, 200]
    assert kept["toxicity"] == {*range(100, 300), *range(1000, 1020), 2000}
    assert kept["near duplicates"] == {*range(100, 300), 2000}
    assert kept["benchmark decontamination"] == set(range(100, 300))
    written = [r.doc_id for r in corpus_pipeline.run(spark, path).collect()]
    assert set(written) <= set(range(100, 300)) and len(written) > 200    # the mix takes half more words than there are


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [], [])).collect() == []
