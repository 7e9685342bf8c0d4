"""The classifier chain on held-out texts made up for the test."""

import random

from pyspark.sql import functions as F

from tunestar.llm.toxicity import drop_category, fit_chain, score_categories


def made_up_texts(spark):
    """Harmless invented words stand for unwanted ones; a shouted text is more often unwanted."""
    rnd = random.Random(9)
    word = lambda: "".join(rnd.choice("aeioubcdfg") for _ in range(rnd.randint(3, 9)))
    rows = []
    for i in range(3000):
        loud = rnd.random() < 0.3
        bad = rnd.random() < (0.5 if loud else 0.05)
        words = [word() for _ in range(rnd.choice([5, 50, 400]))]
        for _ in range(1 + len(words) // 40 if bad else 0):
            words[rnd.randrange(len(words))] = rnd.choice(["Grumpf", "(snarlix", "zorkings,"])
        rows.append((i, " ".join(words + ["xyzzy!"] * loud), int(loud), int(bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, loud int, bad int").repartition(4)


def test_held_out_texts(spark):
    texts = made_up_texts(spark)
    docs = texts.select("doc_id", "text", F.lit("x").alias("labels")).unionByName(
        spark.createDataFrame([(None, "zorkings"), (5000, None), (5001, "")], "doc_id long, text string").withColumn("labels", F.lit("x")))
    labels = texts.where("doc_id < 2000").select("doc_id", "loud", "bad").unionByName(
        spark.createDataFrame([(1, None, 1), (None, 1, 1), (2, 0, None)], "doc_id long, loud int, bad int"))
    models = fit_chain(docs, labels, ("loud", "bad"))
    judged = score_categories(docs, models, ("loud", "bad")).join(texts.select("doc_id", "loud", "bad"), "doc_id")
    unseen = judged.where("doc_id >= 2000").collect()
    assert sum((r.p_bad >= 0.3) == bool(r.bad) for r in unseen) >= 0.99 * len(unseen) > 900
    assert sum((r.p_loud >= 0.5) == bool(r.loud) for r in unseen) >= 0.99 * len(unseen)
    kept = drop_category(docs, models)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {5000, 5001} < ids and None not in ids


def test_short_words_and_text_without_spaces(spark):
    # Invented: "zog" and a random pair of characters stand for unwanted words.
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("aeioubcdfg") for _ in range(rnd.randint(2, 9)))
    rows = []
    for i in range(2000):
        bad = rnd.random() < 0.3
        if i % 2:
            words = [word() for _ in range(30)]
            words[rnd.randrange(30)] = rnd.choice(["zog", "Zog,", "(zog!!"]) if bad else "zogabi"
            text = " ".join(words)
        else:
            signs = [chr(0x4E00 + rnd.randrange(300)) for _ in range(60)]
            signs[rnd.randrange(5, 50)] += "\u5f00\u5f01" if bad else "\u5f01\u5f00"
            text = "".join(signs)
        rows.append((i, text, int(bad)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, bad int").repartition(4)
    models = fit_chain(texts, texts.where("doc_id < 1400").select("doc_id", "bad"), ("bad",))
    unseen = score_categories(texts.where("doc_id >= 1400"), models, ("bad",)).collect()
    assert sum((r.p_bad >= 0.3) == bool(rows[r.doc_id][2]) for r in unseen) >= 0.99 * len(unseen) > 500


def test_nothing_to_learn_from(spark):
    """Without labels no text is called anything."""
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    models = fit_chain(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"), ("quality", "toxic"))
    assert all(r.p_quality < 0.01 and r.p_toxic < 0.01 for r in score_categories(docs, models, ("quality", "toxic")).collect())
    assert drop_category(docs, models).count() == 2
