"""Cleaning and conversion rules on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tunestar.functions.text import blank_to_null, is_blank, is_padded, truncate_utf8


def test_blank_and_width_rules(spark):
    rows = [("",), ("  ",), ("\t",), (" a ",), (None,), ("x" * 300,), ("aéé",), ("é" * 200,)]
    df = spark.createDataFrame(rows, "v string")
    out = df.select(blank_to_null(F.col("v")).alias("b"), truncate_utf8(F.col("v"), 4).alias("t4"),
                    truncate_utf8(F.col("v")).alias("t256"), is_blank(F.col("v")).alias("blank"),
                    is_padded(F.col("v")).alias("padded")).collect()
    assert [r.b for r in out[:5]] == [None, None, None, " a ", None]
    assert out[6].t4 == "aé"
    assert out[5].t256 == "x" * 256
    assert out[7].t256 == "é" * 128
    assert [r.blank for r in out[:4]] == [False, True, True, False]
    assert out[3].padded and not out[1].padded


def _lines(spark, bodies, prefix="log_data/2018/11/2018-11-04-events-00000.json"):
    return spark.createDataFrame([(prefix, i + 1, b) for i, b in enumerate(bodies)],
                                 "path string, line_no int, body string")
