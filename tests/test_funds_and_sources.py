"""Fund panels, source profiles and table layouts against brute-force versions built here."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tunestar.operators import filings as fl
from tunestar.plans.sinks import ensure_database, write_clustered
from tunestar.sources import profile
from tunestar.sources.tables import read_table


def _reports(spark, data_dir):
    return fl.winning_reports(fl.parse_filings(read_table(spark, data_dir, "fund_filings")))


def test_source_profile_against_json_module(spark, sf0001):
    lines = read_table(spark, sf0001, "landing_lines")
    kinds = defaultdict(lambda: defaultdict(set))
    filled = defaultdict(lambda: defaultdict(int))
    records = defaultdict(int)
    for r in lines.collect():
        src = r.path.split("/")[0]
        if src not in ("log_data", "song_data"):
            continue
        try:
            obj = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        records[src] += 1
        for k, v in obj.items():
            kinds[src][k]
            if v is None:
                continue
            filled[src][k] += 1
            if isinstance(v, bool):
                kinds[src][k].add("boolean")
            elif isinstance(v, int):
                kinds[src][k].add("int")
            elif isinstance(v, float):
                kinds[src][k].add("frac")
            else:
                kinds[src][k].add("string")
    expected = set()
    for src, fields in kinds.items():
        for k, ks in fields.items():
            t = ("null" if not ks else "bigint" if ks == {"int"} else "double" if ks <= {"int", "frac"}
                 else "boolean" if ks == {"boolean"} else "string")
            expected.add((src, k, t, filled[src][k], records[src]))
    got = {(r.source, r.field, r.type, r.non_null, r.records) for r in profile.source_profile(lines).collect()}
    assert got == expected


def test_manifest_sizes(spark, sf0001):
    lines = read_table(spark, sf0001, "landing_lines")
    sizes = defaultdict(lambda: [0, 0])
    for r in lines.collect():
        if r.path.startswith("log_data/2018/11/"):
            sizes[r.path][0] += 1
            sizes[r.path][1] += len(r.body.encode("utf-8")) + 1
    got = {r.path: [r.lines, r.bytes] for r in profile.source_manifest(lines, "log_data/2018/11/").collect()}
    assert got == dict(sizes)


def test_clustered_layout_keeps_rows_and_buckets(spark, sf0001):
    db = f"cl_{uuid.uuid4().hex[:8]}"
    ensure_database(spark, db, tempfile.mkdtemp())
    df = read_table(spark, sf0001, "song_catalog").where(F.col("artist_id").isNotNull())
    write_clustered(df, f"{db}.songs", 4, "artist_id", "song_id")
    detail = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {db}.songs").collect()}
    assert detail.get("Num Buckets") == "4" and "artist_id" in detail.get("Bucket Columns", "")
    assert spark.table(f"{db}.songs").count() == df.count()
    joined = spark.table(f"{db}.songs").groupBy("artist_id").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
