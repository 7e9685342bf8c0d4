"""Exact duplicates against DuckDB and on small odd rows."""

import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import tunestar.llm
from tunestar.llm import exact

SQL = Path(tunestar.llm.__file__).with_name("exact_duplicates.sql")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    got = exact.exact_duplicates(spark.read.parquet(path), capacity=50)
    assert sorted(map(tuple, got.collect())) == sorted(con.sql(SQL.read_text()).fetchall())


def test_odd_rows(spark):
    rows = [(1, "A É"), (2, "a É"), (3, "a é"), (4, None), (5, ""), (5, ""), (None, "a É"), (None, "z"), (6, " a É")]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, key int")
    got = sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact.exact_duplicates(docs).collect()))
    assert got == [(0, 0, 1, True), (0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 3, 1, True),
                   (4, 5, 3, False), (5, 5, 3, False), (5, 5, 3, True), (6, 6, 1, True)]


def test_empty_table(spark):
    assert exact.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_overfull_buckets_are_split(spark):
    # Made-up hashes: many in one narrow range, few elsewhere.
    keys = [i << 54 for i in range(-500, 500, 10)] + [(5 << 60) + i for i in range(0, 1 << 40, 1 << 31)]
    directory, bits = exact.build_directory(spark.createDataFrame([(k,) for k in keys], "key long"), 20)
    bucket = {r.cell: (r.bucket, r.depth) for r in directory.collect()}
    cells = [(k % (1 << 64)) >> (64 - bits) for k in keys]
    held = Counter(bucket[c] for c in cells)
    assert max(held.values()) <= 20 and len({depth for _, depth in held}) > 2
    start = min(depth for _, depth in held)
    for first, depth in held:
        assert first % (1 << (bits - depth)) == 0
        whole = [c for c in cells if c >> (bits - depth + 1) == first >> (bits - depth + 1)]
        assert depth == start or len(whole) > 20    # the bucket it was split from was overfull


def test_one_task_owns_each_bucket(spark, monkeypatch):
    plans, write = {}, exact.stored

    def keep_plan(df, name):
        plans[name] = df
        return write(df, name)
    monkeypatch.setattr(exact, "stored", keep_plan)
    docs = spark.range(3000).selectExpr("id AS doc_id", "CAST(id % 2000 AS STRING) AS text")
    exact.exact_duplicates(docs, capacity=50)
    owners = plans["dedup_index"].withColumn("task", F.spark_partition_id()).groupBy("bucket").agg(F.count_distinct("task").alias("n"))
    assert owners.count() > 2000 / 50 and owners.where("n > 1").isEmpty()
