"""End-to-end jobs: table counts, append and replace semantics, resumable catch-up, incremental funds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tunestar.operators import star
from tunestar.operators.quality import DataQualityError, check_non_empty
from tunestar.plans import fundload, hourly
from tunestar.sources.tables import read_table
from tunestar.streaming import fundstream


def _db(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_hourly_run_appends_fact_and_replaces_dimensions(spark, sf0001):
    lines = read_table(spark, sf0001, "landing_lines")
    db, loc = _db("hr"), tempfile.mkdtemp()
    day = dt.date(2018, 11, 15)
    first = {r.table_name: r.row_count for r in hourly.run_hourly(spark, lines, db, loc, day).collect()}
    second = {r.table_name: r.row_count for r in hourly.run_hourly(spark, lines, db, loc, day).collect()}
    assert second["songplays"] == 2 * first["songplays"]
    assert second["users"] == first["users"] and second["songs"] == first["songs"]
    assert second["time"] == 2 * first["time"]
    assert spark.table(f"{db}.songplays").where("playid is null or userid is null").count() == 0


def test_failed_hourly_run_leaves_the_star_as_it_was(spark, sf0001):
    # One made-up line that is no JSON object, in a log file of the first date.
    lines = read_table(spark, sf0001, "landing_lines")
    broken = (lines.where("path LIKE 'log_data/2018/11/2018-11-15%'").limit(1)
              .withColumns({"line_no": F.lit(10**6).cast(lines.schema["line_no"].dataType), "body": F.lit("not json")}))
    lines = lines.unionByName(broken)
    db, loc = _db("hf"), tempfile.mkdtemp()
    hourly.run_hourly(spark, lines, db, loc, dt.date(2018, 11, 15))
    assert spark.table(f"{db}.staging_rejects").where(f"line_no = {10**6}").count() == 1

    def content():
        return {n: sorted(map(str, spark.table(f"{db}.{n}").collect())) for n in hourly.STAR_TABLES}
    before = content()
    assert all(before.values())
    # No log file is of this date, so the run would leave no users.
    with pytest.raises(DataQualityError, match="users"):
        hourly.run_hourly(spark, lines, db, loc, dt.date(2017, 1, 1))
    assert content() == before


def test_non_empty_check_names_first_empty_table(spark):
    empty = spark.createDataFrame([], "a int")
    full = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(DataQualityError, match="second"):
        check_non_empty(spark, [("first", full), ("second", empty), ("third", empty)])


def test_fund_load_rerun_identical_and_incremental_matches(spark, sf0001):
    filings = read_table(spark, sf0001, "fund_filings")
    out1, out2 = tempfile.mkdtemp(), tempfile.mkdtemp()
    c1 = {r.table_name: r.row_count for r in fundload.run_fund_load(spark, filings, out1).collect()}
    c2 = {r.table_name: r.row_count for r in fundload.run_fund_load(spark, filings, out1).collect()}
    assert c1 == c2
    # Feed the filings as several files arriving in received order, then restart with nothing new.
    src = tempfile.mkdtemp(prefix="filings-")
    filings.orderBy("received_at").repartitionByRange(4, "received_at").write.parquet(f"{src}/in")
    stream = spark.readStream.schema(filings.schema).option("maxFilesPerTrigger", 1).parquet(f"{src}/in")
    for _ in range(2):
        fundstream.ingest_new_filings(spark, stream, out2, f"{src}/ckpt")
    c3 = {r.table_name: r.row_count for r in fundstream.table_counts(spark, out2).collect()}
    assert c3 == c1
    a = spark.read.parquet(f"{out1}/holdings")
    b = spark.read.parquet(f"{out2}/holdings").select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_year_range_reads_only_those_years(spark, sf0001):
    filings = read_table(spark, sf0001, "fund_filings")
    out = tempfile.mkdtemp()
    fundload.run_fund_load(spark, filings, out)
    df = fundload.holdings_for_years(spark, f"{out}/holdings", 2014, 2016)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    years = {r.year for r in df.select("year").distinct().collect()}
    assert years <= {2014, 2015, 2016}
    all_rows = spark.read.parquet(f"{out}/holdings").where(F.col("year").between(2014, 2016)).count()
    assert df.count() == all_rows


def test_partitioned_songs_round_trip(spark, sf0001):
    from tunestar.plans.sinks import write_table
    from tunestar.schemas import SONGS_PARTITIONED
    songs = star.songs_lake(read_table(spark, sf0001, "song_catalog"))
    out = os.path.join(tempfile.mkdtemp(), "songs")
    # Made-up artist ids that folder names cannot hold as they are.
    odd = songs.limit(4).withColumn("artist_id", F.element_at(F.array(*map(F.lit, ["", "=", "=a", None])), (F.col("year") % 4 + 1).cast("int")))
    songs = songs.unionByName(odd).unionByName(odd.limit(1).withColumn("artist_id", F.lit("")))
    back = write_table(songs, out, ["year", "artist_id"]).select(*SONGS_PARTITIONED.names)
    assert back.schema == SONGS_PARTITIONED and back.where("artist_id = ''").count() >= 1
    cols = ["song_id", "title", "duration", "year", "artist_id"]
    assert back.exceptAll(songs.select(*cols)).count() == 0 and songs.select(*cols).exceptAll(back).count() == 0


def test_missing_table_is_named(spark, tmp_path):
    from tunestar.queries import loads
    with pytest.raises(DataQualityError, match="play_log"):
        loads.tables_non_empty(spark, str(tmp_path))
