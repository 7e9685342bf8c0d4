"""Streams over tables stored as folders, and fund panels on sparse input."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tunestar.operators import filings
from tunestar.queries import streams
from tunestar.session import fresh_dir
from tunestar.sources.tables import read_table


def test_stream_reads_a_file_and_a_folder_alike(spark, sf0001):
    folder = fresh_dir(spark, "folder_table")
    read_table(spark, sf0001, "play_log").repartition(5).write.parquet(os.path.join(folder, "play_log.parquet"))
    one, many = (streams.dedup_log_stream(spark, d) for d in (sf0001, folder))
    assert one.count() == many.count() == read_table(spark, sf0001, "play_log").distinct().count() > 0


def test_each_body_is_parsed_once(spark, sf0001):
    parsed = filings.parse_filings(read_table(spark, sf0001, "fund_filings"))
    plan = parsed.where(filings.usable(parsed))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") + plan.count("xmltostructs") == 1
