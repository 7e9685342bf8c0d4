"""Monthly fund refresh as a stream: shred only new filings and merge them by key.

Filings arrive as files; the stream's checkpoint records which were processed.
Each micro-batch's usable filings compete with the reports already kept for the
same (series_id, report_date): the one received last wins (ties to the larger
filing id), so an earlier-received filing never replaces a later one, whatever
order the batches come in.  Kept reports are stored partitioned by year, and
only the years a batch touches are rewritten.

A batch may be stopped while it replaces years.  So the merged reports of these
years are first written whole to a folder of the batch; a replay that finds it
complete replaces the years from there and does not read what was left of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import filings as fl
from tunestar.operators.quality import row_counts
from tunestar.plans.fundload import TABLES, fund_tables
from tunestar.plans.sinks import path_exists, write_parquet, write_partitioned
from tunestar.streaming.logstreams import run_available


def _replace_years(df: DataFrame, path: str, years: list[int]) -> None:
    """Replace the given years in one write; those that are left without rows are emptied one by one."""
    write_partitioned(df, path, ["year"], only_touched=True)
    left = {r[0] for r in df.select("year").distinct().collect()}
    for year in set(years) - left:
        write_parquet(df.where(F.lit(False)).drop("year"), f"{path}/year={year}")


def _merge(spark: SparkSession, parsed: DataFrame, reports: str, merged: str) -> None:
    """Write the winning reports of all years that the batch has reports for to ``merged``."""
    new = fl.usable_reports(parsed).withColumn("year", F.year("report_date"))
    if path_exists(spark, reports):
        years = [r[0] for r in new.select("year").distinct().collect()]
        kept = spark.read.schema(new.schema).parquet(reports).where(F.col("year").isin(years))
        new = kept.unionByName(new)
    write_parquet(fl.winning_reports(new), merged)


def merge_batch(spark: SparkSession, batch: DataFrame, out: str, batch_id: int, layouts=fl.FORM_LAYOUTS) -> None:
    """Merge one batch of filings into the kept reports and the four tables."""
    merged = f"{out}/_merge/batch={batch_id}"
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        parsed = fl.parse_filings(batch, layouts).persist()
        write_parquet(fl.quarantine(parsed, layouts), f"{out}/quarantine/batch={batch_id}")
        _merge(spark, parsed, f"{out}/_reports", merged)
        parsed.unpersist()
    reports = spark.read.parquet(merged)
    years = [r[0] for r in reports.select("year").distinct().collect()]
    if years:
        for name, df in {"_reports": reports, **fund_tables(reports)}.items():
            _replace_years(df, f"{out}/{name}", years)


def ingest_new_filings(spark: SparkSession, filings_stream: DataFrame, out: str, checkpoint: str,
                       layouts=fl.FORM_LAYOUTS) -> None:
    """Process every filing not processed before and merge it into the tables under ``out``."""
    run_available(filings_stream.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(lambda df, batch_id: merge_batch(spark, df, out, batch_id, layouts)))


def table_counts(spark: SparkSession, out: str) -> DataFrame:
    return row_counts(spark, [(n, spark.read.parquet(f"{out}/{n}")) for n in TABLES])
