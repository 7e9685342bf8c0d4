"""Fund job: shred every filing, keep the winning report per key, write four tables by year.

Malformed or incomplete filings are written to a quarantine folder with a
reason.  The four tables are Parquet folders partitioned by year; a rerun over
the same input replaces them with identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators import filings as fl
from tunestar.operators.quality import row_counts
from tunestar.plans.sinks import write_parquet, write_partitioned

TABLES = ("series", "class", "holdings", "collateral")


def fund_tables(reports: DataFrame) -> dict[str, DataFrame]:
    """The four tables from winning reports."""
    return {"series": fl.series_table(reports), "class": fl.class_table(reports),
            "holdings": fl.holdings_table(reports), "collateral": fl.collateral_table(reports)}


def run_fund_load(spark: SparkSession, filings: DataFrame, output_root: str, layouts=fl.FORM_LAYOUTS) -> DataFrame:
    """Write quarantine and the four year-partitioned tables; return their row counts.

    The parsed winning reports are written once (partitioned by year) and the
    four tables are derived from that copy, so each body is parsed once.
    """
    out = output_root.rstrip("/")
    parsed = fl.parse_filings(filings, layouts)
    write_parquet(fl.quarantine(parsed, layouts), f"{out}/quarantine")
    reports = fl.winning_reports(parsed).withColumn("year", F.year("report_date"))
    write_partitioned(reports, f"{out}/_reports", ["year"])
    kept = spark.read.parquet(f"{out}/_reports")
    for name, df in fund_tables(kept).items():
        write_partitioned(df, f"{out}/{name}", ["year"])
    return row_counts(spark, [(n, spark.read.parquet(f"{out}/{n}")) for n in TABLES])


def register_dataset(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Register a year-partitioned Parquet folder as a catalogue table and discover its partitions.

    A table created over existing files knows no partitions until they are
    recovered; afterwards ad-hoc SQL sees every written year.
    """
    table = f"`{database}`.`{name}`"
    schema = spark.read.parquet(path).schema
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (year) LOCATION '{path}'")
    spark.catalog.recoverPartitions(f"{database}.{name}")
    return f"{database}.{name}"


def holdings_for_years(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """Holdings rows of the years first..last; only those year folders are read."""
    holdings = spark.read.parquet(path)
    cols = ["class_id", "report_date", "issuer_number", "series_id", "issuer_name", "category", "value",
            "yield", "year"]
    return holdings.where(F.col("year").between(first, last)).select(*cols)
