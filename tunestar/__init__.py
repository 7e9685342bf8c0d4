"""tunestar: music-streaming star schemas and fund-filing tables built with Spark.

The package turns raw activity logs, song catalogue records, landing-area JSON
and CSV files and versioned XML fund filings into analytics-ready tables, using
only Spark's DataFrame, SQL and Structured Streaming APIs.

Layout:
    functions/  column expressions (text cleaning, epoch conversion, calendar parts, keys)
    sources/    readers: project tables, landing files, JSON/CSV staging, manifests
    operators/  DataFrame-to-DataFrame builders: star tables, checks, reports, filings
    plans/      end-to-end jobs and sinks (Parquet folders, catalogue tables)
    streaming/  incremental versions of the log and filing jobs
    queries/    named queries: each takes (spark, data_dir) and returns a DataFrame
"""

__version__ = "0.1.0"
