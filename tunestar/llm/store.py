"""Tables that a job writes to the cluster's shared folder and reads back.

They cut the lineage of steps that several later ones use: a lost executor then
costs the reading of files, not the work that made them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunestar.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
