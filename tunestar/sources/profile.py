"""Source listings and profiles of the landing area, over every line of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.sources.landing import under


def source_manifest(lines: DataFrame, prefix: str = "") -> DataFrame:
    """Files under ``prefix`` with their line count and size (UTF-8 bytes plus one newline per line)."""
    return (under(lines, prefix).groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("body") + 1).cast("bigint").alias("bytes")))


def _kind(schema: F.Column, text: F.Column) -> F.Column:
    """Kind of one JSON value: its variant type says number, text or boolean; for
    numbers the written form decides integer or fraction, since the variant keeps
    ``796.0`` as the integer 796."""
    s = F.upper(schema)
    number = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
    return (F.when(s == "VOID", F.lit(None))
            .when(number & text.rlike("[.eE]"), F.lit("frac"))
            .when(number, F.lit("int"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("string")))


def source_profile(lines: DataFrame) -> DataFrame:
    """Per source (first path segment) and top-level JSON key: value type, fill and record count.

    type is 'bigint' when all non-null values are integers, 'double' when all
    are numbers and some have a fraction or exponent, 'boolean' when all are
    booleans, 'string' otherwise, and 'null' when no value is non-null.
    """
    parsed = (lines.where(F.col("path").rlike("^(log_data|song_data)/"))
              .select(F.split("path", "/")[0].alias("source"), F.try_parse_json("body").alias("v"),
                      F.from_json("body", "map<string,string>").alias("m"))
              .where(F.schema_of_variant("v").startswith("OBJECT")))
    records = parsed.groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    fields = parsed.select("source", "m",
                           F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("key", "value"))
    kinds = fields.select("source", F.col("key").alias("field"),
                          _kind(F.schema_of_variant("value"), F.try_element_at("m", F.col("key"))).alias("kind"))
    per = (kinds.groupBy("source", "field")
           .agg(F.count("kind").alias("non_null"),
                F.count_if(F.col("kind") == "int").alias("ints"),
                F.count_if(F.col("kind") == "frac").alias("fracs"),
                F.count_if(F.col("kind") == "boolean").alias("bools")))
    n = F.col("non_null")
    dtype = (F.when(n == 0, F.lit("null"))
             .when(F.col("ints") == n, F.lit("bigint"))
             .when(F.col("ints") + F.col("fracs") == n, F.lit("double"))
             .when(F.col("bools") == n, F.lit("boolean"))
             .otherwise(F.lit("string")))
    return per.join(records, "source").select("source", "field", dtype.alias("type"), "non_null", "records")


def file_manifest(spark, root: str, prefix: str = "") -> DataFrame:
    """Text files under ``root`` whose relative path starts with ``prefix``: line count and size.

    Reads the folder as text once, so the line counts come from the executors;
    sizes are the files' byte sizes as stored.
    """
    base = root.rstrip("/")
    text = (spark.read.option("recursiveFileLookup", True).text(base)
            .select(F.col("_metadata.file_path").alias("full"), F.col("_metadata.file_size").alias("size")))
    rel = F.substring_index(F.col("full"), base.split(":", 1)[-1].rstrip("/") + "/", -1)
    files = text.select(rel.alias("path"), "size").where(F.col("path").startswith(prefix))
    return files.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.max("size").alias("bytes"))
