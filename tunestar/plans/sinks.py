"""Sinks: Parquet folders and catalogue tables, with the write modes the jobs need.

* overwrite a whole folder (unpartitioned or partitioned);
* append to a table without touching earlier rows;
* replace a table's rows in one step (readers see old or new, never a mix);
* store a table bucketed on its distribution key and sorted on its sort key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tunestar.functions.keys import dense_ids
from tunestar.session import fresh_dir, settings

# On a local disk each checksum file beside a data file starts processes of its own, which takes longer than the
# writing when there are many small files.  Parquet has checksums in its pages.  Other file systems ignore this.
LOCAL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
# Ids that go up by one and values that repeat from row to row take next to no space.
PACKED = {"parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}
OPEN_FILES = 16    # folders that a task writes to at the same time; rows for more are sorted first


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet folder."""
    df.write.mode("overwrite").parquet(path)


def _for_folder(df: DataFrame, by: list[str], back: bool = False) -> DataFrame:
    """Text partition columns as folder names can hold them, or ``back`` from there.

    A folder name cannot tell empty text from NULL, so empty text is stored as ``=``, and text that
    begins with ``=`` gets another one in front.
    """
    def name(c):
        if back:
            return F.when(c.startswith("="), F.substr(c, F.lit(2))).otherwise(c)
        return F.when((c == "") | c.startswith("="), F.concat(F.lit("="), c)).otherwise(c)
    return df.withColumns({c: name(F.col(c)) for c in by if isinstance(df.schema[c].dataType, StringType)})


def write_partitioned(df: DataFrame, path: str, by: list[str], only_touched: bool = False, gather: bool = True) -> None:
    """Replace a Parquet folder partitioned by ``by``; with ``only_touched``, only partitions that ``df`` has rows for.

    Rows are first rebalanced by the partition columns, so each output folder
    is written by few tasks and the number of files stays near one per folder;
    adaptive execution splits an oversized folder (one very large artist or
    year) over several tasks instead of one.  Small shares are not joined into
    fewer tasks: with many folders, making the files takes the time, not the bytes.

    Without ``gather`` rows are written where they are made, one file for each task and folder.  That suits a few
    folders and a join whose result is far larger than its inputs: it is neither shuffled nor sorted.
    """
    mode = "dynamic" if only_touched else "static"
    rows, options, files = _for_folder(df, by), LOCAL_FILES, "0"
    if gather:
        rows = rows.hint("rebalance", *by)
    else:
        options, files = options | PACKED, str(OPEN_FILES)
    with settings(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.maxConcurrentOutputFileWriters": files}):
        (rows.write.mode("overwrite").options(**options).option("partitionOverwriteMode", mode).partitionBy(*by).parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType, by: list[str]) -> DataFrame:
    """Rows of a folder that ``write_partitioned`` wrote, with the columns and types of ``schema``."""
    fields = sorted(schema.fields, key=lambda f: by.index(f.name) if f.name in by else -1)
    return _for_folder(spark.read.schema(StructType(fields)).parquet(path), by, back=True).select(*schema.names)


def write_table(df: DataFrame, path: str, by: list[str] | None = None, gather: bool = True) -> DataFrame:
    """Replace a Parquet folder, partitioned or not, and return its rows as read back, columns in order."""
    if by:
        write_partitioned(df, path, by, gather=gather)
    else:
        write_parquet(df, path)
    return read_partitioned(df.sparkSession, path, df.schema, by or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark can write to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def drop_tables(spark: SparkSession, database: str, names: list[str]) -> None:
    """Drop tables if present."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def create_table(spark: SparkSession, database: str, name: str, schema: StructType,
                 partition_by: list[str] | None = None) -> None:
    """Create an empty Parquet table with a declared schema if it does not exist."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet{part}")


def append_rows(df: DataFrame, table: str, columns: list[str] | None = None) -> None:
    """Append rows to an existing table, binding columns by position.

    With ``columns``, they are bound to these columns of the table, and its others stay NULL.
    """
    if columns is None:
        df.write.insertInto(table, overwrite=False)
    else:
        names = ", ".join(f"`{c}`" for c in columns)
        df.sparkSession.sql(f"INSERT INTO {table} ({names}) SELECT * FROM {{rows}}", rows=df)


def append_numbered(df: DataFrame, table: str, columns: list[str], id_column: str) -> None:
    """Append rows to the listed columns of a table, which numbers them in ``id_column``.

    The n-th value goes to the n-th listed column.  Numbers go on from the highest that the table ever gave, which
    it keeps as a property.  They are taken before the rows are written, so a stopped insert leaves a gap and never
    a number that is used twice.  A list that does not fit fails before anything is written.
    """
    spark = df.sparkSession
    unknown = [c for c in columns if c == id_column or c not in spark.table(table).columns]
    if unknown or len(columns) != len(df.columns) or len(set(columns)) != len(columns):
        raise ValueError(f"{len(df.columns)} values do not fit the columns {columns}" + (f"; not in the table: {unknown}" if unknown else ""))
    # Stored first, so a task that runs again finds its rows in the same order.
    rows = write_table(df.toDF(*columns).withColumn("_at", F.monotonically_increasing_id()), fresh_dir(spark, "numbered_rows"))
    given = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    start = int(given.get("next_number", 0))
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('next_number' = '{start + rows.count()}')")
    numbered = dense_ids(rows, [F.col("_at")], id_column, bucket=F.shiftright("_at", 33), start=start)
    append_rows(numbered.select(id_column, *columns), table, [id_column, *columns])


def replace_rows(df: DataFrame, table: str) -> None:
    """Replace a table's rows with ``df``'s in one insert-overwrite.

    The new files are written first and swapped in when the job commits, so
    the table never shows a truncated state between a delete and an insert.
    """
    df.write.insertInto(table, overwrite=True)


def write_clustered(df: DataFrame, table: str, buckets: int, dist_key: str | None,
                    sort_key: str | None, path: str | None = None) -> None:
    """Store ``df`` as a table hash-distributed on ``dist_key`` into ``buckets`` buckets,
    sorted on ``sort_key`` inside each bucket.

    Later joins and aggregations on the distribution key read the buckets
    without a shuffle.  A sort key alone is stored range-partitioned on it.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if dist_key:
        # One task for each bucket, so each bucket is one file.
        writer = (df.repartition(buckets, dist_key).write.mode("overwrite").format("parquet").options(**({"path": path} if path else {}))
                  .bucketBy(buckets, dist_key))
        if sort_key:
            writer = writer.sortBy(sort_key)
        writer.saveAsTable(table)
        return
    if sort_key:
        (df.repartitionByRange(buckets, F.col(sort_key)).sortWithinPartitions(sort_key)
         .write.mode("overwrite").format("parquet").options(**({"path": path} if path else {}))
         .saveAsTable(table))
        return
    writer.saveAsTable(table)
