"""Session settings and shared work folders.

Jobs that write tables or cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; it is read
from the running session.  Only a local session without one gets a fresh
private folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should carry; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams that never forget a key keep their state on disk, not in the executors' memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Java only interprets a generated method of more than 8000 bytes.  Under this limit Spark splits such code into
# smaller methods, which suits steps that convert many columns at once.
SMALL_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(master: str = "local[*]", app: str = "tunestar", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold while the block runs and are put back after it."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Uses the session's checkpoint folder.  A local session without one gets a
    new private folder, which is then also set as its checkpoint folder.
    Anything else without a checkpoint folder is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tunestar-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def tasks_for(df: DataFrame, rows: int = 1_000_000) -> int:
    """Number of tasks that share ``df``'s rows, each about ``rows`` of them; at least the session's shuffle partitions.

    Spark joins small partitions by their packed size.  Keys pack so well that a task could be given far more of them
    than it can count in memory; a repartition into a given number of tasks is left as it is.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // rows)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    return f"{base}/tunestar/{name}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path

