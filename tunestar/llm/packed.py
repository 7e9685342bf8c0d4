"""Rows of packed numbers: many small values travel through a shuffle as a few large ones.

A map task sorts its values by destination and sends one row for each destination
that has any, with one binary column for each array.  Bytes of equal weight lie
together, so the shuffle's compression removes what neighbouring values share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_bytes(values: np.ndarray) -> bytes:
    flat = np.ascontiguousarray(values)
    return flat.view(np.uint8).reshape(len(flat), flat.itemsize).T.tobytes() if len(flat) else b""


def from_bytes(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def pieces(part: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(destination, first, end) of each run of equal values in a sorted array."""
    if len(part):
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        for lo, hi in zip(edges, edges[1:]):
            yield int(part[lo]), lo, hi


def gather(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> dict[str, np.ndarray]:
    """All values of each packed column that reached this task."""
    found = {name: [] for name in types}
    for batch in batches:
        for name, dtype in types.items():
            found[name] += [from_bytes(x.as_buffer(), dtype) for x in batch[name] if x.is_valid]
    return {name: np.concatenate(found[name]) if found[name] else np.zeros(0, dtype)
            for name, dtype in types.items()}


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    total = np.cumsum(length)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - (total - length), length)


def destinations(df: DataFrame) -> int:
    """Number of key ranges to deal packed rows to: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
