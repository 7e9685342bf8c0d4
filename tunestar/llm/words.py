"""Word positions and word hashes of many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  The functions work on whole Arrow batches with numpy,
in slices of a few megabytes, so memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    text: np.ndarray    # index of the text each word belongs to
    start: np.ndarray   # first byte of the word in ``data``
    end: np.ndarray     # byte after the word
    hash: np.ndarray    # 64-bit hash of the word's bytes
    first: np.ndarray   # per text: index of its first word; one entry more than texts
    data: np.ndarray    # the bytes of all texts

    def __len__(self) -> int:
        return len(self.start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of unsigned 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(batch: pa.RecordBatch, *columns: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose texts (``columns``, or ``text``) hold about ``size`` bytes each."""
    lengths = sum(np.asarray(pc.binary_length(batch[c]).fill_null(0)).astype(np.int64) for c in columns or ("text",))
    group = np.cumsum(lengths) // size
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for lo, hi in zip(edges, edges[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an Arrow string array; a null text has none.

    ``lower`` maps the letters A-Z to a-z before hashing and leaves all others alone.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data | 32, data)
    solid = ~_SPACES[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid[:-1])) if len(data) else solid
    after = np.concatenate((solid[1:], [False])) if len(data) else solid
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    # A word's hash is a polynomial of its bytes.
    length = (end - start).astype(np.int32)
    head = np.cumsum(length) - length
    within = np.arange(int(length.sum()), dtype=np.int32) - np.repeat(head.astype(np.int32), length)
    value = _byte_values()[data[solid]]
    value *= _powers(1 << int(length.max(initial=1)).bit_length())[within]
    hashes = mix(np.add.reduceat(value, head)) if len(start) else np.zeros(0, np.uint64)
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(text, start, end, hashes, first, data)


def runs_hash(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values, by the run's first position."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out = (out + hashes[i:i + n]) * np.uint64(_MULTIPLIER)
    return mix(out)
