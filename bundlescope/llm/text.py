"""Whole-column text work in numpy: words, word hashes and row slices.

Spark hands text to Python as Arrow arrays.  The helpers here look at the
UTF-8 buffer of such an array directly, so splitting a batch into words costs a
few passes over its bytes instead of a Python loop over its words.  Words are
runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text looked at together; temporary arrays take about 30 times that.
SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_rng = np.random.Generator(np.random.PCG64(20))
_BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Stands for the end of a text among word hashes; no word holds a line feed.
END_HASH = int(_BYTE_CODES[10])


def _power(kind: str, base: int, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of the column with about max_bytes of text each (a
    longer text stands alone), each with the number of its first row.  Nulls
    become empty texts."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a column without nulls, and where each row starts."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of codes (unsigned numbers of 64 bits)."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * _power("up", _BASE, len(codes)), dtype=np.uint64)))
    return (sums[end] - sums[start]) * _power("down", _INVERSE, len(codes) + 1)[start]


class Words:
    """The words of a column slice.

    data: lower-cased bytes of all rows; start and end: byte range of each
    word; first: number of the first word of each row, and the word count last.
    """

    def __init__(self, texts: pa.Array):
        raw, rows = buffer(texts)
        self.data = _LOWER[raw]
        inside = _IS_WORD[raw]
        filled = rows[:-1][rows[1:] > rows[:-1]]
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside.copy()
        before[filled] = False
        self.start = np.flatnonzero(inside & ~before)
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside.copy()
        after[rows[1:][rows[1:] > rows[:-1]] - 1] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, rows)

    def __len__(self) -> int:
        return len(self.start)

    @property
    def row(self) -> np.ndarray:
        """The row each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(_BYTE_CODES[self.data], self.start, self.end)


def remainder(key: str, parts: int) -> Column:
    """crc32 of the key as text, modulo parts: a split of rows that depends on
    nothing but the key.  A null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % parts
