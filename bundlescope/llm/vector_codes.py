"""Short codes for vectors: product quantisation in whole numbers.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of a small codebook, learned by k-means.  Components become whole
numbers first, so that every run and every split of the rows gives the same
codebooks.

Parts are looked up through a trie.  The distinct parts of a block of rows,
sorted, form a tree whose levels are the dimensions; a node holds the distances
of its prefix to all entries, so parts that begin alike share that work.  The
leaves give the nearest entries and, weighted by how many rows share them, the
sums from which the next codebook is made.  Only these sums leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: A component x counts as floor(SCALE * x), limited to +-LIMIT so that squared
#: distances stay exact in 64 bits.
SCALE = 4096
LIMIT = 1 << 27
#: Vectors whose parts share a trie.
BLOCK = 1 << 15


class PartTrie:
    """The distances of all distinct rows of ``parts`` (whole numbers, a row each)
    to all entries of a codebook.

    leaf: number of the distinct part of each row; row: a row of each distinct
    part; nearest and error: its nearest entry (of equals the first) and their
    squared distance.
    """

    def __init__(self, parts: np.ndarray, entries: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        parts = parts[order]
        # opens[i, j]: row i begins a new node on level j, as its first j + 1 components are new.
        opens = np.ones(parts.shape, bool)
        np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1, out=opens[1:])
        sums, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(parts), np.int64)
        for level in range(parts.shape[1]):
            first = np.flatnonzero(opens[:, level])
            sums = sums[node[first]] + (parts[first, level, None] - entries[:, level]) ** 2
            node = np.cumsum(opens[:, level]) - 1
        self.leaf = np.empty(len(parts), np.int64)
        self.leaf[order] = node
        self.row = order[first]
        self.nearest = sums.argmin(1)
        self.error = sums[np.arange(len(sums)), self.nearest]


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Rows of vectors as whole numbers: row, part, place within the part."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64)
    return values.reshape(len(vectors), parts, len(values) // max(len(vectors) * parts, 1))


def _usable(vector: str, parts: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0)


def _entry_sums(codebooks: np.ndarray):
    """For each entry of each codebook, how many parts are nearest to it and the
    sum of their components, numbered in the order of a flat array."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, size = codebooks.shape
        total, held, rows = np.zeros((parts, entries, size + 1), np.int64), [], 0

        def add() -> None:
            numbers = _whole_numbers(pa.chunked_array(held).combine_chunks(), parts)
            for part in range(parts):
                trie = PartTrie(numbers[:, part], codebooks[part])
                weight = np.bincount(trie.leaf)[:, None]
                distinct = numbers[trie.row, part]
                np.add.at(total[part], trie.nearest,
                          np.concatenate((weight, weight * distinct), axis=1))

        for batch in batches:
            held.append(batch.column(0))
            rows += batch.num_rows
            if rows >= BLOCK:
                add()
                held, rows = [], 0
        if rows:
            add()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                         ["cell", "total"])

    return of


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Whole-number codebooks: part, entry, place within the part.

    They start as the parts of the vectors with the smallest keys (equal keys by
    their vectors, null keys last); with fewer vectors than entries they are
    shorter.  Each round reads the vectors once and replaces an entry by the
    floored mean of the parts nearest to it; unused entries stay.  Vectors that
    are null, hold null or non-finite components or differ in length from the
    first one take no part, nor do those that cannot be cut into equal parts.
    Without any vector left the codebooks have no entries.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")) \
        .where(_usable("vector", parts))
    first = rows.orderBy(F.col("key").asc_nulls_last(), "vector").first()
    if first is None:
        return np.zeros((parts, 0, 0), np.int64)
    rows = rows.where(F.size("vector") == len(first.vector))
    start = [r.vector for r in rows.orderBy(F.col("key").asc_nulls_last(), "vector").take(entries)]
    codebooks = _whole_numbers(pa.array(start, pa.list_(pa.float64())), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_entry_sums(codebooks), "cell bigint, total bigint") \
            .groupBy("cell").agg(F.sum("total").alias("total"))
        total = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for cell, value in sums.collect():  # as many rows as the codebooks have numbers
            total.flat[cell] = value
        used = total[..., 0] > 0
        codebooks[used] = total[used][:, 1:] // total[used][:, :1]
    return codebooks


def coder(codebooks: np.ndarray):
    """A column function from vectors to struct<code: array<int>, error: bigint>:
    the nearest entry of each part, and the squared distances summed over all
    parts.  Vectors that learn_codebooks leaves out become null."""
    parts, entries, size = codebooks.shape
    kind = pa.struct([("code", pa.list_(pa.int32())), ("error", pa.int64())])

    def of(vectors: pa.Array) -> pa.Array:
        chosen = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        numbers = _whole_numbers(vectors.take(pa.array(chosen)), parts)
        code, error = np.zeros((len(chosen), parts), np.int32), np.zeros(len(chosen), np.int64)
        for part in range(parts if len(chosen) else 0):
            trie = PartTrie(numbers[:, part], codebooks[part])
            code[:, part] = trie.nearest[trie.leaf]
            error += trie.error[trie.leaf]
        ends = pa.array(np.arange(len(chosen) + 1, dtype=np.int32) * parts)
        found = pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(code.ravel())),
                                            pa.array(error)], fields=list(kind))
        place = np.full(len(vectors), -1)
        place[chosen] = np.arange(len(chosen))
        return found.take(pc.if_else(pa.array(place >= 0), pa.array(place), pa.scalar(None, pa.int64())))

    udf = F.arrow_udf(of, "struct<code: array<int>, error: bigint>")

    def column(vector: str) -> Column:
        fits = _usable(vector, parts) & (F.size(vector) == parts * size) & F.lit(entries > 0)
        return udf(F.when(fits, F.col(vector)))

    return column
