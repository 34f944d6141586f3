"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint sums up the three-word shingles of a text in 64 bits; texts whose
fingerprints differ in few bits are near copies.  Links are searched among the
distinct fingerprints only, so exact copies cost one row however many there
are:

1. Each fingerprint is cut into ``bits + 2`` blocks.  Two fingerprints within
   ``bits`` differing bits agree in at least two blocks, so rows that share two
   blocks meet under one key and no link is missed.
2. Under a key, a table of Hamming distances to fixed reference fingerprints
   (pivots) is computed once per row.  Distances obey the triangle inequality,
   so a pair whose distances to any pivot differ by more than ``bits`` is
   discarded; rows are sorted by their first distance, which ends the search
   for a row as soon as the difference is too large.
3. Survivors are verified by comparing all 64 bits.

A key with very many fingerprints is cut into tiles that are compared tile by
tile in different tasks.  A tile reports the groups it finds as links to one
member each, so links never outnumber rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints under one key that are compared in one task at most.
TILE = 8_000
PIVOTS = np.random.Generator(np.random.PCG64(4)).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: bit i is set if it is set in over half of
    the shingles' XXH64 values.  No words give 0."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(width))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16), None].view(np.uint8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(words: int = SHINGLE_WORDS):
    """A column function from binary text to its fingerprint as a bigint."""
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py() or b"", words) for t in texts), np.uint64,
                             len(texts))
        return pa.array(values.view(np.int64))

    return F.arrow_udf(of, "bigint")


def _groups(prints: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """For rows sorted by key, the first row of the group each row is linked to
    within its key."""
    pivots = np.bitwise_count(prints[:, None] ^ PIVOTS)
    order = np.lexsort((pivots[:, 0], keys))
    prints, keys, pivots = prints[order], keys[order], pivots[order].astype(np.int16)
    label = np.arange(len(prints))
    row, step = np.arange(len(prints)), 0
    while len(row):
        step += 1
        row = row[row + step < len(prints)]
        other = row + step
        near = (keys[row] == keys[other]) & (pivots[other, 0] - pivots[row, 0] <= bits)
        row, other = row[near], other[near]
        a, b = row, other
        for k in range(1, pivots.shape[1]):
            keep = np.abs(pivots[a, k] - pivots[b, k]) <= bits
            a, b = a[keep], b[keep]
        keep = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        a, b = a[keep], b[keep]
        while len(a):  # merge the groups of the linked rows
            low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
            apart = low != high
            if not apart.any():
                break
            np.minimum.at(label, high[apart], low[apart])
            while (label[label] != label).any():
                label = label[label]
    found = np.empty(len(order), np.int64)
    found[order] = order[label]
    return found


def _links(bits: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None

        def found(table: np.ndarray) -> pa.RecordBatch:
            keys = np.cumsum(np.any(np.diff(table[:, :2], axis=0, prepend=table[:1, :2]), axis=1))
            prints = np.ascontiguousarray(table[:, 2])
            to = prints[_groups(prints.view(np.uint64), keys, bits)]
            apart = to != prints
            return pa.RecordBatch.from_arrays([pa.array(prints[apart]), pa.array(to[apart])],
                                              ["a", "b"])

        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            table = table if rest is None else np.concatenate((rest, table))
            last = int(np.argmax(np.all(table[:, :2] == table[-1, :2], axis=1))) if len(table) else 0
            if last:  # the last key may go on in the next batch
                yield found(table[:last])
            rest = table[last:]
        if rest is not None and len(rest):
            yield found(rest)

    return of


def linked_fingerprints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``bits`` differing
    bits of each other; prints has one distinct bigint column ``fp``."""
    blocks = bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed[a] | signed[b])))
                     for i, (a, b) in enumerate(combinations(range(blocks), 2))))
    rows = prints.select("fp", F.explode(keys).alias("key"))
    large = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > TILE) \
        .select("key", F.ceil(F.col("n") / TILE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    tiles = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: (
            F.least(part, j) * F.col("parts") + F.greatest(part, j)).cast("bigint")))
    tiled = rows.join(large, "key", "left").select("key", F.explode(tiles).alias("tile"), "fp")
    return tiled.repartition("key", "tile").sortWithinPartitions("key", "tile") \
        .mapInArrow(_links(bits), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One row per document: key, fp (bigint), component_id.

    component_id is the smallest key among all documents reachable over links
    of at most ``bits`` differing bits.  Null texts count as empty; texts
    without words have fingerprint 0 and are linked like any other.  Repeated
    rows stay; null keys get the component of their text's group, which is
    null only if every key in it is.  Other columns are ignored.
    """
    prints = docs.select(F.col(key).alias("id"), fingerprints(words)(
        F.col(text).cast("binary")).alias("fp")).checkpoint()
    first = prints.groupBy("fp").agg(F.min("id").alias("first"))
    groups = connected_components(linked_fingerprints(first.select("fp"), bits)) \
        .withColumnsRenamed({"node": "fp"})
    smallest = first.join(groups, "fp", "left") \
        .withColumn("component", F.coalesce("component", "fp")).checkpoint()
    reached = smallest.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = smallest.join(reached, "component").select("fp", "component_id")
    return prints.join(of_print, "fp").select(F.col("id").alias(key), "fp", "component_id")
