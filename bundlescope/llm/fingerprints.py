"""Context-triggered piecewise hashing of documents.

A rolling hash over the last seven bytes decides where a text is cut: a chunk
ends where the hash is a multiple of the block size.  Cuts depend on nearby
bytes only, so an edit changes the chunks around it and leaves the others as
they are.  Each chunk becomes one letter of a signature.  The block size is a
power of two that grows with the text, which gives about 32 to 64 letters, and
is halved for texts with fewer; long repeats in a signature are shortened; a
second signature uses twice the block size, so that texts of somewhat
different length can still be compared.

A fingerprint reads ``blocksize:signature:coarser signature``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 7
LETTERS = 64
#: Letters kept of a part that repeats groups of up to MAX_PERIOD letters.
REPEATED = LETTERS // 2
MAX_PERIOD = 8
_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_STEP = np.uint32(0x01000193)
_CODES = np.random.Generator(np.random.PCG64(1)).integers(1, 2**32, 256, dtype=np.uint32)
#: Parts that each shuffle partition is made of; more parts even out their sizes.
RANGES_PER_PARTITION = 8


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return values ^ (values >> np.uint32(13))


def _shortened(letters: np.ndarray) -> np.ndarray:
    """The letters without those that go on with a long repeat.  What is kept of
    a repeat depends on it alone, so equal parts of two texts stay equal."""
    for period in range(1, MAX_PERIOD + 1):
        if len(letters) <= REPEATED + period:
            break
        new = np.ones(len(letters), bool)
        new[period:] = letters[period:] != letters[:-period]
        place = np.arange(len(letters))
        letters = letters[place - np.maximum.accumulate(np.where(new, place, 0)) <= REPEATED]
    return letters


def _signature(codes: np.ndarray, rolling: np.ndarray, block: int) -> str:
    starts = np.concatenate(([0], np.flatnonzero((rolling & np.uint32(block - 1)) == 0) + 1))
    starts = starts[starts < len(codes)]
    if not len(starts):
        return ""
    sizes = np.diff(starts, append=len(codes)).astype(np.uint32)
    letters = _mixed(np.add.reduceat(codes, starts, dtype=np.uint32) + sizes)
    return _ALPHABET[_shortened(letters & np.uint32(63))].tobytes().decode("ascii")


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; equal texts have equal fingerprints,
    and the empty text has ``1::``."""
    data = _CODES[np.frombuffer(text.encode("utf-8"), np.uint8)]
    rolling = data.copy()
    for back in range(1, WINDOW):  # sum of byte codes times a power of their distance
        rolling[back:] += data[:-back] * (_STEP ** np.uint32(back))
    rolling = _mixed(rolling)
    block = 1
    while block * LETTERS < len(data):
        block *= 2

    def cuts(size: int) -> int:
        return np.count_nonzero((rolling & np.uint32(size - 1)) == 0)

    # Repetitive texts can trigger far more or fewer cuts than their length suggests,
    # and lose all of them from one size to the next.
    while cuts(block) >= 2 * LETTERS and cuts(2 * block) >= LETTERS // 2:
        block *= 2
    while block > 1 and cuts(block) < LETTERS // 2:
        block //= 2
    # A byte's share in its chunk depends on the two bytes before it, so order counts.
    codes = data.copy()
    codes[1:] += data[:-1] * np.uint32(5)
    codes[2:] += data[:-2] * np.uint32(11)
    codes = _mixed(codes)
    return f"{block}:{_signature(codes, rolling, block)}:{_signature(codes, rolling, 2 * block)}"


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one less the edit distance
    of signatures with the same block size over the longer one's length.

    Two texts are compared at the finest block size both have; fingerprints
    whose block sizes differ by more than a factor of two are 0.
    """
    def part(c: Column, i: int) -> Column:
        return F.split_part(c, F.lit(":"), F.lit(i))

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    size_a, size_b = part(a, 1).cast("long"), part(b, 1).cast("long")
    return F.when(a == b, 1.0).when(size_a == size_b, alike(part(a, 2), part(b, 2))) \
        .when(size_a == 2 * size_b, alike(part(a, 2), part(b, 3))) \
        .when(size_b == 2 * size_a, alike(part(a, 3), part(b, 2))).otherwise(0.0)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text, of its edited text and of the next text, for
    rows sorted by range and place in it."""
    schema = ["id", "text_length", "edited_sha256", "fingerprint", "edited_fingerprint",
              "next_fingerprint"]
    from hashlib import sha256
    held = None
    for batch in batches:
        rows = []
        for part, edge, key, text in zip(*(c.to_pylist() for c in batch.columns)):
            own = fingerprint(text)
            if held is not None and held[0] == part:
                _, key_before, before, print_before = held
                third = len(before) // 3
                edited = before[:len(before) - third] + text[:third]
                rows.append((key_before, len(before), sha256(edited.encode("utf-8")).hexdigest(),
                             print_before, fingerprint(edited), own))
            held = None if edge else (part, key, text, own)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6,
                                            [batch.schema.field("id").type, pa.int64()]
                                            + [pa.string()] * 4)], schema)


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, an edited form of it, and the next document.

    Documents are taken in descending order of the key (rows with equal keys by
    text, null keys last); the last one's next is the first.  The edited text
    replaces the last third of the code points by the first as many, or all, of
    the next text.  Null texts count as empty.  A lone document is its own
    next.  Other columns are ignored.

    Returns key, text_length (code points), edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.

    Rows are dealt out by ranges of the key.  The first document of a range
    also goes to the range before it, where it ends that range's last pair; so
    each text moves once, and no task needs more than two texts at a time.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    place = F.coalesce(-F.col("id").cast("double"), F.lit(float("inf")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (parts * RANGES_PER_PARTITION) for i in range(1, parts * RANGES_PER_PARTITION)]
    cuts = rows.select(place.alias("place")).approxQuantile("place", shares, 0.0005 / parts)
    cuts = sorted({c for c in cuts if abs(c) != float("inf")})
    if cuts:
        dealt = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place",
                           outputCol="range", handleInvalid="keep") \
            .transform(rows.withColumn("place", place)).withColumn("range", F.col("range").cast("int"))
    else:
        dealt = rows.withColumn("range", F.lit(0))
    order = [F.desc_nulls_last("id"), F.desc("text")]
    # The first row of each range; there are at most as many as ranges.
    heads = dealt.groupBy("range").agg(F.max("id").alias("head")).orderBy("range").collect()
    if not heads:
        return rows.select(F.col("id").alias(key), *(F.lit(None).cast(t).alias(c) for c, t in (
            ("text_length", "bigint"), ("edited_sha256", "string"), ("fingerprint", "string"),
            ("edited_fingerprint", "string"), ("near_edited", "double"),
            ("near_next", "double")))).where("false")
    first_texts = dealt.join(F.broadcast(docs.sparkSession.createDataFrame(
        [(h["range"], h["head"], heads[i - 1]["range"]) for i, h in enumerate(heads)],
        f"range int, head {dict(rows.dtypes)['id']}, before int")), "range") \
        .where(F.col("id").eqNullSafe(F.col("head")))
    edges = first_texts.groupBy("before").agg(F.max_by("id", "text").alias("id"),
                                              F.max("text").alias("text"))
    every = dealt.select("range", F.lit(False).alias("edge"), "id", "text").unionAll(
        edges.select(F.col("before").alias("range"), F.lit(True), "id", "text"))
    found = every.repartition(parts, "range").sortWithinPartitions("range", "edge", *order) \
        .mapInArrow(_compare, f"id {dict(rows.dtypes)['id']}, text_length bigint, "
                              "edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, next_fingerprint string")
    return found.select(
        F.col("id").alias(key), "text_length", "edited_sha256", "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
