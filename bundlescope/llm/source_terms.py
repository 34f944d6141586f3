"""What sets the sources of a language apart: term rates compared exactly.

Terms are runs of letters: A-Z (lower-cased), a-z and everything beyond ASCII.
Each source of a language, and the language as a whole, gives every term a rate
in billionths.  Two rates p and q differ by floor((p - q)^2 / (p + q)); all
arithmetic is in whole numbers, so results do not depend on how rows are split.

Only a few terms of a source are reported, but every term has to be looked at.
A term is beaten by another that is at least as frequent in the source, at most
as frequent in the language, and earlier in byte order.  Each partition keeps its
skyband, the terms beaten by fewer than k others; no other term can be among the
first k.  The skybands are merged into one for each source, and only what is left
is ranked by its exact difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundlescope.llm.text import Words, buffer, slices
from bundlescope.session import scratch_dir

#: Documents of a language that a term must occur in.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Rates are in parts of this; every term counts ADDED times more than it occurs.
PARTS = 1_000_000_000
ADDED = 2
#: Counts of one language compared in one task.
BLOCK_ROWS = 200_000
_TEXT_BYTES = 8 << 20
_CHUNK = 1024

_LETTERS = np.full(256, 32, np.uint8)  # everything but letters becomes a space
_LETTERS[65:91] = np.arange(65, 91)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _terms(texts: pa.Array) -> Words:
    data, rows = buffer(texts)
    return Words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(rows), pa.py_buffer(_LETTERS[data])))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in slices(batch.column("text"), _TEXT_BYTES):
            lang, source = (batch.column(c).slice(first, len(part)).dictionary_encode()
                            for c in ("lang", "source"))
            group = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
            words = _terms(part)
            _, example, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
            # One number for each occurrence, so that one sort counts terms and documents.
            place = np.sort((group[words.row] * len(example) + term) * len(part) + words.row)
            in_document = np.flatnonzero(np.diff(place, prepend=-1))
            place = place[in_document] // len(part)
            new = np.flatnonzero(np.diff(place, prepend=-1))
            count = np.diff(np.append(in_document, len(words))[np.append(new, len(place))])
            group, term = np.divmod(place[new], max(len(example), 1))
            spelled = pa.array([words.data[a:b].tobytes() for a, b in
                                zip(words.start[example], words.end[example])], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // len(source.dictionary))),
                 source.dictionary.take(pa.array(group % len(source.dictionary))),
                 spelled.take(pa.array(term)), pa.array(count),
                 pa.array(np.diff(np.append(new, len(place))))], ["lang", "source", "term", "n", "documents"])


def _skyband(k: int):
    """Of rows sorted by lang, source and term, those beaten by fewer than k
    others.  Only earlier terms can beat a later one, and k of those that beat it
    are in the skyband themselves, so rows are compared with kept ones alone."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, kept = None, np.zeros((2, 0), np.int64)
        for batch in batches:
            names = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            counts = np.stack([batch.column(c).to_numpy() for c in ("n", "lang_n")])
            starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
            chosen = []
            for start, end in zip(starts, [*starts[1:], len(names)]):
                if names[start] != group:
                    group, kept = names[start], np.zeros((2, 0), np.int64)
                for at in range(start, end, _CHUNK):
                    rows = np.arange(at, min(at + _CHUNK, end))
                    for others in (kept, None):
                        n, lang_n = counts[:, rows, None]
                        by = counts[:, rows] if others is None else others
                        beaten = (by[0] >= n) & (by[1] <= lang_n)
                        if others is None:  # among the new rows, only by earlier ones
                            beaten = np.tril(beaten, -1)
                            before = before[left]
                        else:
                            before = np.zeros(len(rows), np.int64)
                        before = before + beaten.sum(1)
                        left = before < k
                        rows = rows[left]
                    kept = np.concatenate((kept, counts[:, rows]), axis=1)
                    chosen.append(rows)
            if chosen:
                yield batch.take(pa.array(np.concatenate(chosen)))

    return of


def _rates(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * (counts + ADDED) / total) by long division, which stays
    within 64 bits."""
    whole, rest = np.divmod(counts + ADDED, total)
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + step
    return 1 + whole


def _compare_sources(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """The summed differences between all sources of a language over a block of terms."""
    names = sources.column("source").to_pylist()
    total = sources.column("total").to_numpy()[:, None]
    sums = np.zeros((len(names), len(names)), np.int64)
    row = pc.index_in(counts.column("source"), pa.array(names, pa.string())).to_numpy()
    term = pc.dictionary_encode(counts.column("term")).combine_chunks()
    term = term.indices.to_numpy() if len(counts) else np.zeros(0, np.int64)
    order = np.argsort(term, kind="stable")
    row, term, n = row[order], term[order], counts.column("n").to_numpy()[order]
    step = max(1, 1_000_000 // max(len(names), 1))
    for first in range(0, int(term[-1]) + 1 if len(term) else 0, step):
        a, b = np.searchsorted(term, (first, first + step))
        dense = np.zeros((len(names), min(step, int(term[-1]) + 1 - first)), np.int64)
        dense[row[a:b], term[a:b] - first] = n[a:b]
        rates = _rates(dense, total)
        for i, own in enumerate(rates):
            sums[i] += ((own - rates) ** 2 // (own + rates)).sum(1)
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    names = pa.array(names, pa.string())
    lang = sources.column("lang").combine_chunks().take(pa.array(np.zeros(len(i), np.int64)))
    return pa.table({"lang": lang, "source": names.take(pa.array(i)), "item": names.take(pa.array(j)),
                     "value": pa.array(sums[i, j])})


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank for every source of every language.

    part ``pair`` ranks the other sources of the language by how much they
    differ, summed over all terms kept; part ``term`` ranks the ``top`` terms that
    the source uses more than its language does.  Of equals the earlier item in
    byte order comes first.  Terms in fewer than ``min_documents`` documents of a
    language are left out there.  Null texts, languages and sources count as
    empty ones; columns other than text, lang and source are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    folder = scratch_dir(spark, "terms")
    docs.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, documents bigint") \
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")) \
        .write.parquet(folder)
    counted = spark.read.parquet(folder)
    vocabulary = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("d")) \
        .where(F.col("d") >= min_documents).drop("d")
    counts = counted.drop("documents").join(vocabulary, ["lang", "term"]).checkpoint()

    langs = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    rows = counts.groupBy("lang", "source").agg(F.sum("n").alias("own"), F.count("*").alias("rows"))
    groups = docs.select("lang", "source").distinct().join(rows, ["lang", "source"], "left") \
        .join(langs, "lang", "left").na.fill(0).select(
            "lang", "source", "rows", (F.col("own") + ADDED * F.col("terms")).alias("total"),
            (F.col("lang_total") + ADDED * F.col("terms")).alias("lang_total")).checkpoint()

    by_place = ["lang", "source", "term"]
    local = counts.sortWithinPartitions(*by_place).mapInArrow(_skyband(top), counts.schema)
    merged = local.repartition("lang", "source").sortWithinPartitions(*by_place) \
        .mapInArrow(_skyband(top), counts.schema)

    def rate(n: str, total: str) -> str:
        return f"1 + CAST({PARTS} AS DECIMAL(20, 0)) * ({n} + {ADDED}) DIV {total}"

    terms = merged.join(groups, ["lang", "source"]) \
        .withColumns({"p": F.expr(rate("n", "total")), "q": F.expr(rate("lang_n", "lang_total"))}) \
        .where("p > q").select("lang", "source", F.col("term").alias("item"),
                               F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))

    blocks = groups.groupBy("lang").agg(
        F.ceil(F.greatest(F.sum("rows"), F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = counts.join(blocks, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "n")
    asked = groups.join(blocks, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "total")
    pairs = dealt.groupBy("lang", "block").cogroup(asked.groupBy("lang", "block")).applyInArrow(
        _compare_sources, "lang string, source string, item string, value bigint") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumns({"part": F.lit("pair"), "rank": place}).select(*columns).unionAll(
        terms.withColumns({"part": F.lit("term"), "rank": place}).where(F.col("rank") <= top).select(*columns))
