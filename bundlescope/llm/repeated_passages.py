"""Removing long passages that documents repeat word for word.

A window is a run of consecutive words.  Every word of a window that occurs a
second time anywhere in the corpus goes, in all places.  Comparing all windows
of all documents would move many times the corpus, so short phrases go first:

1. Each window is represented by one of its phrases of a few words, the one with
   the smallest hash.  Equal windows have equal phrases, and neighbouring
   windows mostly share theirs, so there are few.  Phrases that occur once
   cannot belong to a repeated window.
2. The phrases that recur go back to the texts they come from.  Each block of
   texts is one shard: its phrases are compiled into Aho-Corasick automata, and
   its texts are streamed through them, written with one letter for each word.
   This finds every place of every recurring phrase.
3. Only windows around such places are compared with each other, by 64-bit
   hashes of their words.

Equal texts are handled as one text with a number of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlescope.llm.text import Words, buffer, slices
from bundlescope.session import scratch_dir

WINDOW = 35
#: Words in a phrase; eight one-byte letters fill a bigint.
PHRASE = 8
#: Phrases compiled into one automaton.
SHARD = 50_000
_SPACE = "[\\x20\\x09-\\x0D]+"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def text_key(text: str) -> Column:
    """What identifies a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def single_spaced(text: str) -> Column:
    """The words of a text, joined by one space."""
    return F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _SPACE, " "))


def word_count(spaced: Column) -> Column:
    """The number of words of a single-spaced text."""
    return F.when(spaced == "", 0).otherwise(
        F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> _HALF)) * _FACTOR
    return hashes ^ (hashes >> _HALF)


def _slide(values: np.ndarray, n: int, pick) -> np.ndarray:
    """pick (the smaller or larger) over every n consecutive values."""
    size = 1
    while 2 * size <= n:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - n + size], values[n - size:]) if size < n else values


class PassageWindows:
    """The windows of a column slice without nulls, if it has any.

    row: the row of each word; letters: one byte for each word; phrase: the
    letters of the phrase at each word; rank: hashes that order the phrases;
    inside: which windows lie in one row; least: the smallest rank in each.
    """

    def __init__(self, texts: pa.Array, window: int):
        words = Words(texts)
        words.data = buffer(texts)[0]  # as written, not lower-cased
        self.window, self.row, self.first = window, words.row, words.first
        self.some = len(words) >= window
        if not self.some:
            return
        self.hashes = _mix(words.hashes())
        self.letters = (self.hashes >> np.uint64(56)).astype(np.uint8)
        phrase, size = self.letters.astype(np.uint64), 1
        while size < PHRASE:
            phrase = (phrase[:-size] << np.uint64(8 * size)) | phrase[size:]
            size *= 2
        self.phrase, self.rank = phrase, _mix(phrase) | np.uint64(1)
        self.inside = self.row[:len(self.row) - window + 1] == self.row[window - 1:]
        self.least = _slide(self.rank, window - PHRASE + 1, np.minimum)

    def representatives(self) -> np.ndarray:
        """The places of the phrases that represent a window."""
        around = np.zeros(self.window - PHRASE, np.uint64)
        least = np.concatenate((around, np.where(self.inside, self.least, 0).astype(np.uint64), around))
        return np.flatnonzero(_slide(least, self.window - PHRASE + 1, np.maximum) == self.rank)

    def locate(self, phrases: np.ndarray) -> np.ndarray:
        """The windows represented by one of the given phrases."""
        found = np.zeros(len(self.phrase), bool)
        written = self.letters.tobytes().decode("latin-1")
        for at in range(0, len(phrases), SHARD):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            spelled = phrases[at:at + SHARD].astype(">u8").tobytes().decode("latin-1")
            for i in range(0, len(spelled), PHRASE):
                automaton.add_word(spelled[i:i + PHRASE])
            automaton.make_automaton()
            ends = np.fromiter((end for end, _ in automaton.iter(written)), np.int64)
            found[ends - PHRASE + 1] = True
        known = _slide(np.where(found, self.rank, ~np.uint64(0)), self.window - PHRASE + 1, np.minimum)
        return np.flatnonzero(self.inside & (known == self.least))

    def window_hashes(self) -> np.ndarray:
        """A hash of the words of each window."""
        found, size = self.hashes, 1
        for bit in f"{self.window:b}"[1:]:
            found = found[:-size] * np.uint64(pow(int(_FACTOR), size, 1 << 64)) + found[size:]
            size *= 2
            if bit == "1":
                found = found[:-1] * _FACTOR + self.hashes[size:]
                size += 1
        return found


def _phrases(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                windows = PassageWindows(part, window)
                if not windows.some:
                    continue
                at = windows.representatives()
                row, phrase = windows.row[at] + first, windows.phrase[at].view(np.int64)
                order = np.lexsort((phrase, row))
                row, phrase = row[order], phrase[order]
                same = (row[1:] == row[:-1]) & (phrase[1:] == phrase[:-1])
                new = np.flatnonzero(np.append(True, ~same)) if len(row) else at
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(row[new])), pa.array(phrase[new]),
                     pa.array(np.diff(new, append=len(row)))], ["text_key", "phrase", "places"])

    return of


def _suspects(window: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                windows = PassageWindows(part, window)
                known = batch.column("phrases").slice(first, len(part)).flatten()
                if not windows.some or not len(known):
                    continue
                at = windows.locate(np.unique(known.to_numpy()).view(np.uint64))
                row = windows.row[at]
                rows, starts = np.unique(row, return_index=True)
                ends = pa.array(np.append(starts, len(at)).astype(np.int32))
                place = pa.array((at - windows.first[row]).astype(np.int32))
                hashes = pa.array(windows.window_hashes()[at].view(np.int64))
                chosen = batch.take(pa.array(rows + first))
                yield pa.RecordBatch.from_arrays(
                    [chosen.column("text_key"), chosen.column("copies"), chosen.column("text"),
                     pa.ListArray.from_arrays(ends, place), pa.ListArray.from_arrays(ends, hashes)],
                    ["text_key", "copies", "text", "places", "hashes"])

    return of


def _without(window: int):
    """A column function: a text without the words of the windows at some places."""
    def of(texts: pa.Array, places: pa.Array) -> pa.Array:
        kept = []
        for text, starts in zip(texts, places):
            words = text.as_py().encode("utf-8").split()
            edges, starts = np.zeros(len(words) + 1, np.int64), starts.values.to_numpy()
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + window, -1)
            kept.append(b" ".join(compress(words, (np.cumsum(edges[:-1]) == 0).tolist())).decode("utf-8"))
        return pa.array(kept, pa.string())

    return F.arrow_udf(of, "string")


def _stored(df: DataFrame) -> DataFrame:
    """The same rows, read from a written table: a join with them can then be
    split where one key has very many rows."""
    folder = scratch_dir(df.sparkSession, "passages")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """text_key, kept_text for every distinct text of which words go; kept_text
    joins the words that stay by one space.  A window has PHRASE words at least.

    A word goes if it lies in a run of ``window`` words that also starts anywhere
    else in docs, the same document included.  Of a text that occurs twice nothing
    stays, unless it is shorter than a window.  Null texts count as empty, and
    texts that keep all their words, such as short ones, have no row.  Join the
    result on ``text_key(text)``.  Other columns are ignored.
    """
    texts = docs.select(text_key(text).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    phrases = _stored(texts.mapInArrow(_phrases(window), "text_key binary, phrase bigint, places bigint"))
    recurring = _stored(phrases.groupBy("phrase").agg(F.sum("places").alias("n")).where("n > 1").select("phrase"))
    of_text = phrases.select("text_key", "phrase").join(recurring, "phrase") \
        .groupBy("text_key").agg(F.collect_set("phrase").alias("phrases"))
    distinct = texts.groupBy("text_key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    suspects = _stored(distinct.join(of_text, "text_key").select("text_key", "copies", "text", "phrases").mapInArrow(
        _suspects(window), "text_key binary, copies bigint, text string, places array<int>, hashes array<bigint>") \
        .withColumn("text", F.when(F.col("copies") == 1, F.col("text"))))
    windows = suspects.select("text_key", "copies", F.explode(F.arrays_zip("places", "hashes")).alias("w")) \
        .select("text_key", "copies", F.col("w.places").alias("place"), F.col("w.hashes").alias("hash"))
    repeated = _stored(windows.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash"))
    covered = windows.where("copies = 1").select("text_key", "place", "hash").join(repeated, "hash") \
        .groupBy("text_key").agg(F.collect_list("place").alias("places"))
    single = suspects.where("copies = 1").select("text_key", "text").join(covered, "text_key") \
        .select("text_key", _without(window)("text", "places").alias("kept_text"))
    return single.unionAll(suspects.where("copies > 1").select("text_key", F.lit("").alias("kept_text")))
