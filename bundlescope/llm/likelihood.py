"""Log-likelihood of whole documents under a word model and a recurrent model.

Word counts cover the full training text.  They are summed within each batch,
then across the cluster, and stay distributed; only frequent words, of which
there is a bounded number, are handed to every task.  Rarer words are looked up by a join
on their hash.

The recurrent model (``recurrent``) predicts the most frequent words one by one
and all others as one token; a rarer word's share within that token follows its
count.  So the model's chances of all words, seen or not, add up to one.  Its
first weights come from a bounded sample.  From there, tasks all over the cluster
learn from every training document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlescope.llm.recurrent import CLASS_SIZE, GatedModel
from bundlescope.llm.sampling import bounded_sample
from bundlescope.llm.text import END_HASH, SLICE_BYTES, Words, slices

#: Every task holds the counts of the words that make up more than this share of
#: all tokens.  There can be no more than 2 ** 20 of them (16 MB), and are usually
#: a tenth of that.  The recurrent model knows the first MODEL_WORDS.
FREQUENT_SHARE = 2.0 ** -20
MODEL_WORDS = 64 * CLASS_SIZE - 1
SMOOTHING = 0.1
#: Documents that the recurrent model's first weights are fitted on at most, and updates.
TRAIN_DOCUMENTS = 3_000
TRAIN_UPDATES = 900
#: The share of all training documents that it goes on to learn from, the rounds
#: after which the weights of all tasks are averaged, about how many tokens a
#: task learns from in a round, and in how many lanes side by side.
TRAIN_SHARE = 1.0
TRAIN_ROUNDS = 4
TASK_TOKENS = 2_000_000
TASK_LANES = 192
#: Tasks whose weights are averaged in one group.
AVERAGED = 32
_WEIGHTS = "block int, part int, updates bigint, state array<float>"
_BLOCK = 1 << 14
_HELD = 1 << 20
_END = int(np.array([END_HASH], np.uint64).view(np.int64)[0])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes with their counts, summed over many texts before they leave."""
    words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merged(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(words)
        words, at = np.unique(words[order], return_index=True)
        return words, np.add.reduceat(counts[order], at) if len(at) else counts[:0]

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)],
                                          ["word", "n"])

    for texts in batches:
        for _, part in slices(texts.column(0)):
            new, n = np.unique(Words(part).hashes(), return_counts=True)
            end = np.array([END_HASH], np.uint64), np.array([len(part)])
            words, counts = merged(np.concatenate((words, new, end[0])),
                                   np.concatenate((counts, n, end[1])))
            if len(words) > _HELD:
                yield batch()
                words, counts = words[:0], counts[:0]
    if len(words):
        yield batch()


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """word (a hash) and n, over all texts; each text also counts one end."""
    return texts.select(F.col(text)).mapInArrow(_count, "word bigint, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def _lookup(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each hash among the sorted known ones, or -1."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _rare(known: np.ndarray):
    """(text_key, word) of every word outside the frequent ones."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, part in slices(batch.column(1)):
                words = Words(part)
                hashes = words.hashes()
                rare = np.flatnonzero(_lookup(hashes, known) < 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[row + words.row[rare]]), pa.array(hashes[rare].view(np.int64))],
                    ["text_key", "word"])
    return of


def _scores(known: np.ndarray, counts: np.ndarray, ids: np.ndarray, model: GatedModel):
    kind = pa.struct([("tokens", pa.int64()), ("rare", pa.int64()), ("open", pa.int64()),
                      ("base", pa.float64()), ("others", pa.float64()), ("model", pa.float64())])
    logs = np.log10(counts + SMOOTHING)

    def of(texts: pa.Array) -> pa.Array:
        # Enough text at a time to keep the model's lanes busy.
        parts = [score(part) for _, part in slices(texts, 4 * SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    def score(texts: pa.Array) -> pa.Array:
        stream, sizes, sums = [], [], []
        for _, part in slices(texts):
            words = Words(part)
            n = np.diff(words.first)
            at = _lookup(np.insert(words.hashes(), words.first[1:], np.uint64(END_HASH)), known)
            starts = np.cumsum(n + 1) - (n + 1)
            token, value = np.where(at < 0, 0, ids[at]), np.where(at < 0, 0.0, logs[at])
            stream.append(token.astype(np.int32))
            sizes.append(n + 1)
            # Words with a count of their own that the model knows only as "other".
            other = np.where((token == 0) & (at >= 0), value, 0.0)
            sums.append(np.stack([np.add.reduceat(v, starts) for v in (at < 0, token == 0, value, other)], 1))
        sizes, sums = np.concatenate(sizes), np.concatenate(sums)
        chance = model.document_scores(np.concatenate(stream), np.cumsum(sizes) - sizes)
        return pa.StructArray.from_arrays(
            [pa.array(sizes), pa.array(sums[:, 0].astype(np.int64)),
             pa.array(sums[:, 1].astype(np.int64)), pa.array(sums[:, 2]), pa.array(sums[:, 3]),
             pa.array(chance / np.log(10))], fields=list(kind))

    return F.arrow_udf(of, "struct<tokens bigint, rare bigint, open bigint, base double, "
                           "others double, model double>")


def _learned(model: GatedModel):
    """The weights after one task's documents, in blocks, with the task's updates."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.append(row.values.to_numpy(), model.end) for batch in batches for row in batch.column(0)]
        sizes = np.array([len(row) for row in rows], np.int64)
        updates = model.train(np.concatenate(rows).astype(np.int64), np.cumsum(sizes) - sizes,
                              width=TASK_LANES) if rows else 0
        if updates:
            state = model.state()
            blocks = [state[at:at + _BLOCK] for at in range(0, len(state), _BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(blocks), dtype=np.int32)),
                 pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()),
                 pa.array([updates] * len(blocks), pa.int64()),
                 pa.array(blocks, pa.list_(pa.float32()))], ["block", "part", "updates", "state"])
    return of


def _average(rows: pa.Table) -> pa.Table:
    """One block's mean over some tasks, each counting by its updates."""
    total, updates = 0.0, 0
    for n, state in sorted(zip(rows["updates"].to_pylist(), (s.values.to_numpy() for s in rows["state"])),
                           key=lambda r: (r[0], r[1].tobytes())):
        total, updates = total + n * state.astype(np.float64), updates + n
    return pa.table({"block": rows["block"][:1], "part": rows["part"][:1], "updates": [updates],
                     "state": pa.array([(total / updates).astype(np.float32)], pa.list_(pa.float32()))})


def _learn_from_share(model: GatedModel, training: DataFrame, text: str, tokens) -> None:
    """Go once over TRAIN_SHARE of all training documents (all, as it stands), in
    tasks that start each round from the mean of all tasks' weights."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("learn"), F.col(text)), 11) / float(1 << 53)
    share = training.where(F.col(text).isNotNull() & (draw < TRAIN_SHARE)) \
        .select(F.floor(draw / TRAIN_SHARE * TRAIN_ROUNDS).cast("int").alias("round"),
                F.arrow_udf(tokens, "array<int>")(F.col(text)).alias("t")).checkpoint()
    sizes = {r[0]: r[1] for r in share.groupBy("round").agg(F.sum(F.size("t") + 1)).collect()}
    for turn, size in sorted(sizes.items()):
        tasks = -(-size // TASK_TOKENS)
        learned = share.where(F.col("round") == turn).select("t").repartition(tasks) \
            .sortWithinPartitions(F.xxhash64("t"), "t").mapInArrow(_learned(model), _WEIGHTS)
        while True:  # in levels, so that no group grows with the number of tasks
            learned = learned.withColumn("part", F.floor(F.col("part") / AVERAGED).cast("int")) \
                .groupBy("block", "part").applyInArrow(_average, _WEIGHTS)
            tasks = -(-tasks // AVERAGED)
            if tasks == 1:
                break
        mean = learned.orderBy("block").toArrow().column("state")
        if len(mean):
            model.restore(mean.combine_chunks().flatten().to_numpy())


def _fitted(training: DataFrame, key: str, text: str, known: np.ndarray, ids: np.ndarray,
            id_counts: np.ndarray) -> GatedModel:
    end = int(ids[_lookup(np.array([END_HASH], np.uint64), known)[0]])
    model = GatedModel(id_counts, end)
    sample = bounded_sample(training, key, TRAIN_DOCUMENTS).select(F.col(text).alias("text"))
    stream, sizes = [], []

    def tokens(texts: pa.Array) -> pa.Array:
        rows = []
        for _, part in slices(texts):
            words = Words(part)
            at = _lookup(words.hashes(), known)
            rows += np.split(np.where(at < 0, 0, ids[at]), words.first[1:-1])
        return pa.array([r.astype(np.int32) for r in rows], pa.list_(pa.int32()))

    found = sample.select(F.arrow_udf(tokens, "array<int>")(F.col("text")).alias("t")) \
        .orderBy(F.xxhash64("t"), "t").toArrow().column("t")
    for row in found:
        stream += [np.asarray(row.values, np.int64), [end]]
        sizes.append(len(row.values) + 1)
    if stream:
        model.train(np.concatenate(stream).astype(np.int64), np.cumsum(sizes) - sizes, TRAIN_UPDATES)
    _learn_from_share(model, training, text, tokens)
    return model


def score_likelihood(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text"
                     ) -> DataFrame:
    """Score every whole document: key, n_tokens, n_known, train_tokens,
    base_score, score.

    Tokens are the text's lower-cased words and one end.  base_score is the
    log10 likelihood of the tokens taken one by one, with SMOOTHING added to
    each count; score is the recurrent model's.  Counts come from all of
    ``training``; the recurrent weights start from at most TRAIN_DOCUMENTS
    of its rows and then learn from each of them.  Null texts count as empty, which leaves the end alone.
    Repeated rows are scored alike.  Other columns are ignored.
    """
    counts = word_counts(training, text).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, distinct = int(total[0]), int(total[1])
    top = counts.where(F.col("word") != _END).where(F.col("n") > FREQUENT_SHARE * tokens) \
        .toPandas().sort_values(["n", "word"], ascending=[False, True])
    ends = counts.where(F.col("word") == _END).select("n").collect()
    hashes = np.array([_END, *top["word"]], np.int64).view(np.uint64)
    seen = np.array([ends[0][0] if ends else 0, *top["n"]], np.float64)
    ids = np.where(np.arange(len(hashes)) < MODEL_WORDS, np.arange(len(hashes)) + 1, 0)
    smooth = tokens + SMOOTHING * (distinct + 1)
    own_words = ids > 0
    other_mass = max(smooth - (seen[own_words] + SMOOTHING).sum(), SMOOTHING)
    id_counts = np.concatenate(([other_mass], seen[own_words]))
    order = np.argsort(hashes)
    hashes, seen, ids = hashes[order], seen[order], ids[order]
    model = _fitted(training, key, text, hashes, ids, id_counts)

    # Equal texts share a key; the sums over their rare words are divided out again below.
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    rare = texts.select("text_key", "text") \
        .mapInArrow(_rare(hashes), "text_key bigint, word bigint")
    sums = rare.join(counts, "word", "left").groupBy("text_key").agg(
        F.count("*").alias("times"), F.count("n").alias("known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("logs"))
    own = texts.select("id", "text_key", _scores(hashes, seen, ids, model)(F.col("text")).alias("s")) \
        .select("id", "text_key", "s.*")
    share = F.col("rare") / F.col("times")
    logs = F.coalesce(F.col("logs") * share, F.lit(0.0))

    def log10(value: float) -> Column:
        return F.lit(float(np.log10(value)))

    return own.join(sums, "text_key", "left").select(
        F.col("id").alias(key), F.col("tokens").alias("n_tokens"),
        (F.col("tokens") - F.col("rare")
         + F.coalesce(F.round(F.col("known") * share), F.lit(0)).cast("bigint")).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - F.col("tokens") * log10(smooth)).alias("base_score"),
        (F.col("model") + F.col("others") + logs - F.col("open") * log10(other_mass)).alias("score"))
