"""Document quality by pairwise ranking (Bradley-Terry).

Each document is described by a few features of its whole text, such as its
shares of symbols, capitals and repeated words.  The model learns a score from
preference pairs, a good document against a poor one: the chance that the good
one wins is the logistic function of the difference of their scores.  The
threshold is the quantile of the training scores that equals the share of poor
documents; reported scores are shifted so that it lies at 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.llm.text import Words, buffer, slices

#: About how many documents of the more frequent label are paired in one group, and
#: how many pairs it makes of them.  A rare label's documents go to several
#: groups, so that each has about FEWEST of them.
GROUP_DOCUMENTS = 4_000
GROUP_PAIRS = 40_000
FEWEST = 1_000
#: The rank of a quantile is first found to within one part in RANKS.
RANKS = 100_000

_MARKS = [b"!", b"%$&#*", b"|", b"{}[]<>=_\\/^~", b".,;:", b"0123456789", b"\n"]
_CLASS = np.zeros((256, len(_MARKS) + 2), np.uint8)
for _i, _chars in enumerate(_MARKS):
    _CLASS[list(_chars), _i] = 1
_CLASS[65:91, -2] = 1
_CLASS[195, -1] = 1  # the lead byte of accented Latin letters
FEATURES = "quality_features"
N_FEATURES = 2 * (_CLASS.shape[1] + 3) + 1


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: shares of character classes in its words, of words
    that repeat the one before, of words that occur before at all, and its
    length; each share also squashed, so that small shares count.  Texts without
    words are all zeros but for their length."""
    out = np.zeros((len(texts), N_FEATURES))
    for row, part in slices(texts):
        words, (raw, ends) = Words(part), buffer(part)
        counts = np.diff(words.first)
        filled = np.flatnonzero(counts)
        if not len(filled):
            continue
        size = np.diff(ends)[filled].astype(float)
        shares = np.stack([np.add.reduceat(_CLASS[:, j][raw], ends[:-1][filled], dtype=np.int64) / size
                           for j in range(_CLASS.shape[1])], 1)
        hashes, owner = words.hashes(), words.row
        again = np.zeros(len(words))
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        mixed = hashes ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        known = np.ones(len(words))
        known[np.unique(mixed, return_index=True)[1]] = 0
        begins = words.first[:-1][filled]
        more = [np.add.reduceat(v, begins) / counts[filled] for v in (again, known)]
        letters = (size / counts[filled]) / 20
        shares = np.column_stack([shares, *more, np.minimum(letters, 2)])
        at = row + filled
        out[at, :-1] = np.column_stack([shares, shares / (shares + 0.02)])
        out[at, -1] = np.log10(counts[filled]) / 4
    return out


def fit(good: np.ndarray, poor: np.ndarray, good_counts: np.ndarray, poor_counts: np.ndarray) -> np.ndarray:
    """Learn weights from pairs of a good and a poor document's features, each of
    which stands for as many documents as its count says."""
    rng = np.random.Generator(np.random.PCG64(9))
    size = max(GROUP_PAIRS, len(good), len(poor))

    def draws(n: int) -> np.ndarray:  # every document equally often
        return np.concatenate([rng.permutation(n) for _ in range(-(-size // n))])[:size]

    one, other = draws(len(good)), draws(len(poor))
    times = good_counts[one] * poor_counts[other].astype(float)
    times /= times.sum()
    weights, squares = np.zeros(N_FEATURES), np.full(N_FEATURES, 1e-6)
    for _ in range(400):
        lost = times / (1 + np.exp(np.clip((good @ weights)[one] - (poor @ weights)[other], -50, 50)))
        slope = np.bincount(one, lost, len(good)) @ good - np.bincount(other, lost, len(poor)) @ poor - 2e-4 * weights
        squares += slope ** 2
        weights += 0.3 * slope / np.sqrt(squares)
    return weights


def _fit_group(rows: pa.Table) -> pa.Table:
    labels, counts = rows["label"].to_numpy(), rows["n"].to_numpy()
    found = rows["f"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    order = np.lexsort(found.T)
    good, poor = (order[labels[order] == v] for v in (1, 0))
    weights = [fit(found[good], found[poor], counts[good], counts[poor])] if len(good) and len(poor) else []
    return pa.table({"n": pa.array([counts.sum()] * len(weights), pa.int64()),
                     "weights": pa.array(weights, pa.list_(pa.float64()))})


def _weights(rows: DataFrame) -> np.ndarray:
    """The mean of the weights that groups of all rows (label, f) lead to."""
    distinct = rows.groupBy("label", "f").agg(F.count("*").alias("n"))
    sizes = {r[0]: r[1] for r in distinct.groupBy("label").count().collect()}
    groups = -(-max(sizes.values()) // GROUP_DOCUMENTS)
    copies = {v: min(groups, -(-FEWEST * groups // n)) for v, n in sizes.items()}
    several = F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])
    fitted = distinct.withColumn("copy", F.explode(F.sequence(F.lit(0), several - 1))) \
        .groupBy(F.pmod(F.pmod(F.xxhash64("f"), F.lit(groups)) + F.col("copy"), F.lit(groups)).alias("part")) \
        .applyInArrow(_fit_group, "n bigint, weights array<double>")
    mean = [F.sum(F.col("weights")[i] * F.col("n")) / F.sum("n") for i in range(N_FEATURES)]
    # Sums of floats depend on their order in the last digits.
    return np.round(np.array(fitted.agg(*mean).first(), float), 9)


def _threshold(scores: DataFrame, poor: int, total: int) -> float:
    """The middle between the ``poor`` lowest of all scores and the others."""
    ends = [max(0.0, poor / total - 2 / RANKS), min(1.0, (poor + 1) / total + 2 / RANKS)]
    low, high = scores.agg(F.percentile_approx("score", ends, RANKS)).first()[0]
    below = scores.where(F.col("score") < low).count()
    near = sorted(scores.where(F.col("score").between(low, high)).groupBy("score").count().collect())
    ranks = below + np.cumsum([r[1] for r in near])
    return float(np.mean([near[int(np.searchsorted(ranks, rank))][0] for rank in (poor, poor + 1)]))


def _learn(rows: DataFrame) -> QualityModel:
    """The model of all rows (label, f)."""
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(N_FEATURES), 1.0 if 0 in counts else -1.0)
    weights = _weights(rows)

    def score(found: pa.Array) -> pa.Array:
        # Equal features get equal scores, wherever they lie in a batch.
        return pa.array((found.flatten().to_numpy().reshape(-1, N_FEATURES) * weights).sum(1))

    scores = rows.select(F.arrow_udf(score, "double")(F.col("f")).alias("score"))
    return QualityModel(weights, _threshold(scores, counts[0], sum(counts.values())))


def _score(model: QualityModel):
    def of(texts: pa.Array) -> pa.Array:
        scores = (features(texts) * model.weights).sum(1) - model.threshold
        return pa.array(1 / (1 + np.exp(-np.clip(scores, -50, 50))))

    return F.arrow_udf(of, "double")


def describe(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with a short column FEATURES in place of the text, so that a join with
    their labels need not move the texts."""
    one = F.arrow_udf(lambda t: pa.array(list(features(t)), pa.list_(pa.float64())), "array<double>")
    return docs.withColumn(FEATURES, one(F.col(text))).drop(text)


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "quality") -> DataFrame:
    """docs with a column quality_score (0 to 1; 0.5 and more is good).

    ``labelled`` has a text, or what :func:`describe` made of it, and a label (1 good,
    0 poor; other values and nulls are left out) in each row; the model learns from all of them.  Null texts count
    as empty.  Without rows of both labels every document gets the label there is, or good.
    """
    known = labelled.where(F.col(label).isin(0, 1))
    rows = (known if FEATURES in known.columns else describe(known, text)) \
        .select(F.col(label).cast("int").alias("label"), F.col(FEATURES).alias("f")).checkpoint()
    return docs.withColumn("quality_score", _score(_learn(rows))(F.col(text)))
