"""Language identification of mixed-language text, word by word.

A linear-chain conditional random field labels each word of a document with a
language.  A word's features are its byte trigrams, its affixes and the word
itself (a learned lexicon), hashed into one weight table; learned transitions
say how rarely writers switch language from one word to the next.
Forward-backward gives each word's label probabilities; their mean over the
words is the document's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.llm import chain
from bundlescope.llm.sampling import bounded_sample
from bundlescope.llm.text import Words, slices

TABLE_BITS = 17
UNKNOWN = "und"
#: Training documents for each language at most.
TRAIN_DOCUMENTS = 150
TRAIN_STEPS = 40
#: Documents are cut into pieces of so many words and mixed for training.
TRAIN_PIECE = 40


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    begin: np.ndarray


def _slot(values: np.ndarray, salt: int) -> np.ndarray:
    mixed = (values.astype(np.uint64) + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _features(words: Words, pick: np.ndarray, hashes: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """The table slots of the picked words' features, one word after another,
    and how many each word has: five of its ends and itself, and its trigrams."""
    start, size = words.start[pick], (words.end - words.start)[pick]
    ends = np.concatenate(([0], np.cumsum(size + 4)))
    padded = np.zeros(int(ends[-1]) + 3, np.uint32)
    inner = np.repeat(start - ends[:-1] - 2, size)
    at = np.arange(int(size.sum())) + np.repeat(2 + 4 * np.arange(len(size)), size)
    padded[at] = words.data[at + inner]
    # Two zero bytes stand before and after each word; windows of three see its ends.
    trigrams = padded[:-2] | padded[1:-1] << 8 | padded[2:] << 16
    slots = _slot(trigrams[:int(ends[-1])], 1)
    first, last = ends[:-1], ends[1:] - 1
    slots[first] = _slot(trigrams[first + 2].astype(np.uint64) | np.uint64(1 << 33), 2)
    slots[last] = _slot(trigrams[last - 4].astype(np.uint64) | np.uint64(1 << 34), 3)
    slots[last - 1] = _slot(hashes, 4)
    return slots, size + 4


def train(sample: list[tuple[str, str]]) -> LanguageModel:
    """Learn from (text, language) rows.  Pieces of the documents are mixed, so
    that the transitions see switches of language.  An empty sample gives a
    model without languages."""
    languages = sorted({lang for _, lang in sample})
    k = len(languages)
    if not sample:
        return LanguageModel([], np.zeros((1 << TABLE_BITS, 1)), np.zeros((1, 1)), np.zeros(1))
    words = Words(pa.array([t for t, _ in sample]))
    owner = words.row
    place = np.arange(len(words)) - words.first[owner]
    piece = np.unique(np.stack((owner, place // TRAIN_PIECE), 1), axis=0, return_inverse=True)[1]
    shuffled = np.random.Generator(np.random.PCG64(2)).permutation(int(piece.max(initial=-1)) + 1)
    order = np.argsort(shuffled[piece.ravel()], kind="stable")
    labels = np.array([languages.index(lang) for _, lang in sample])[owner][order]
    first = np.zeros(len(order), bool)
    first[::20 * TRAIN_PIECE] = True
    slots, sizes = _features(words, order, words.hashes()[order])
    weights, moves, begin = chain.fit([slots], [sizes], 1 << TABLE_BITS, labels, first, k,
                                      TRAIN_STEPS)
    return LanguageModel(languages, weights.astype(np.float32), moves, np.zeros(k))


def _predict(model: LanguageModel):
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    def of(texts: pa.Array) -> pa.Array:
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for row, part in slices(texts):
            words = Words(part)
            if not len(words) or not model.languages:
                continue
            hashes, one, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
            slots, sizes = _features(words, one, hashes)
            scores = np.add.reduceat(model.weights[slots], np.cumsum(sizes) - sizes)[back]
            opens = np.zeros(len(words), bool)
            filled = np.flatnonzero(np.diff(words.first))
            opens[words.first[filled]] = True
            found, _ = chain.posteriors(scores, opens, model.moves, model.begin)
            mean = np.add.reduceat(found, words.first[filled]) \
                / np.diff(words.first)[filled][:, None]
            best[row + filled], score[row + filled] = mean.argmax(1), mean.max(1)
        names = np.array(model.languages or [UNKNOWN], object)[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()),
                                           pa.array(np.clip(score, 0, 1))], fields=list(kind))

    return F.arrow_udf(of, "struct<language string, score double>")


def identify_languages(docs: DataFrame, training: DataFrame, key: str = "doc_id",
                       text: str = "text", language: str = "lang") -> DataFrame:
    """docs with two more columns: lang_pred and score (0 to 1).

    The model learns from the rows of ``training`` that have a language, at
    most TRAIN_DOCUMENTS for each; it sees nothing but their text and language.
    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text if there is nothing to learn from.  All columns of docs stay,
    but for former columns of those two names.
    """
    labelled = training.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sample = bounded_sample(labelled, key, TRAIN_DOCUMENTS, language) \
        .select(text, language).orderBy(F.xxhash64(text), language).collect()
    model = train([(r[0], r[1]) for r in sample])
    kept = docs.drop("lang_pred", "score")
    found = kept.withColumn("score", _predict(model)(F.col(text)))
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.withColumn("lang_pred", F.when(letters, F.col("score.language"))
                            .otherwise(UNKNOWN)) \
        .withColumn("score", F.when(letters, F.col("score.score")).otherwise(0.0))
