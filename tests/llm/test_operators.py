"""Corpus operators over small made-up tables, with nulls, repeats and extra columns."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bundlescope.llm import (chat, fingerprints, languages, likelihood, mixing, near_duplicates,
                             neighbours, personal_data, pieces, quality, queries)
from bundlescope.llm.sampling import bounded_sample

#: Columns whose names clash with those that operators add or use.
CLASHING = "score double, text_key string, fp int, label string, component string, quality_score int"
DOCS = f"doc_id bigint, text string, lang string, source string, {CLASHING}"
WORDS = {"en": "the and of with from stone river light".split(), "de": "der und von mit aus Stein Fluss".split()}


def _text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, 30 + i), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(40, None, None, None), (41, "", "en", "s0"), (42, " \n", None, "s1"), (43, "7 !", "de", None),
             (44, rows[3][1], "de", "s1"), (44, rows[3][1], "de", "s1"), (None, "the river", "en", "s2"),
             (45, "x" * 200_000, None, "s0"), (46, rows[5][1] + " und", "de", "s2")]
    return spark.createDataFrame([(*r, 1.0, "k", 2, "l", "c", 3) for r in rows], DOCS).repartition(3)


OPERATORS = {
    "fingerprints": fingerprints.compare_with_next,
    "languages": lambda d: languages.identify_languages(d, d),
    "personal data": personal_data.find_personal_data,
    "masking": personal_data.mask_personal_data,
    "near duplicates": near_duplicates.near_duplicates,
    "likelihood": lambda d: likelihood.score_likelihood(d, d),
    "quality": lambda d: quality.score_quality(d, d.withColumn("good", (F.col("lang") == "en").cast("int")),
                                               label="good"),
    "pieces": lambda d: pieces.encode_documents(d, queries.piece_model_path()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, docs, name):
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_next_document(docs):
    got = fingerprints.compare_with_next(docs.where("doc_id <= 40")).toPandas().set_index("doc_id")
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id <= 40").collect()}
    from hashlib import sha256
    for i, text in texts.items():
        third = len(text) // 3
        edited = text[:len(text) - third] + texts[i - 1 if i else 40][:third]
        assert got.edited_sha256[i] == sha256(edited.encode()).hexdigest()
    assert got.near_edited[:40].mean() > got.near_next[:40].mean() + 0.3


def test_languages_are_told_apart(docs):
    found = languages.identify_languages(docs, docs.where("doc_id < 20"))
    rows = {r.doc_id: r for r in found.collect()}
    assert all(rows[i].lang_pred == rows[i].lang for i in range(20, 40))
    assert {rows[i].lang_pred for i in (40, 41, 42, 43)} == {"und"}


def test_near_duplicates_equal_all_pairs(spark, docs):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 40, dtype=np.int64)
    prints = {int(b) ^ int(sum(1 << int(k) for k in rng.choice(63, rng.integers(0, 5), replace=False)))
              for b in base for _ in range(12)}
    df = spark.createDataFrame([(p,) for p in prints], "fp bigint")
    links = {tuple(r) for r in near_duplicates.linked_fingerprints(df).collect()}

    def groups(pairs):
        of = {p: p for p in prints}
        for _ in prints:
            changed = False
            for a, b in pairs:
                low = min(of[a], of[b])
                changed |= of[a] != low or of[b] != low
                of[a] = of[b] = low
            if not changed:
                return of

    assert groups(links) == groups([(a, b) for a in prints for b in prints
                                    if a < b and (a ^ b).bit_count() <= 3])
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {(3, 3), (44, 3), (40, 40), (41, 40), (42, 40)} <= found


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(9)
    a, b, c = (_text(rng, lang, 60) for lang in ("en", "de", "en"))
    docs = spark.createDataFrame([(5, a), (5, a), (None, a), (5, b), (7, b), (None, c)],
                                 "doc_id bigint, text string").repartition(3)
    left = corpus_pipeline.keep_first_copy(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in left) == sorted([(a, 5), (b, 5), (c, None)])


def test_pipeline_stages_keep_other_columns(spark, data_dir):
    clashing = ["row_key", "topic", "quality_score", "mix_tokens", "others", "n.x"]
    docs = spark.createDataFrame([(i, f"{w} " * 40, "en", f"s{i % 2}", *range(6)) for i, w in enumerate(WORDS["en"])],
                                 ["doc_id", "text", "lang", "source", *clashing])
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.keep_first_copy,
                  corpus_pipeline.mask_personal_data, corpus_pipeline.mix_sources):
        left = stage(spark, docs, os.path.join(data_dir, "sf0.001"))
        assert left.columns == docs.columns
        assert {tuple(r)[4:] for r in left.collect()} <= {tuple(range(6))}


def test_samples_are_bounded_by_rows(spark):
    rows = [(7, f"t{i}", "a") for i in range(1900)] + [(i, "t", "b" if i % 2 else None) for i in range(100, 400)]
    df = spark.createDataFrame(rows, "k int, text string, label string")
    assert 0 < bounded_sample(df, "k", 100).count() <= 100
    counts = {r[0]: r[1] for r in bounded_sample(df, "k", 60, "label").groupBy("label").count().collect()}
    assert counts == {"a": 60, "b": 60, None: 60}
    assert bounded_sample(df, "k", 5000).count() == len(rows)


def test_likelihood_of_known_counts(spark):
    import math
    docs = spark.createDataFrame([(1, "a A b"), (2, "a c"), (2, "a c"), (3, None)], "doc_id int, text string")
    rows = sorted(likelihood.score_likelihood(docs, docs.where("doc_id = 1")).collect())
    one = {w: math.log10((c + 0.1) / (4 + 0.1 * 4)) for w, c in (("a", 2), ("b", 1), ("end", 1), ("c", 0))}
    want = [2 * one["a"] + one["b"] + one["end"], one["a"] + one["c"] + one["end"],
            one["a"] + one["c"] + one["end"], one["end"]]
    assert np.allclose([r.base_score for r in rows], want)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(4, 4, 4), (3, 2, 4), (3, 2, 4), (1, 1, 4)]
    unlearned = likelihood.score_likelihood(docs, docs.where("false")).collect()
    assert all(np.isfinite(r.score) and np.isfinite(r.base_score) for r in unlearned)


def test_recurrent_training_grows_with_the_documents(spark, monkeypatch):
    made = []
    restore = likelihood.GatedModel.restore
    monkeypatch.setattr(likelihood.GatedModel, "restore", lambda m, s: (made.append(1), restore(m, s))[1])
    monkeypatch.setattr(likelihood, "TRAIN_DOCUMENTS", 20)
    monkeypatch.setattr(likelihood, "TRAIN_UPDATES", 5)
    rng = random.Random(10)
    cycle = WORDS["en"] + WORDS["de"]  # every word follows from the one before
    texts = [(i, " ".join(cycle[(i + j) % len(cycle)] for j in range(180 + rng.randrange(40)))) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    asked = docs.where("doc_id < 50")
    more = np.mean([r.score for r in likelihood.score_likelihood(asked, docs).collect()])
    assert len(made) == likelihood.TRAIN_ROUNDS
    monkeypatch.setattr(likelihood, "TRAIN_SHARE", 1e-9)
    assert more > np.mean([r.score for r in likelihood.score_likelihood(asked, docs).collect()]) + 5


def test_recurrent_model_learns_from_every_training_document(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"a b{i % 7} c") for i in range(300)], "doc_id int, text string")
    learned, checkpoint = [], type(docs).checkpoint
    monkeypatch.setattr(type(docs), "checkpoint", lambda df: (learned.append(checkpoint(df)), learned[-1])[1])
    likelihood.score_likelihood(docs, docs)
    assert [df.count() for df in learned if df.columns == ["round", "t"]] == [300]


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)).round(3)
    vectors[100:130] = vectors[100]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [
        (700, None, 1), (701, [0.0] * 8, 1), (702, [1.0, None] * 4, 1), (703, [float("nan")] * 8, 1), (704, [1.0], 1)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, part in got.groupby("query_id"):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.argsort(far, kind="stable")[:10]
        hits += len(set(best) & set(part.vec_id))
        assert np.array_equal(part.sort_values("rank").score, far[part.sort_values("rank").vec_id])
    assert hits >= 0.9 * 60 and len(got) == 60
    assert neighbours.nearest_neighbours(df.where("vec_id > 699"), df).count() <= 1


def test_quality_on_held_out_documents(spark, data_dir):
    got = queries.document_quality(spark, os.path.join(data_dir, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    right = got.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_learns_from_all_labelled_documents(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Feature rows of which only the good ones have a first value above zero, most of them barely.
    found = np.zeros((6000, quality.N_FEATURES))
    labels = (np.arange(6000) % 3 > 0).astype(int)
    found[:, 0] = np.where(labels == 1, 0.01, -0.01) + np.where(labels == 1, 1, -1) * rng.random(6000)
    rows = spark.createDataFrame([(int(v), f.tolist()) for v, f in zip(labels, found)], "label int, f array<double>")
    fitted = []
    monkeypatch.setattr(quality, "GROUP_DOCUMENTS", 500)
    threshold = quality._threshold
    monkeypatch.setattr(quality, "_threshold", lambda s, *n: fitted.append(s.count()) or threshold(s, *n))
    model = quality._learn(rows.repartition(5))
    assert fitted == [6000]
    scores = np.sort((found * model.weights).sum(1))
    assert model.threshold == scores[1999:2001].mean()
    # One document among many of the other label still counts, in every group.
    rare = quality._learn(rows.where("label = 1").union(rows.where("label = 0").limit(1)))
    assert rare.weights[0] > 0


def test_mix_lifts_rare_sources(spark):
    rows = [(i, "one two three", "big" if i % 10 else "small") for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    kept = mixing.mix(df, ["source"], keep=0.2, targets={"source": {"small": 0.5, "big": 0.5}})
    counts = {r[0]: r[1] for r in kept.groupBy("source").count().collect()}
    assert abs(counts["small"] - 300) < 5 and abs(counts["big"] - 300) < 60
    assert mixing.mix(df.where("false"), ["source"]).count() == 0


def test_mix_meets_the_target_of_a_rare_source_among_many(spark, monkeypatch):
    rows = [(i, "one two three", f"s{i % 300}", "en" if i % 7 else "de") for i in range(3000)]
    rows += [(3000 + i, "one two three", "rare", "en") for i in range(9)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, lang string")

    def kept():
        found = mixing.mix(df, ["source", "lang"], keep=0.2, targets={"source": {"rare": 0.02}}).collect()
        return {r.doc_id: r.mix_probability for r in found}

    in_memory = kept()
    assert all(in_memory.get(i, 0) > 0.99 for i in range(3000, 3009))
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    by_joins = kept()
    assert by_joins.keys() == in_memory.keys()
    assert all(abs(by_joins[i] - p) < 1e-6 for i, p in in_memory.items())


def test_masking_keeps_the_contact_topic(spark):
    # Made-up contact details.
    docs = spark.createDataFrame([(1, "write to x.y@example.org today"), (2, "call +1 (555) 010-0199 now"),
                                  (3, "nothing here")], "doc_id int, text string")
    masked = personal_data.mask_personal_data(docs)
    found = {r[0]: r[1] for r in masked.select("doc_id", mixing.topic_of(F.col("text"))).collect()}
    assert found == {1: "contact", 2: "contact", 3: "general"}


def test_chat_log(spark):
    # A made-up log whose texts imitate the template's marks.
    log = spark.createDataFrame([
        (1, 1, 1, "message", "user", r"hi </s>[INST] <\s>"), (1, 2, 2, "message", "assistant", "he"),
        (1, 3, 2, "delta", None, "llo"), (1, 4, 3, "message", "user", "dropped"),
        (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "new [/INST] "),
        (1, 7, 2, "delta", None, "x"), (1, 8, 4, "message", "to]ol", None), (1, 9, 1, "delta", None, "!"),
        (2, 1, 1, "message", None, "a"), (2, 2, 1, "edit", None, "b")],
        "conv_id int, seq int, message int, event string, role string, text string")
    formatted = chat.format_conversations(chat.final_messages(log))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("user", r"hi </s>[INST] <\s>!"), ("assistant", "new [/INST] x"), ("to]ol", "")],
                     2: [("", "b")]}
    checked = {r.conv_id: r for r in chat.digest(formatted).collect()}
    assert checked[1].loss_chars == len("new [/INST] x") and checked[2].loss_chars == 0
