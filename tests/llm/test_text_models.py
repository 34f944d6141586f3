"""Numpy helpers and models against plain versions.  All texts are made up."""

from __future__ import annotations

import difflib
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from bundlescope.llm import chain, fingerprints, mixing, near_duplicates, personal_data, recurrent
from bundlescope.llm.pieces import PieceVocabulary
from bundlescope.llm.text import Words, slices


def test_words_of_a_slice():
    texts = pa.array(["skip", "Ab  cd\n", "", None, " ", "cd\x0bAB", "É!"]).slice(1)
    words = [(row, part) for row, part in slices(texts, 4)]
    found = [bytes(w.data[a:b]).decode() for _, p in words for w in [Words(p)]
             for a, b in zip(w.start, w.end)]
    assert found == ["ab", "cd", "cd", "ab", "É!"]
    one = Words(next(slices(texts))[1])
    hashes = one.hashes()
    assert hashes[0] == hashes[3] and hashes[1] == hashes[2] and len(set(hashes.tolist())) == 3
    assert one.first.tolist() == [0, 2, 2, 2, 2, 4, 5]


def _brute(scores, moves, begin):
    """Every labelling of one sequence with its score."""
    n, k = scores.shape
    for path in itertools.product(range(k), repeat=n):
        yield path, begin[path[0]] + sum(scores[i, p] for i, p in enumerate(path)) \
            + sum(moves[a, b] for a, b in zip(path, path[1:]))


def test_chain_against_all_labellings():
    rng = np.random.default_rng(3)
    sizes, k = [1, 5, 3, 6], 3
    scores, moves, begin = rng.normal(size=(sum(sizes), k)), rng.normal(size=(k, k)), rng.normal(size=k)
    first = np.zeros(sum(sizes), bool)
    first[np.cumsum([0, *sizes[:-1]])] = True
    found, pairs = chain.posteriors(scores, first, moves, begin, pairs=True)
    best, at, moved = chain.best_labels(scores, first, moves, begin), 0, np.zeros((k, k))
    for n in sizes:
        ways = list(_brute(scores[at:at + n], moves, begin))
        total = sum(math.exp(s) for _, s in ways)
        want = np.zeros((n, k))
        for path, s in ways:
            want[range(n), path] += math.exp(s) / total
            for a, b in zip(path, path[1:]):
                moved[a, b] += math.exp(s) / total
        assert np.allclose(found[at:at + n], want)
        assert tuple(best[at:at + n]) == max(ways, key=lambda w: w[1])[0]
        at += n
    assert np.allclose(pairs, moved)


def test_chain_over_many_segments():
    rng = np.random.default_rng(4)
    scores, moves = rng.normal(size=(500, 2)), np.array([[2.0, -1], [-1, 2]])
    first = np.zeros(500, bool)
    first[[0, 130]] = True
    whole = chain.posteriors(scores, first, moves, np.zeros(2))[0]
    parts = [chain.posteriors(scores[a:b], first[a:b], moves, np.zeros(2))[0]
             for a, b in ((0, 130), (130, 500))]
    assert np.allclose(whole, np.concatenate(parts))


def test_pattern_spans_equal_plain_regexes():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@ -+%_2") for _ in range(rng.randint(0, 40)))
        want = [(0, *m.span()) for m in email.finditer(text)] + [
            (1, *m.span()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.pattern_spans(text) if s[0] < 2] == want


def test_personal_data_of_hostile_and_plain_texts():
    model = personal_data.train(personal_data.parse_labelled(personal_data.LABELLED_SENTENCES))
    texts = ["a" * 300_000 + "@", "1" * 300_000, "@" * 50_000, "", "no data here",
             "card 4000123412341235, mail x.y@example.org!"]
    found = personal_data.find(texts, model)
    assert [spans for _, spans in found[:5]] == [[]] * 5
    assert personal_data.written(found[5][1]) == "email:28:43,card:5:21"
    assert found[5][0] == [(0, 28, 43)]  # the card's check digit is wrong


def test_fingerprints_of_edits():
    rng = random.Random(6)
    text = " ".join(rng.choice(["ore", "tin", "copper", "zinc", "lead"]) + str(rng.randint(0, 99))
                    for _ in range(400))
    own, near = fingerprints.fingerprint(text), fingerprints.fingerprint(text[:1200] + "!" + text[1200:])
    assert own == fingerprints.fingerprint(text) and own != near
    assert fingerprints.fingerprint("") == "1::"
    same = sum(a == b for a, b in zip(own.split(":")[1], near.split(":")[1]))
    assert same > 10
    for odd in ("a" * 100_000, "ab" * 50_000, "é", "\n"):
        assert len(fingerprints.fingerprint(odd)) < 300


def test_fingerprints_of_repeated_passages():
    rng = random.Random(8)
    alike = []
    for _ in range(30):
        passage, other = ("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (3000, 50_000))
        whole, edited = (fingerprints.fingerprint(t).split(":")[1]
                         for t in (passage * 50, (passage * 50)[:100_000] + other))
        assert len(whole) >= 32
        alike.append(difflib.SequenceMatcher(None, whole, edited, False).ratio())
    assert np.mean(np.array(alike) > 0.4) > 0.8


def test_simhash_of_short_texts():
    assert near_duplicates.fingerprint(b" \n") == 0
    one = near_duplicates.xxhash.xxh64_intdigest(b"ab c", 42)
    assert near_duplicates.fingerprint(b"AB  c\n") == one


def test_raking_meets_all_margins():
    tokens = np.array([90.0, 5, 3, 2, 40, 60])
    margins = [np.array([0, 0, 1, 1, 2, 2]), np.array([0, 1, 0, 1, 0, 1])]
    targets = [np.array([0.3, 0.05, 0.65]), np.array([0.5, 0.5])]
    wanted = mixing.rake(tokens, margins, targets, 40)
    for values, target in zip(margins, targets):
        assert np.allclose(np.bincount(values, wanted), target * 40, rtol=1e-3)
    assert (mixing.rake(tokens, margins, targets, 1_000) <= tokens).all()


def test_recurrent_slopes_and_lanes():
    rng = np.random.default_rng(7)
    ids = np.tile(np.arange(1, 9), 400)  # every token follows from the one before
    starts = np.arange(0, len(ids), 80)
    model = recurrent.GatedModel(np.bincount(ids, minlength=70), end=8)
    before = model.document_scores(ids, starts)
    model.train(ids, starts, 150)
    after = model.document_scores(ids, starts)
    assert after.mean() > before.mean() / 4  # log likelihoods: at least four times less surprise
    docs = [rng.integers(0, 70, n) for n in (1, 700, 3, 40)]
    offsets = np.cumsum([0, *map(len, docs[:-1])])
    together = model.document_scores(np.concatenate(docs), offsets, lanes=3)
    alone = [model.document_scores(d, np.array([0]))[0] for d in docs]
    assert np.allclose(together, alone, rtol=1e-4)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return PieceVocabulary.load(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_against_all_segmentations():
    pieces = [None, " ", "a", "b", "ab", "ba", " a", "bab", " ab"]
    scores = [0, -3, -2, -2.1, -2.5, -2.6, -2.7, -4, -5.5]
    raw = [f"byte{i}" for i in range(256)]
    small = PieceVocabulary(pieces + [None] * len(raw), scores + [0] * 256, list(range(9, 265)))
    for n in range(1, 7):
        for text in map("".join, itertools.product("ab ", repeat=n)):
            def best(rest):
                return max((s + best(rest[len(p):]) for p, s in zip(pieces, scores)
                            if p and rest.startswith(p)), default=-math.inf if rest else 0.0)
            ids = small.encode([text])[0].tolist()
            assert ids == list(small.stream([" " + text]))
            assert small.decode(ids) == text
            assert math.isclose(sum(scores[i] for i in ids), best(" " + text), rel_tol=1e-5)


def test_pieces_round_trip_and_stream(vocabulary):
    texts = ["", " ", "  two  spaces ", "tab\there\n", "ñandú 😀 ▁", "x" * 5000, "word " * 300, "\x00"]
    ids, ends = vocabulary.encode(texts)
    for text, own in zip(texts, np.split(ids, ends)):
        assert vocabulary.decode(own.tolist()) == text
    long = "x" * 5000
    chunks = [" "] + [long[i:i + 7] for i in range(0, 5000, 7)]
    assert len(list(vocabulary.stream(chunks))) == len(vocabulary.encode([long])[0])
