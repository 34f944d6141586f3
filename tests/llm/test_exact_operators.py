"""Source terms, vector codes and repeated passages against plain Python versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from bundlescope.llm import queries, repeated_passages, source_terms, vector_codes


def terms_by_hand(rows, min_documents=10, top=10):
    """(lang, source, part, item, value, rank) for rows of (lang, source, text)."""
    count, documents, groups = Counter(), defaultdict(set), defaultdict(set)
    for i, (lang, source, text) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            count[lang, source, term] += 1
            documents[lang, term].add(i)
    out = set()
    for lang, sources in groups.items():
        kept = [t for (of, t), ids in documents.items() if of == lang and len(ids) >= min_documents]

        def rates(counts):
            total = sum(counts) + 2 * len(kept)
            return [1 + 10**9 * (n + 2) // total for n in counts]

        own = {s: [count[lang, s, t] for t in kept] for s in sources}
        rate = {s: rates(n) for s, n in own.items()}
        whole = rates([sum(n) for n in zip(*own.values())])
        for s in sources:
            parts = {"pair": [(-sum((p - q)**2 // (p + q) for p, q in zip(rate[s], rate[o])), o)
                              for o in sources if o != s],
                     "term": [(-((p - q)**2 // (p + q)), t)
                              for t, n, p, q in zip(kept, own[s], rate[s], whole) if n and p > q]}
            for part, found in parts.items():
                found.sort(key=lambda f: (f[0], f[1].encode()))
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)
                        if part == "pair" or rank <= top}
    return out


def codes_by_hand(rows, parts=8, entries=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks for rows of (vec_id, vector)."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(rows[0][1]) // parts
    found = {i: ([], 0) for i, _ in rows}
    codebooks = []
    for part in range(parts):
        cut = [v[part * size:(part + 1) * size] for _, v in rows]
        book = [list(c) for c in cut[:entries]]

        def assign():
            far = [[sum((a - b)**2 for a, b in zip(c, e)) for e in book] for c in cut]
            return [(min(f), f.index(min(f))) for f in far]

        for _ in range(rounds):
            nearest = assign()
            for e in range(len(book)):
                mine = [c for c, (_, at) in zip(cut, nearest) if at == e]
                if mine:
                    book[e] = [sum(x) // len(mine) for x in zip(*mine)]
        for (i, _), (error, at) in zip(rows, assign()):
            found[i] = ([*found[i][0], at], found[i][1] + error)
        codebooks.append(book)
    return found, codebooks


def passages_by_hand(texts, window=35):
    """The words of each text that stay."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if starts[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return kept


def odd_documents(seed):
    """Made-up texts with shared passages, copies, other alphabets, nulls and one long text."""
    rng = random.Random(seed)
    letters = ["Stone", "river", "straße", "Éa", "ÉA", "x1y", "a_b", "日本", "the", "THE", "\x1cof", "w\u0085z", "𝒳"]

    def some(n):
        return [rng.choice(letters) + rng.choice(["", "", str(rng.randrange(50))]) for _ in range(n)]

    shared = [some(n) for n in (34, 35, 36, 90)]
    texts = [None, "", " \t\n", "a"]
    for _ in range(120):
        words = some(rng.randrange(80))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        texts.append("".join(w + rng.choice([" ", "\n", "  ", "\x0b"]) for w in words))
    texts += [texts[9], texts[9], "la " * 60, " ".join(some(20_000)), "la " * 36]
    return [(i, t, rng.choice(["en", "de", None, "", "EN"]), rng.choice(["s1", "s2", "ß", None]), 1, "k")
            for i, t in enumerate(texts)]


ODD = "doc_id bigint, text string, lang string, source string, n int, text_key string"


@pytest.mark.parametrize("min_documents", [1, 3, 10])
def test_terms_equal_plain_version(spark, min_documents):
    rows = odd_documents(min_documents)
    df = spark.createDataFrame(rows, ODD).repartition(5)
    got = [tuple(r) for r in source_terms.compare_sources(df, min_documents, 4).collect()]
    want = terms_by_hand([(r[2], r[3], r[1]) for r in rows], min_documents, 4)
    assert len(got) == len(want) and set(got) == want
    assert source_terms.compare_sources(df.where("false")).count() == 0


def test_terms_of_a_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    assert {tuple(r) for r in queries.document_source_terms(spark, folder).collect()} == terms_by_hand(rows)


def test_codes_equal_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(150, 16)).round(1)
    vectors[40:60], vectors[3] = vectors[40], vectors[2]
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(150), vectors)]
    unusable = [(200, None), (-1, [None] * 16), (-2, [float("nan")] * 16), (-3, [float("-inf")] * 16)]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows + unusable],
                               "vec_id bigint, embedding array<double>, error int, code int").repartition(4)
    want, codebooks = codes_by_hand(rows)
    learned = vector_codes.learn_codebooks(df)
    assert learned.tolist() == codebooks
    found = df.select("vec_id", vector_codes.coder(learned)("embedding").alias("f")).collect()
    assert {r.vec_id: (list(r.f.code), r.f.error) for r in found if r.f} == want
    few = df.where("vec_id between 0 and 2")
    assert vector_codes.learn_codebooks(few).tolist() == codes_by_hand(rows=[r for r in rows if r[0] < 3])[1]
    none = vector_codes.learn_codebooks(df.where("vec_id < 0"))
    assert none.size == 0 and df.where(vector_codes.coder(none)("embedding").isNotNull()).count() == 0


def test_code_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    want, codebooks = codes_by_hand([(r.vec_id, r.embedding) for r in rows])
    digest = sha256(",".join(str(x) for book in codebooks for e in book for x in e).encode()).hexdigest()
    loss = Counter()
    for r in rows:
        loss[r.label] += want[r.vec_id][1]
    assert {tuple(r) for r in queries.vector_code_table(spark, folder).collect()} == {
        (r.vec_id, bytes(want[r.vec_id][0]).hex(), want[r.vec_id][1], loss[r.label], digest) for r in rows}


@pytest.mark.parametrize("window", [8, 35, 36])
def test_passages_equal_plain_version(spark, window):
    rows = odd_documents(window)
    df = spark.createDataFrame(rows, ODD).repartition(5)
    found = {bytes(r.text_key): r.kept_text for r in repeated_passages.remove_repeats(df, window=window).collect()}
    got = {r.doc_id: found.get(bytes(r.key), r.spaced) for r in df.select(
        "doc_id", repeated_passages.text_key("text").alias("key"),
        repeated_passages.single_spaced("text").alias("spaced")).collect()}
    want = passages_by_hand([r[1] for r in rows], window)
    assert got == {i: " ".join(w) for i, w in enumerate(want)}
    assert repeated_passages.remove_repeats(df.where("false")).count() == 0


def test_passages_of_a_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = passages_by_hand([r.text for r in rows])
    total = [len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows]
    assert {tuple(r) for r in queries.document_repeated_passages(spark, folder).collect()} == {
        (r.doc_id, n, n - len(w), sha256(" ".join(w).encode()).hexdigest())
        for r, n, w in zip(rows, total, want)}
    assert any(n > len(w) > 0 for n, w in zip(total, want))
