"""Personal data in text: fixed patterns, and a conditional random field over
word shapes that finds what the patterns miss.

The patterns cover e-mail addresses, IPv4 addresses, payment cards and phone
numbers; what they find is always kept.  The random field is learned from a
small table of labelled sentences.  It looks at the shapes of the words that
hold a digit or an at sign, and at the words beside them, and is decoded by
Viterbi for a batch of texts at a time.  Any other word is by definition not
part of a span, so runs of shaped words are decoded on their own and plain text
costs next to nothing.  Its spans add to those of the patterns where they do
not overlap.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlescope.llm import chain

KINDS = ("email", "ip", "card", "phone")

# Sentences made up for training; spans are marked {kind:text}.
LABELLED_SENTENCES = """
Write to {email:jane.roe@example.org} before noon.
Mail {email:r2_support@mail.example.com}, then wait.
Ask {email:o'neil@example.net} or {email:team+ops@example.co.uk} for access.
Kontakt: {email:info@beispiel.example}!!
The host {ip:10.20.30.40} did not answer.
Requests from {ip:192.0.2.17}, {ip:198.51.100.4} were refused.
Gateway {ip:203.0.113.250}%%% and port 8080 stayed open.
ping {ip:172.16.254.1}
Pay with card {card:4000123412341234} today.
La carte {card:5100 2200 3300 4401} est valable.
Card no. {card:6011-0009-9013-9424}, ends 12/27.
Karte {card:378282246310005} gesperrt.
Number {card:9123456789012345} was charged twice.
Old card {card:3530111333300000}$$$ and new card {card:2223003122003222}.
Call {phone:+44 20 7946 0958} after five.
Ring {phone:+1 (212) 555-0147} or {phone:(415) 555-0132} now.
Tel. {phone:020 7946 0321}, room 12.
Phone {phone:555-867-5309}!!
Llame al {phone:+34 912 345 678} por la tarde.
Fax {phone:+49 30 901820} geht nicht.
In 2019 we sold 14 boats and 1,250 oars.
Version 2.4.1 replaced 2.4.0 on 12.03.2021.
The meeting is at 10:30 on 2024-05-17, room 4.
Take 3 eggs, 250 g of flour and 1.5 l of milk.
Order A-1093 costs $49.99 plus 7% tax.
token = "9f2c4e77aa01b3d58c6e0f1122334455"
Commit 4f9d2c1 fixed bug #5521.
Chapter 12, pages 101-118, 2nd edition.
See section 3.2.1 or figure 4a.
@anna and @bob99 liked this.
The file has 1048576 bytes and 20000 lines.
1. First point 2. Second point 3. Third point
On 1999-12-31 it was -5 degrees.
key = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"
Score 3:2 after 90 minutes, 45000 fans.
"""

_TABLE = 1 << 13
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SHAPED = re.compile(r"[0-9@]")
_MARKED = re.compile(r"\{(\w+):([^}]*)\}")
_CORE = {"email": re.compile(r"[^\s,;:()<>\"'!?%$&#*]*@[A-Za-z0-9.-]*[A-Za-z0-9]"),
         "ip": re.compile(r"[0-9][0-9.]*[0-9]"), "card": re.compile(r"[0-9](?:.*[0-9])?", re.S),
         "phone": re.compile(r"[+(]?[0-9](?:.*[0-9])?", re.S)}
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return text.translate({32: None, 40: None, 41: None, 43: None, 45: None, 46: None})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of what the fixed patterns find, by kind and
    start.  Every pattern takes time in proportion to the text, however long
    its runs of letters or digits are."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:  # the local part is the run of its characters before the sign
        start = done + len(text[done:at].rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((0, start, domain.end()))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    found += [(1, m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m[0].split("."))]
    found += [(2, m.start(), m.end()) for m in _CARD.finditer(text)
              if 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [(3, m.start(), m.end()) for m in _PHONE.finditer(text)
              if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class ShapeModel:
    weights: np.ndarray
    moves: np.ndarray
    begin: np.ndarray


def _shape(word: str) -> str:
    """Runs of digits with their length, runs of letters as one letter, and up
    to 40 characters of that."""
    out, at = [], 0
    for run in re.finditer(r"[0-9]+|[^\W\d_]+", word[:200]):
        out += [word[at:run.start()], f"9{len(run[0])}" if run[0][0].isdecimal() else "a"]
        at = run.end()
    return ("".join(out) + word[at:200])[:40]


def _features(before: str, word: str, after: str) -> list[int]:
    core = word.strip("\"'.,;:!?%$&#*")
    digits = sum(c.isdecimal() for c in core)
    marks = "".join(sorted({c for c in core if not c.isalnum()}))[:8]
    names = [f"s{_shape(core)}", f"n{min(digits, 20)}{core.isdecimal()}", f"m{marks}",
             f"a{'@' in core[1:]}{any(c.isalpha() for c in core)}", f"b{_shape(before)}",
             f"f{_shape(after)}", f"l{core.count('.')}{digits > 3}", f"w{before.lower()[:12]}"]
    return [int.from_bytes(sha256(n.encode("utf-8", "replace")).digest()[:4], "little") % _TABLE
            for n in names]


def _runs(words: list[re.Match]) -> list[tuple[list[re.Match], list[list[int]]]]:
    """Maximal runs of words with a digit or an at sign, with their features."""
    runs, last = [], -2
    for i, word in enumerate(words):
        if _SHAPED.search(word[0]):
            if i != last + 1:
                runs.append(([], []))
            near = [words[j][0] if 0 <= j < len(words) else "" for j in (i - 1, i + 1)]
            runs[-1][0].append(word)
            runs[-1][1].append(_features(near[0], word[0], near[1]))
            last = i
    return runs


def parse_labelled(lines: str) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """(text, spans) of each line, read from its {kind:text} marks."""
    rows = []
    for line in filter(None, lines.split("\n")):
        text, spans, at = "", [], 0
        for mark in _MARKED.finditer(line):
            text += line[at:mark.start()]
            spans.append((KINDS.index(mark[1]), len(text), len(text) + len(mark[2])))
            text, at = text + mark[2], mark.end()
        rows.append((text + line[at:], spans))
    return rows


def train(labelled: list[tuple[str, list[tuple[int, int, int]]]]) -> ShapeModel:
    """Learn from texts with (kind number, start, end) spans.  Label 0 is no
    personal data, label k + 1 is kind k."""
    rows, labels, first = [], [], []
    for text, spans in labelled:
        for words, features in _runs(list(_WORD.finditer(text))):
            for i, (word, row) in enumerate(zip(words, features)):
                rows.append(row)
                first.append(i == 0)
                labels.append(next((k + 1 for k, a, b in spans if a < word.end() and word.start() < b), 0))
    weights, moves, begin = chain.fit(
        [np.array(rows).ravel()], [np.full(len(rows), len(rows[0]))], _TABLE,
        np.array(labels), np.array(first), len(KINDS) + 1, steps=80)
    return ShapeModel(weights, moves, begin)


def learned_spans(texts: list[str], model: ShapeModel) -> list[list[tuple[int, int, int]]]:
    """What the random field finds in each text; the runs of shaped words of
    all texts are decoded together."""
    runs = [(i, *run) for i, text in enumerate(texts) for run in _runs(list(_WORD.finditer(text)))]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not runs:
        return found
    rows = np.array([row for _, _, features in runs for row in features])
    first = np.zeros(len(rows), bool)
    first[np.cumsum([0] + [len(words) for _, words, _ in runs[:-1]])] = True
    labels = chain.best_labels(model.weights[rows].sum(1), first, model.moves, model.begin)
    at = 0
    for i, words, _ in runs:
        own, at = labels[at:at + len(words)], at + len(words)
        cuts = [0, *(np.flatnonzero(np.diff(own)) + 1), len(own)]
        for a, b in zip(cuts, cuts[1:]):
            if kind := int(own[a]):
                # Cards and phone numbers can take several words, but no more digits than
                # one number has; the others take one word each.
                digits = sum(c.isdecimal() for w in words[a:b] for c in w[0])
                whole = kind > 2 and digits <= (19 if kind == 3 else 15)
                for x, y in [(a, b)] if whole else [(j, j + 1) for j in range(a, b)]:
                    start, end = words[x].start(), words[y - 1].end()
                    if core := _CORE[KINDS[kind - 1]].search(texts[i][start:end]):
                        found[i].append((kind - 1, start + core.start(), start + core.end()))
    return found


def find(texts: list[str], model: ShapeModel
         ) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text, the patterns' spans, and those with the learned ones that
    overlap none of them; both by kind and start."""
    result = []
    for text, learned in zip(texts, learned_spans(texts, model)):
        base = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in base)
        starts, reach = [a for a, _ in taken], list(np.maximum.accumulate([b for _, b in taken] or [0]))
        free = [s for s in learned if not (n := int(np.searchsorted(starts, s[2]))) or reach[n - 1] <= s[1]]
        result.append((base, sorted(base + free)))
    return result


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def _shaped_rows(texts: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Rows with a digit or an at sign; no other text can hold a span."""
    texts = pc.fill_null(texts, "")
    rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
    return rows, texts.take(pa.array(rows)).to_pylist()


def _locate(model: ShapeModel):
    kind = pa.struct([("counts", pa.list_(pa.int64())), ("base", pa.string()), ("spans", pa.string())])

    def of(texts: pa.Array) -> pa.Array:
        out = [{"counts": [0] * len(KINDS), "base": "", "spans": ""}] * len(texts)
        rows, shaped = _shaped_rows(texts)
        for row, (base, spans) in zip(rows, find(shaped, model)):
            counts = [sum(k == j for k, _, _ in base) for j in range(len(KINDS))]
            out[row] = {"counts": counts, "base": written(base), "spans": written(spans)}
        return pa.array(out, kind)

    return F.arrow_udf(of, "struct<counts array<bigint>, base string, spans string>")


def _mask(model: ShapeModel):
    def of(texts: pa.Array) -> pa.Array:
        rows, shaped = _shaped_rows(texts)
        changed = {}
        for row, text, (_, spans) in zip(rows, shaped, find(shaped, model)):
            out, at = [], 0
            for start, end, k in sorted((a, -b, k) for k, a, b in spans):
                if start >= at:
                    out += [text[at:start], f"[{KINDS[k].upper()}]"]
                at = max(at, -end)
            if spans:
                changed[int(row)] = "".join(out) + text[at:]
        mask = np.zeros(len(texts), bool)
        mask[list(changed)] = True
        return pc.replace_with_mask(texts, pa.array(mask), pa.array(list(changed.values()), texts.type))

    return F.arrow_udf(of, "string")


def find_personal_data(docs: DataFrame, text: str = "text", labelled: str = LABELLED_SENTENCES
                       ) -> DataFrame:
    """docs with a column ``personal_data``: a struct of counts (pattern spans
    by kind, in the order of KINDS), base (the patterns' spans) and spans (all),
    each written ``kind:start:end`` in code points, by kind and start, joined by
    commas.  Null and empty texts have none.  All other columns stay."""
    return docs.withColumn("personal_data", _locate(train(parse_labelled(labelled)))(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text", labelled: str = LABELLED_SENTENCES
                       ) -> DataFrame:
    """docs with every span of personal data replaced by its kind, as
    ``[EMAIL]``.  Null texts stay null; texts without spans and all other
    columns stay as they are."""
    return docs.withColumn(text, _mask(train(parse_labelled(labelled)))(F.col(text)))
