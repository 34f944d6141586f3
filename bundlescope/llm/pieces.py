"""Encoding text to the pieces of a SentencePiece vocabulary, and decoding it.

The best segmentation is found by a streaming Viterbi search: it keeps a window
bounded by the longest piece, and as soon as the best paths to all
open positions pass through one boundary, the pieces before it are final and
leave the window.  So a text of any length is encoded in constant memory.

Some boundaries are known beforehand: where no piece joins two kinds of
characters, as a letter and a full stop, or a letter and a following space, every
path has one.  The units between them, mostly words, are searched once and
remembered.

Characters without a piece become byte pieces, so decoding gives every text
back exactly.  A vocabulary trained by merging stores ranks rather than log
probabilities; these are taken from the ranks by Zipf's law.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlescope.llm.text import slices, span_hashes

#: Units remembered in a task before all are forgotten.
REMEMBERED = 200_000
#: Bytes of text encoded together, and characters of a unit read at a time.
_TEXT_BYTES = 1 << 20
_CHUNK = 1024
#: Short units searched side by side.
_TOGETHER = 10_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_SHIFT = np.uint64(45)


def character_kinds(pieces: list[str]) -> np.ndarray:
    """A number for each character up to the last one in a piece.  Characters that
    stand side by side in a piece have the same number, unless the first is a space;
    characters joined to no other have 0."""
    kind: dict[str, set[str]] = {}
    for first, second in {pair for p in pieces for pair in zip(p, p[1:]) if pair[0] != " "}:
        one, two = kind.get(first, {first}), kind.get(second, {second})
        if one is not two:
            one = one | two
            kind.update(dict.fromkeys(one, one))
    kinds = np.zeros(max((ord(c) for p in pieces for c in p), default=0) + 1, np.int16)
    numbers: dict[int, int] = {}
    for char, group in kind.items():
        kinds[ord(char)] = numbers.setdefault(id(group), len(numbers) + 1)
    kinds[32] = kinds[32] or -1
    return kinds


class PieceVocabulary:
    """pieces: text of each id (a space where the model file has its mark), and
    None for control pieces; scores: log probabilities; bytes_at: id of each of
    the 256 byte pieces."""

    def __init__(self, pieces: list[str | None], scores: list[float], bytes_at: list[int]):
        self.bytes_at = bytes_at
        self.byte_score = min(scores, default=0.0) - 10.0
        raw = {i: bytes([b]) for b, i in enumerate(bytes_at)}
        self.written = [raw.get(i, (p or "").encode("utf-8")) for i, p in enumerate(pieces)]
        # Every beginning of a piece, with the id and score of the piece that it is
        # itself, if any.  Id -1 stands for the bytes of a character.
        self.starts = {p[:n]: (-1, -math.inf) for p in pieces if p for n in range(1, len(p) + 1)}
        self.starts.update((c, self._bytes(c)) for c in {p[0] for p in pieces if p})
        self.starts.update((chr(b), (bytes_at[b], self.byte_score)) for b in range(128))
        self.starts.update((p, (i, score)) for i, (p, score) in enumerate(zip(pieces, scores)) if p)
        self.lengths = np.array([*(len(p or "") for p in pieces), 1])  # the last one is for id -1
        self.lengths[bytes_at] = 1
        self.longest = int(self.lengths.max())
        self.kinds = character_kinds([p for p in pieces if p])
        self._lay_table()
        self.known: dict[str, bytes] = {}

    def _lay_table(self) -> None:
        """The same beginnings as arrays: a hash of each, and a table in which each
        has one of two slots."""
        self.ids, self.scores = (np.array(c) for c in zip(*self.starts.values()))
        self.hashes = np.zeros(len(self.starts), np.uint64)
        places = {p: i for i, p in enumerate(self.starts)}
        for size in range(1, self.longest + 1):
            at = [(i, places.get(p[:-1], i), ord(p[-1])) for p, i in places.items() if len(p) == size]
            own, before, char = np.array(at).T
            self.hashes[own] = (self.hashes[before] if size > 1 else 0) * _BASE + char.astype(np.uint64)
        slots = self._slots(self.hashes)
        self.table = np.full(1 << (64 - int(_SHIFT)), -1, np.int32)
        choice, left = np.zeros(len(places), np.int64), np.arange(len(places))
        for _ in range(1000):
            if not len(left):
                return
            slot = slots[choice[left], left]
            before = self.table[slot]
            self.table[slot] = left
            moved = np.unique(np.append(before[before >= 0], left))
            left = moved[self.table[slots[choice[moved], moved]] != moved]
            choice[left] ^= 1
        raise ValueError("too many pieces for the lookup table")

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return ((hashes * _FACTORS[:, None]) >> _SHIFT).astype(np.int64)

    def _bytes(self, char: str) -> tuple[int, float]:
        return -1, self.byte_score * len(char.encode("utf-8"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceVocabulary:
        """Read a SentencePiece model file from any store that Spark reads.
        The vocabulary must have byte pieces."""
        from sentencepiece import SentencePieceProcessor
        content = spark.read.format("binaryFile").load(path).select("content").first()[0]
        return cls.parse(SentencePieceProcessor(model_proto=bytes(content)))

    @classmethod
    def parse(cls, model) -> PieceVocabulary:
        size, bytes_at = model.get_piece_size(), [-1] * 256
        pieces: list[str | None] = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                bytes_at[int(piece[3:5], 16)] = i
            special = model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            pieces.append(None if special else piece.replace("▁", " "))
        if -1 in bytes_at:
            raise ValueError("the vocabulary has no byte pieces, so it cannot encode every text")
        stored = [model.get_score(i) for i in range(size)]
        ranks = min(stored, default=0) < -size / 2
        return cls(pieces, [-math.log(3 + min(-s, size)) if ranks else s for s in stored], bytes_at)

    def _extend(self, text: str, start: int, stop: int, best: list[float], back: list[int]) -> None:
        """Extend the best paths to the positions from start to stop by every
        piece that begins there."""
        for at in range(start, stop):
            for end in range(at + 1, min(at + self.longest, len(text)) + 1):
                found = self.starts.get(text[at:end])
                if found is None and end > at + 1:
                    break
                piece, own = found or self._bytes(text[at])
                if best[at] + own > best[end]:
                    best[end], back[end] = best[at] + own, piece

    def _ids(self, text: str, back: list[int], end: int) -> list[int]:
        """The pieces of the best path to a position."""
        ids = []
        while end:
            piece = back[end]
            end -= self.lengths[piece]
            if piece < 0:
                ids += [self.bytes_at[b] for b in reversed(text[end].encode("utf-8"))]
            else:
                ids.append(piece)
        ids.reverse()
        return ids

    def stream(self, chunks: Iterable[str]) -> Iterator[int]:
        """The ids of a text that arrives in chunks, each given out as soon as
        no later character can change it."""
        text, best, back, done = "", [0.0], [0], 0
        for chunk in chain(chunks, [None]):
            if chunk:
                text += chunk
                best += [-math.inf] * len(chunk)
                back += [0] * len(chunk)
            # All pieces that begin before ``stop`` lie inside the text so far.
            stop = len(text) if chunk is None else len(text) - self.longest + 1
            while done < stop:
                now = min(stop, done + self.longest)
                self._extend(text, done, now, best, back)
                done = cut = now
                if done < len(text):  # where the best paths to all open positions meet
                    live = {at for at in range(done, min(len(text), done + self.longest) + 1) if best[at] > -math.inf}
                    while len(live) > 1:
                        last = max(live)
                        live.remove(last)
                        live.add(last - self.lengths[back[last]])
                    cut = live.pop()
                if cut:
                    yield from self._ids(text, back, cut)
                    text, done, stop, base = text[cut:], done - cut, stop - cut, best[cut]
                    best = [b - base for b in best[cut:]]
                    back = back[cut:]

    def _side_by_side(self, units: list[str]) -> list[bytes | None]:
        """The ids of many short units, searched together: one step extends the
        best paths of all of them, and gives out the ids of those whose paths have
        met.  None for units with bytes or characters that are no piece."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        order = np.argsort(-sizes, kind="stable")
        sizes = sizes[order]
        codes = np.frombuffer("".join(units[i] for i in order).encode("utf-32-le"), np.uint32)
        first, width = np.cumsum(sizes) - sizes, int(sizes[0])
        live = np.searchsorted(-sizes, -np.arange(width + 2), "right")  # units of n characters or more
        best = np.full((width + 1, len(units)), -np.inf)
        back = np.zeros((width + 1, len(units)), np.int32)
        best[0] = 0
        reach, done = np.zeros((2, len(units)), np.int64)
        ids = np.zeros((len(units), width), np.int32)
        for at in range(width):
            rows, hashes = np.arange(live[at + 1]), np.uint64(0)
            for end in range(at + 1, min(at + self.longest, width) + 1):
                if end > at + 1:
                    n = np.searchsorted(rows, live[end])
                    rows, hashes = rows[:n], hashes[:n]
                if not len(rows):
                    break
                hashes = hashes * _BASE + codes[first[rows] + (end - 1)]
                one, two = self.table[self._slots(hashes)]
                found = np.where(self.hashes[one] == hashes, one, two)
                hit = np.flatnonzero(self.hashes[found] == hashes)
                rows, hashes, found = rows[hit], hashes[hit], found[hit]
                total = best[at, rows] + self.scores[found]
                better = np.flatnonzero(total > best[end, rows])
                best[end, rows[better]], back[end, rows[better]] = total[better], self.ids[found[better]]
                reach[rows] = np.maximum(reach[rows], end)
            # No piece lies across this place, so all paths have met here.
            n = live[at + 1]
            rows = np.flatnonzero((reach[:n] <= at + 1) & np.isfinite(best[at + 1, :n]))
            end = np.full(len(rows), at + 1)
            while len(rows):
                piece = back[end, rows]
                end -= self.lengths[piece]
                ids[rows, end] = piece
                on = end > done[rows]
                done[rows[~on]] = at + 1
                rows, end = rows[on], end[on]
        whole = np.isfinite(best[sizes, np.arange(len(units))]) & (ids >= 0).all(1)
        ends = np.cumsum((ids > 0).sum(1)) * 4
        data = ids[ids > 0].tobytes()
        found: list[bytes | None] = [None] * len(units)
        for i, a, b, ok in zip(order.tolist(), [0, *ends.tolist()], ends.tolist(), whole.tolist()):
            found[i] = data[a:b] if ok else None
        return found

    def _look_up(self, units: list[str]) -> list[bytes]:
        """The ids of each of some different units."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        new = [u for u in units if u not in self.known]
        short = [u for u in new if len(u) <= 2 * self.longest]
        for at in range(0, len(short), _TOGETHER):
            part = short[at:at + _TOGETHER]
            self.known.update((u, ids) for u, ids in zip(part, self._side_by_side(part)) if ids)
        for unit in new:
            if unit not in self.known:
                parts = (unit[i:i + _CHUNK] for i in range(0, len(unit), _CHUNK))
                self.known[unit] = array("i", self.stream(parts)).tobytes()

        return [*map(self.known.__getitem__, units)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where those of each text end; as in the
        SentencePiece format, a space is put before a text unless it is empty."""
        texts = [" " + text if text else "" for text in texts]
        rows, text = np.cumsum([0, *map(len, texts)]), "".join(texts)
        if not text:
            return np.zeros(0, np.int32), rows[1:]
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = self.kinds[np.where(codes < len(self.kinds), codes, 0)]
        opens = np.append(True, (kind[1:] != kind[:-1]) & (codes[:-1] != 32))
        opens[rows[:-1][rows[:-1] < len(codes)]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(codes))
        _, example, unit = np.unique(span_hashes((codes + np.uint64(1)) * _BASE, start, end),
                                     return_index=True, return_inverse=True)
        found = self._look_up([text[a:b] for a, b in zip(start[example].tolist(), end[example].tolist())])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # Each place of the result takes its id from the place in the found ids
        # that is as far behind the first one of its unit.
        after = np.cumsum(sizes[unit])
        shift = (np.cumsum(sizes) - sizes)[unit] - (after - sizes[unit])
        place = np.repeat(shift, sizes[unit]) + np.arange(after[-1])
        return np.frombuffer(b"".join(found), np.int32)[place], np.append(0, after)[np.searchsorted(start, rows[1:])]

    def decode(self, ids: list[int]) -> str:
        return decode(self.written, ids)


def decode(written: list[bytes], ids: list[int]) -> str:
    """The text that ids stand for, given what each id writes."""
    return b"".join(map(written.__getitem__, ids))[1:].decode("utf-8", "replace")


def encoder(vocabulary: PieceVocabulary):
    """A column function from text to its piece ids; null stays null."""
    def of(texts: pa.Array) -> pa.Array:
        parts = []
        for _, part in slices(texts, _TEXT_BYTES):
            ids, ends = vocabulary.encode(part.to_pylist())
            parts.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids)))
        found = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        return pc.if_else(pc.is_valid(texts), found, pa.scalar(None, found.type))

    return F.arrow_udf(of, "array<int>")


def decoder(vocabulary: PieceVocabulary):
    """A column function from piece ids back to text; null stays null."""
    written = vocabulary.written

    def of(ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))
        return pa.array([decode(written, values[a:b].tolist()) if valid else None for a, b, valid in
                         zip([0, *ends], ends, ids.is_valid().to_pylist())], pa.string())

    return F.arrow_udf(of, "string")


def encode_documents(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """docs with piece_ids (array of int), the encoding of every whole text.
    Empty texts have no ids, null texts null.  All other columns stay."""
    vocabulary = PieceVocabulary.load(docs.sparkSession, model_path)
    return docs.withColumn("piece_ids", encoder(vocabulary)(F.col(text)))


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """encoded with decoded_text, the text that its piece_ids stand for."""
    vocabulary = PieceVocabulary.load(encoded.sparkSession, model_path)
    ids = F.col("piece_ids")
    # Called on another function's bare result, Spark would compute that result twice.
    return encoded.withColumn("decoded_text", decoder(vocabulary)(F.when(ids.isNotNull(), ids)))
