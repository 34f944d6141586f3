"""A gated recurrent language model in numpy.

The output layer is factored into classes: the model first predicts the class
of the next token and then the token within it, so a step costs the square root
of the vocabulary.  Training uses truncated backpropagation through windows of
a token stream.  For scoring, whole documents are laid end to end in lanes that
advance side by side; the state is carried from window to window and cleared
where a document begins, so every document gets the likelihood of its complete
text.
"""

from __future__ import annotations

import heapq

import numpy as np

WIDTH = 32
CLASS_SIZE = 64
WINDOW = 24
LANES = 96
RATE = 0.08
WEIGHTS = ("inputs", "recur", "classes", "class_bias", "tokens", "token_bias")


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


class GatedModel:
    """Token ids run from 0 in order of falling frequency; ``counts`` gives how
    often each occurs, and ``end`` is the id that closes every document."""

    def __init__(self, counts: np.ndarray, end: int):
        size = -(-len(counts) // CLASS_SIZE) * CLASS_SIZE
        share = np.full(size, 1e-9)
        share[:len(counts)] = np.maximum(counts, 1e-3) / max(1, counts.sum())
        by_class = share.reshape(-1, CLASS_SIZE)
        rng = np.random.Generator(np.random.PCG64(5))
        init = lambda *s: (rng.standard_normal(s) * 0.1).astype(np.float32)
        self.end = end
        self.inputs, self.recur = init(size, 3 * WIDTH), init(WIDTH, 3 * WIDTH)
        self.classes = init(WIDTH, len(by_class)) * np.float32(0.1)
        self.class_bias = np.log(by_class.sum(1)).astype(np.float32)
        self.tokens = init(len(by_class), WIDTH, CLASS_SIZE) * np.float32(0.1)
        self.token_bias = np.log(by_class / by_class.sum(1, keepdims=True)).astype(np.float32)
        #: Sums of squared slopes, which set the size of further steps.
        self.squares = {n: np.full_like(getattr(self, n), 1e-4) for n in WEIGHTS}

    def state(self) -> np.ndarray:
        """All weights and sums of squared slopes in one row."""
        return np.concatenate([x.ravel() for n in WEIGHTS for x in (getattr(self, n), self.squares[n])])

    def restore(self, state: np.ndarray) -> None:
        """Take over what ``state`` gave."""
        at = 0
        for name in WEIGHTS:
            for of in (self.__dict__, self.squares):
                size, shape = of[name].size, of[name].shape
                of[name] = state[at:at + size].reshape(shape).astype(np.float32)
                at += size

    def _run(self, tokens: np.ndarray, keep: np.ndarray, state: np.ndarray, trace: list | None = None
             ) -> np.ndarray:
        """States after each step of a window (steps x lanes) of input tokens."""
        gates, out = self.inputs[tokens], np.empty((*tokens.shape, WIDTH), np.float32)
        for t in range(len(tokens)):
            state = state * keep[t, :, None]
            turned = state @ self.recur
            both = _logistic(gates[t, :, :2 * WIDTH] + turned[:, :2 * WIDTH])
            stay, reset = both[:, :WIDTH], both[:, WIDTH:]
            new = np.tanh(gates[t, :, 2 * WIDTH:] + reset * turned[:, 2 * WIDTH:])
            if trace is not None:
                trace.append((state, stay, reset, new, turned[:, 2 * WIDTH:]))
            state = new + stay * (state - new)
            out[t] = state
        return out

    def _by_class(self, wanted: np.ndarray):
        kind = wanted // CLASS_SIZE
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(len(self.class_bias) + 1))
        for c in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[c]:cuts[c + 1]]
            yield c, rows, wanted[rows] % CLASS_SIZE

    def _log_chance(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        classes = _log_softmax(states @ self.classes + self.class_bias)
        found = classes[np.arange(len(wanted)), wanted // CLASS_SIZE]
        for c, rows, slot in self._by_class(wanted):
            chance = _log_softmax(states[rows] @ self.tokens[c] + self.token_bias[c])
            found[rows] += chance[np.arange(len(rows)), slot]
        return found

    def _stream(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's input, the token before it, and 0 where a document begins."""
        before, keep = np.roll(ids, 1), np.ones(len(ids), np.float32)
        before[starts], keep[starts] = self.end, 0
        return before, keep

    def train(self, ids: np.ndarray, starts: np.ndarray, updates: int | None = None, width: int = LANES) -> int:
        """Learn from a stream of documents that begin at ``starts``, in ``width``
        lanes, going over it again until the number of updates is reached, or once
        if none is given.  Returns the number of updates made."""
        steps = len(ids) // width
        if steps < 2:
            return 0
        updates = -(-steps // WINDOW) if updates is None else updates
        before, keep = self._stream(ids, starts)
        lanes = lambda x: np.ascontiguousarray(x[:steps * width].reshape(width, steps).T)
        ids, before, keep = lanes(ids), lanes(before), lanes(keep)
        squares = self.squares
        state, at = np.zeros((width, WIDTH), np.float32), 0

        def learn(name: str, slope: np.ndarray, rows=slice(None)) -> None:
            squares[name][rows] += slope ** 2
            getattr(self, name)[rows] -= RATE * slope / np.sqrt(squares[name][rows])

        for _ in range(updates):
            if at >= steps:
                state, at = np.zeros_like(state), 0
            window = slice(at, at + WINDOW)
            at += WINDOW
            trace: list = []
            out = self._run(before[window], keep[window], state, trace)
            state = out[-1]
            flat, wanted = out.reshape(-1, WIDTH), ids[window].ravel()
            scale = np.float32(1 / len(wanted))
            slope = _softmax(flat @ self.classes + self.class_bias)
            slope[np.arange(len(wanted)), wanted // CLASS_SIZE] -= 1
            slope *= scale
            back = slope @ self.classes.T
            changes = [("classes", flat.T @ slope), ("class_bias", slope.sum(0))]
            tokens, bias = np.zeros_like(self.tokens), np.zeros_like(self.token_bias)
            for c, rows, slot in self._by_class(wanted):
                own = flat[rows]
                slope = _softmax(own @ self.tokens[c] + self.token_bias[c])
                slope[np.arange(len(rows)), slot] -= 1
                slope *= scale
                back[rows] += slope @ self.tokens[c].T
                tokens[c], bias[c] = own.T @ slope, slope.sum(0)
            changes += [("tokens", tokens), ("token_bias", bias)]
            back = back.reshape(out.shape)
            inputs, recur = np.empty((*out.shape[:2], 3 * WIDTH), np.float32), 0
            later = np.zeros_like(state)
            for t in range(len(out) - 1, -1, -1):
                old, stay, reset, new, turned = trace[t]
                now = back[t] + later
                fresh = now * (1 - stay) * (1 - new ** 2)
                gates = np.concatenate((now * (old - new) * stay * (1 - stay),
                                        fresh * turned * reset * (1 - reset), fresh * reset), 1)
                inputs[t, :, :2 * WIDTH], inputs[t, :, 2 * WIDTH:] = gates[:, :2 * WIDTH], fresh
                recur = recur + old.T @ gates
                later = (now * stay + gates @ self.recur.T) * keep[window][t, :, None]
            used = before[window].ravel()
            order = np.argsort(used, kind="stable")
            rows, cuts = np.unique(used[order], return_index=True)
            learn("inputs", np.add.reduceat(inputs.reshape(-1, 3 * WIDTH)[order], cuts), rows)
            learn("recur", recur)
            for change in changes:
                learn(*change)
        return updates

    def document_scores(self, ids: np.ndarray, starts: np.ndarray, lanes: int = 512) -> np.ndarray:
        """The natural log likelihood of each whole document."""
        if not len(ids):
            return np.zeros(len(starts))
        sizes = np.diff(starts, append=len(ids))
        # Fewer lanes than asked for if one document is as long as many others together.
        lanes = int(np.clip(len(ids) // sizes.max(), 1, lanes))
        heap, rows = [(0, i) for i in range(lanes)], [[] for _ in range(lanes)]
        for doc in np.argsort(-sizes, kind="stable"):
            length, lane = heapq.heappop(heap)
            rows[lane].append(doc)
            heapq.heappush(heap, (length + int(sizes[doc]), lane))
        place = np.full((max(length for length, _ in heap), lanes), -1, np.int32)
        for lane, docs in enumerate(rows):
            order = np.concatenate([np.arange(starts[d], starts[d] + sizes[d]) for d in docs])
            place[:len(order), lane] = order
        before, keep = self._stream(ids, starts)
        found, state = np.zeros(len(ids)), np.zeros((lanes, WIDTH), np.float32)
        window = max(1, 16_384 // lanes)
        for at in range(0, len(place), window):
            now = place[at:at + window]
            out = self._run(before[now], keep[now], state)
            state, real = out[-1], now >= 0
            found[now[real]] = self._log_chance(out[real], ids[now[real]])
        return np.add.reduceat(found, starts)
