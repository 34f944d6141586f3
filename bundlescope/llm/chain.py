"""Linear-chain conditional random fields over long label sequences, in numpy.

Many sequences lie one after another in one array; ``first`` marks where each
begins.  Forward and backward messages run over segments of fixed length side
by side: the transfer matrix of every segment is built first, messages then
pass from segment to segment, and a last sweep fills in the positions.  That is
exact, and a sequence of any length costs no more steps than short ones.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 64


def posteriors(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, begin: np.ndarray,
               pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities (positions x labels) by forward-backward.

    scores: positions x labels; moves: label before x label; begin: scores of a
    sequence's first label.  With pairs, also the expected number of moves.
    """
    n, k = scores.shape
    if not n:
        return np.zeros((0, k)), np.zeros((k, k)) if pairs else None
    count = -(-n // SEGMENT)
    local = np.ones((count * SEGMENT, k))
    local[:n] = np.exp(scores - scores.max(1, keepdims=True))
    local = np.maximum(local, 1e-30).reshape(count, SEGMENT, k)
    opens = np.ones(count * SEGMENT, bool)
    opens[:n] = first
    opens[0] = True
    opens = opens.reshape(count, SEGMENT)
    move, start = np.exp(moves), np.exp(begin)

    transfer = np.broadcast_to(np.eye(k), (count, k, k)).copy()
    for t in range(SEGMENT):
        after = (transfer.reshape(-1, k) @ move).reshape(count, k, k)
        new = opens[:, t]
        after[new] = transfer[new].sum(2, keepdims=True) * start
        transfer = after * local[:, t, None]
        transfer /= transfer.sum((1, 2), keepdims=True)
    into, out = np.ones((count, k)), np.ones((count, k))
    for s in range(1, count):
        message = into[s - 1] @ transfer[s - 1]
        into[s] = message / message.sum()
    for s in range(count - 1, 0, -1):
        message = transfer[s] @ out[s]
        out[s - 1] = message / message.sum()

    forward, message = np.empty_like(local), into
    for t in range(SEGMENT):
        message = np.where(opens[:, t, None], message.sum(1, keepdims=True) * start,
                           message @ move) * local[:, t]
        message /= message.sum(1, keepdims=True)
        forward[:, t] = message
    backward, message = np.empty_like(local), out
    for t in range(SEGMENT - 1, -1, -1):
        backward[:, t] = message
        message = message * local[:, t]
        message = np.where(opens[:, t, None], (message @ start)[:, None], message @ move.T)
        message /= message.sum(1, keepdims=True)
    forward, backward = forward.reshape(-1, k)[:n], backward.reshape(-1, k)[:n]
    found = forward * backward
    found /= found.sum(1, keepdims=True)
    if not pairs:
        return found, None
    inner = np.flatnonzero(~opens.reshape(-1)[:n])
    ahead = local.reshape(-1, k)[inner] * backward[inner]
    both = forward[inner - 1][:, :, None] * move * ahead[:, None]
    return found, (both / both.sum((1, 2), keepdims=True)).sum(0)


def best_labels(scores: np.ndarray, first: np.ndarray, moves: np.ndarray,
                begin: np.ndarray, end: np.ndarray | None = None) -> np.ndarray:
    """The most likely label of each position by Viterbi, decoding all
    sequences of the batch side by side, longest first.  end: scores of a
    sequence's last label."""
    n, k = scores.shape
    labels = np.zeros(n, np.int64)
    if not n:
        return labels
    starts = np.flatnonzero(first)
    sizes = np.diff(starts, append=n)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    best = scores[starts] + begin
    back = np.zeros((n, k), np.int8 if k < 128 else np.int32)
    for t in range(1, int(sizes[0])):
        live = int(np.searchsorted(-sizes, -t, "left"))
        ways = best[:live, :, None] + moves
        at = starts[:live] + t
        back[at] = ways.argmax(1)
        best[:live] = ways.max(1) + scores[at]
    label = (best if end is None else best + end).argmax(1)
    for t in range(int(sizes[0]) - 1, -1, -1):
        live = int(np.searchsorted(-sizes, -t, "left"))
        at = starts[:live] + t
        labels[at] = label[:live]
        label[:live] = back[at, label[:live]]
    return labels


def fit(rows: list[np.ndarray], sizes: list[np.ndarray], features: int, labels: np.ndarray,
        first: np.ndarray, kinds: int, steps: int, rate: float = 0.2, decay: float = 1e-3
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature weights (features x kinds), moves and begin that maximise the
    likelihood of the labels.

    rows and sizes: the feature numbers of all positions, one after another,
    and how many each position has.
    """
    weights, moves, begin = np.zeros((features, kinds)), np.zeros((kinds, kinds)), np.zeros(kinds)
    flat, counts = np.concatenate(rows), np.concatenate(sizes)
    owner = np.repeat(np.arange(len(counts)), counts)
    wanted = np.eye(kinds)[labels]
    inner = np.flatnonzero(~first)
    seen = np.zeros((kinds, kinds))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    squares = [np.full(p.shape, 1e-6) for p in (weights, moves, begin)]
    for _ in range(steps):
        scores = np.stack([np.bincount(owner, weights[flat, j], len(counts))
                           for j in range(kinds)], 1)
        found, expected = posteriors(scores, first, moves, begin, pairs=True)
        error = wanted - found
        slopes = [np.stack([np.bincount(flat, error[owner, j], features) for j in range(kinds)], 1)
                  - decay * weights, seen - expected - decay * moves, error[first].sum(0)]
        for value, slope, square in zip((weights, moves, begin), slopes, squares):
            square += slope ** 2
            value += rate * slope / np.sqrt(square)
    return weights, moves, begin
