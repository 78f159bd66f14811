"""Logistic mixing of context-based bit predictors, in numpy.

A text is coded bit by bit with a prefix code over its bytes, so frequent bytes
take few binary decisions.  Each predictor knows one context, the last few
bytes, and looks up how often a decision went either way after that context in
the training texts.  Its opinion is a log-odds, gated by the evidence behind it.
A weighted sum of the opinions gives the probability of each bit.  Which of the
predictors know their context chooses the set of weights.  The sets are fitted to
training texts; each scored text starts from them and moves its own copy along
the gradient of its coding cost every few bytes.

A byte after a context is named by one number, its key: the context in the upper
56 bits, the byte's rank below.  Contexts of bytes keep all their bits; a word so
far is known by 54 bits of its hash.  In sorted keys the bytes seen after one
context are neighbours, and so are those below one node of the prefix code.

All arrays are flat over the bytes, or the decisions, of many texts at once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np

ORDERS = (3, 5)  # context lengths in bytes; one more predictor knows the word so far
PREDICTORS = len(ORDERS) + 1
SETS = 1 << PREDICTORS
START_WEIGHT = 0.4  # of every opinion, before any text is seen
RATE = 0.006
PRIOR = 0.05  # added to the counts of both bits
GATE = 1.0  # an opinion from so many bits has half its weight
STEP = 16  # bytes of a text between two changes of its weights
_PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BitCode:
    """A prefix code: the rank of each byte among its leaves, and by rank the decisions, their tree nodes and bits in a row."""

    rank: np.ndarray
    length: np.ndarray
    start: np.ndarray
    node: np.ndarray
    bit: np.ndarray


def bit_code(byte_counts: np.ndarray) -> BitCode:
    """The Huffman code of the counts; bytes never seen have a code too."""
    order = count(256)
    heap = [(int(c) + 1, b, b) for b, c in enumerate(byte_counts)]
    heapq.heapify(heap)
    parent: dict[int, tuple[int, int]] = {}
    while len(heap) > 1:
        (ca, _, a), (cb, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        k = next(order)
        parent[a], parent[b] = (k, 0), (k, 1)
        heapq.heappush(heap, (ca + cb, k, k))
    paths = []
    for b in range(256):
        path, k = [], b
        while k in parent:
            path.append(parent[k])
            k = parent[k][0]
        paths.append(path[::-1])
    leaves = sorted(range(256), key=lambda b: [bit for _, bit in paths[b]])
    length = np.array([len(paths[b]) for b in leaves])
    flat = np.array([x for b in leaves for x in paths[b]])
    return BitCode(np.argsort(leaves).astype(np.uint8), length, np.cumsum(length) - length, flat[:, 0], flat[:, 1].astype(np.uint8))


def keys_of(code: BitCode, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each predictor, the key of every byte; texts begin at ``starts``.

    Bytes before a text's first one count as zero.
    """
    n = len(text)
    # The eight bytes before each place as one number, the last of them on top.
    padded = np.concatenate([np.zeros(8, dtype=np.uint8), text])
    before = np.ndarray(n, dtype="<u8", buffer=padded, strides=(1,)).copy()
    ends = np.append(starts[1:], n)
    for k in range(max(ORDERS)):
        at = (starts + k)[starts + k < ends]
        before[at] &= np.uint64((1 << 64) - (1 << (64 - 8 * k)))
    past = [before >> np.uint64(64 - 8 * k) for k in ORDERS]
    # The word so far: a polynomial over its bytes, from differences of running sums, shifted back to its start.
    power, inverse = _powers(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power, out=total[1:])
    opens = padded[7:-1] == 32
    opens[starts[starts < n]] = True
    begin = np.maximum.accumulate(np.where(opens, np.arange(n), 0))
    past.append((total[:-1] - total[begin]) * inverse[begin] * _PRIME >> np.uint64(10))
    # An odd factor spreads the contexts over all 56 bits and keeps them apart.
    rank = code.rank[text]
    return np.stack([((x << np.uint64(2) | np.uint64(k)) * _PRIME << np.uint64(8)) | rank for k, x in enumerate(past)])


@lru_cache(maxsize=1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0xD1342543DE82EF95
    return tuple(np.multiply.accumulate(np.array([1] + [b] * (size - 1), dtype=np.uint64)) for b in (base, pow(base, -1, 1 << 64)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _power_table(1 << max(20, n.bit_length()))
    return power[:n], inverse[:n]


def places(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each of ``first`` on, ``n`` of them, in a row."""
    ends = np.cumsum(n)
    return np.repeat(first - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)


def path_counts(code: BitCode, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each node on the way to each key was passed, the key itself last, if the sorted keys were seen ``n`` times."""
    rank, context = (keys & np.uint64(255)).astype(np.int64), keys >> np.uint64(8)
    length = code.length[rank]
    last = np.cumsum(length + 1) - 1
    out = np.empty(int((length + 1).sum()), dtype=np.int64)
    out[last] = n
    live = np.arange(len(keys))
    for depth in range(int(length.max(initial=0))):
        live = live[length[live] > depth]
        node, past = code.node[code.start[rank[live]] + depth], context[live]
        new = np.append(True, (past[1:] != past[:-1]) | (node[1:] != node[:-1]))
        out[last[live] - length[live] + depth] = np.add.reduceat(n[live], np.flatnonzero(new))[np.cumsum(new) - 1]
    return out


def opinions(code: BitCode, keys: np.ndarray, passed: np.ndarray) -> np.ndarray:
    """Gated log-odds of a 1 for the decisions on the way to each key, from its ``path_counts``."""
    rank = (keys & np.uint64(255)).astype(np.int64)
    length = code.length[rank]
    last = np.cumsum(length + 1) - 1
    seen, went = np.delete(passed, last).astype(np.float32), np.delete(passed, last - length).astype(np.float32)
    odds = np.log((went + PRIOR) / (seen - went + PRIOR)) * (seen / (seen + GATE))
    return np.where(code.bit[places(code.start[rank], length)], odds, -odds).astype(np.float32)


def _views(code: BitCode, odds: np.ndarray, begins: np.ndarray, rank: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the bytes ``at``: decisions of each, their bits, every predictor's opinions and the weight sets these choose."""
    n = code.length[rank[at]]
    bit = code.bit[places(code.start[rank[at]], n)].astype(np.float32)
    views = np.stack([odds[places(b[at], n)] for b in begins]).astype(np.float32, copy=False)
    return n, bit, views, sum((v != 0).astype(np.int64) << k for k, v in enumerate(views))


def fit_weights(code: BitCode, odds: np.ndarray, begins: np.ndarray, text: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """Weight sets that code ``text`` well, by Newton steps from one part of it to the next.

    For each set the curvature of the cost and, in a last column, its product with the weights.  Such results of
    several texts are added up and turned into weights by ``merged_weights``.
    """
    rank = code.rank[text]
    weights = np.full((SETS, PREDICTORS), START_WEIGHT)
    curvature = np.tile(np.eye(PREDICTORS), (SETS, 1, 1))
    for a in range(0, len(text), at_once):
        _, bit, views, chosen = _views(code, odds, begins, rank, np.arange(a, min(a + at_once, len(text))))
        one = 1 / (1 + np.exp(-np.clip((weights.T[:, chosen] * views).sum(axis=0), -12, 12)))
        total = lambda x: np.bincount(chosen, x, SETS)
        slope = np.stack([total((bit - one) * v) for v in views], axis=1)
        bend = one * (1 - one)
        for i in range(PREDICTORS):
            for j in range(i + 1):
                more = total(bend * views[i] * views[j])
                curvature[:, i, j] += more
                if i != j:
                    curvature[:, j, i] += more
        weights += np.linalg.solve(curvature, slope[..., None])[..., 0]
    return np.concatenate([curvature, curvature @ weights[..., None]], axis=2)


def merged_weights(fits: np.ndarray) -> np.ndarray:
    """The weights of each set from the sum of ``fit_weights`` results; without any, the weights to start with."""
    if not fits.any():
        return np.full((SETS, PREDICTORS), START_WEIGHT)
    return np.linalg.solve(fits[..., :-1], fits[..., -1:])[..., 0]


def cost_in_bits(code: BitCode, odds: np.ndarray, begins: np.ndarray, text: np.ndarray, starts: np.ndarray,
                 weights: np.ndarray, at_once: int = 1 << 17) -> np.ndarray:
    """Coding cost of each text, whose bytes stand in a row from ``starts``.

    ``begins`` says for each predictor and byte where its opinions begin in ``odds``.
    """
    docs = len(starts)
    sizes = np.diff(np.append(starts, len(text)))
    rank = code.rank[text]
    doc = np.repeat(np.arange(docs, dtype=np.int32), sizes)
    step = ((np.arange(len(text)) - starts[doc]) // STEP).astype(np.int32)
    order = np.argsort(step, kind="stable")
    ends = np.cumsum(np.bincount(step))  # of each step, in bytes
    own = [np.tile(w.astype(np.float32), docs) for w in weights.T]  # one entry for each text and set
    cost, done, s = np.zeros(docs), 0, 0
    while s < len(ends):
        # Many steps are looked up together, at least one.
        upto = max(s + 1, int(np.searchsorted(ends, done + at_once, side="right")))
        at = order[done : ends[upto - 1]]
        n, bit, views, chosen = _views(code, odds, begins, rank, at)
        whose = np.repeat(doc[at], n)
        slot = whose * SETS + chosen
        against = 1 - 2 * bit
        odds_against = np.empty(len(bit), dtype=np.float32)
        cuts = np.cumsum(n)[ends[s:upto] - done - 1]
        for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist()):
            seen, side = slot[a:b], against[a:b]
            z = sum(w[seen] * v for w, v in zip(own, views[:, a:b]))
            odds_against[a:b] = e = np.exp(np.minimum(np.maximum(z, -12), 12) * side)
            move = e / (1 + e) * side * -RATE
            for w, v in zip(own, views[:, a:b]):
                np.add.at(w, seen, move * v)
        cost += np.bincount(whose, np.log1p(odds_against), docs)
        done, s = int(ends[upto - 1]), upto
    return cost / np.log(2)
