"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Arrays run over time first: ``(time, batch, ...)``.  The tagger is small, so it
trains in seconds on the driver and is shipped to the tasks as a few arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Params = dict[str, np.ndarray]


@dataclass(frozen=True)
class Tagger:
    params: Params
    tags: int

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """Best tag of every character of ``chars`` (time, batch), by Viterbi."""
        scores, _ = _emissions(self.params, chars)
        move, first = self.params["move"], self.params["first"]
        best, came = scores[0] + first, []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + move
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + scores[t]
        path = [best.argmax(axis=1)]
        for back in reversed(came):
            path.append(np.take_along_axis(back, path[-1][:, None], axis=1)[:, 0])
        return np.array(path[::-1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(inputs: np.ndarray, w: np.ndarray, hidden: int) -> tuple[np.ndarray, list]:
    """Hidden states for inputs that are already multiplied by their weights; ``w`` is recurrent."""
    h = c = np.zeros((inputs.shape[1], hidden), dtype=inputs.dtype)
    out, kept = np.empty((len(inputs), inputs.shape[1], hidden), dtype=inputs.dtype), []
    for t, x in enumerate(inputs):
        z = x + h @ w
        gates = _sigmoid(z[:, : 3 * hidden])
        i, f, o = gates[:, :hidden], gates[:, hidden : 2 * hidden], gates[:, 2 * hidden :]
        g = np.tanh(z[:, 3 * hidden :])
        before, h_before = c, h
        c = f * c + i * g
        tc = np.tanh(c)
        h = o * tc
        out[t] = h
        kept.append((i, f, o, g, before, tc, h_before))
    return out, kept


def _lstm_back(d_out: np.ndarray, kept: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the multiplied inputs and of the recurrent weights."""
    d_in = np.empty((*d_out.shape[:2], w.shape[1]), dtype=d_out.dtype)
    dw, dh, dc = np.zeros_like(w), 0.0, 0.0
    for t in range(len(d_out) - 1, -1, -1):
        i, f, o, g, before, tc, h_before = kept[t]
        dh = d_out[t] + dh
        dc = dc + dh * o * (1 - tc * tc)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        d_in[t] = dz
        dw += h_before.T @ dz
        dh, dc = dz @ w.T, dc * f
    return d_in, dw


def _emissions(p: Params, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
    hidden = p["ahead"].shape[0]
    ahead, kept_a = _lstm(p["in_ahead"][chars], p["ahead"], hidden)
    back, kept_b = _lstm(p["in_back"][chars[::-1]], p["back"], hidden)
    both = np.concatenate([ahead, back[::-1]], axis=2)
    return both @ p["out"] + p["bias"], (both, kept_a, kept_b)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _crf_gradients(p: Params, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Mean loss of the right tags, and its gradients for emissions, transitions and first tags."""
    time, batch, k = scores.shape
    move, one = p["move"], np.eye(k, dtype=scores.dtype)
    alpha, beta = np.empty_like(scores), np.zeros_like(scores)
    alpha[0] = scores[0] + p["first"]
    for t in range(1, time):
        alpha[t] = _log_sum(alpha[t - 1][:, :, None] + move, 1) + scores[t]
    for t in range(time - 2, -1, -1):
        beta[t] = _log_sum(move + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
    total = _log_sum(alpha[-1], 1)
    d_scores = np.exp(alpha + beta - total[None, :, None]) - one[tags]
    pairs = alpha[:-1, :, :, None] + move + (scores[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]
    d_move = np.exp(pairs).sum(axis=(0, 1))
    np.subtract.at(d_move, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    right = np.take_along_axis(scores, tags[:, :, None], 2).sum() + p["first"][tags[0]].sum() + move[tags[:-1], tags[1:]].sum()
    return float((total.sum() - right) / batch), d_scores / batch, d_move / batch, d_scores[0].sum(axis=0) / batch


def train(chars: np.ndarray, tags: np.ndarray, n_chars: int, n_tags: int, hidden: int = 16, steps: int = 300,
          batch: int = 64, rate: float = 0.02, seed: int = 7) -> Tagger:
    """Fit to labelled windows ``chars`` and ``tags``, both (time, windows), by Adam steps on random batches."""
    rng = np.random.default_rng(seed)
    shapes = {"in_ahead": (n_chars, 4 * hidden), "in_back": (n_chars, 4 * hidden), "ahead": (hidden, 4 * hidden),
              "back": (hidden, 4 * hidden), "out": (2 * hidden, n_tags), "bias": (n_tags,), "move": (n_tags, n_tags),
              "first": (n_tags,)}
    p = {k: (rng.standard_normal(s) * (0.25 if len(s) == 2 else 0)).astype(np.float32) for k, s in shapes.items()}
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v = {k: np.zeros_like(x) for k, x in p.items()}
    for step in range(1, steps + 1):
        some = rng.integers(0, chars.shape[1], batch)
        x, y = chars[:, some], tags[:, some]
        scores, (both, kept_a, kept_b) = _emissions(p, x)
        _, d_scores, d_move, d_first = _crf_gradients(p, scores, y)
        d_both = d_scores @ p["out"].T
        g = {"out": np.einsum("tbh,tbk->hk", both, d_scores), "bias": d_scores.sum(axis=(0, 1)), "move": d_move, "first": d_first}
        d_in, g["ahead"] = _lstm_back(d_both[:, :, :hidden], kept_a, p["ahead"])
        d_rev, g["back"] = _lstm_back(d_both[::-1, :, hidden:], kept_b, p["back"])
        for name, grad, seen in (("in_ahead", d_in, x), ("in_back", d_rev, x[::-1])):
            g[name] = np.zeros_like(p[name])
            np.add.at(g[name], seen.ravel(), grad.reshape(-1, grad.shape[2]))
        norm = float(np.sqrt(sum((a.astype(float) ** 2).sum() for a in g.values())))
        lr = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k in p:
            a = g[k] * min(1.0, 5 / (norm + 1e-9))
            m[k] = 0.9 * m[k] + 0.1 * a
            v[k] = 0.99 * v[k] + 0.01 * a * a
            p[k] = (p[k] - lr * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return Tagger(p, n_tags)
