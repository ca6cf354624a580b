"""A character-level bidirectional LSTM with a CRF on top, in numpy: training and decoding."""

from __future__ import annotations

import numpy as np

# Letters and digits share one class each, so that the model learns shapes, not words.
_CLASSES = 64
_OTHER_LETTER = _CLASSES - 1


def _class_table() -> np.ndarray:
    table, marks = np.full(128, 5, np.int64), iter(range(6, _OTHER_LETTER))
    for code in range(33, 127):
        c = chr(code)
        table[code] = 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else next(marks)
    return table


_TABLE = _class_table()


def char_classes(text: str) -> np.ndarray:
    """Class of every code point: 0 is kept for padding, 5 for white space."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, _TABLE[np.minimum(codes, 127)], _OTHER_LETTER)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


class Tagger:
    """Scores tags for windows of character classes and returns the best tag sequence of each."""

    def __init__(self, tags: int, hidden: int = 16, seed: int = 7):
        rng, small = np.random.default_rng(seed), 0.2
        normal = lambda *shape: (small * rng.standard_normal(shape)).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": normal(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}
        for side in ("l", "r"):
            gates = normal(_CLASSES, 4 * hidden)
            gates[:, hidden : 2 * hidden] += 0.5  # start by remembering
            self.weights |= {f"x{side}": gates, f"h{side}": normal(hidden, 4 * hidden)}

    def _run(self, x: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """Hidden states over time, shaped (steps, windows, hidden)."""
        w, h_size = self.weights, self.hidden
        h = c = np.zeros((x.shape[1], h_size), np.float32)
        out = np.empty((*x.shape, h_size), np.float32)
        inputs = w[f"x{side}"]
        for t in range(len(x)) if side == "l" else range(len(x) - 1, -1, -1):
            z = inputs[x[t]] + h @ w[f"h{side}"]
            gate = _sigmoid(z[:, : 3 * h_size])
            i, f, o = (gate[:, k * h_size : (k + 1) * h_size] for k in range(3))
            g = np.tanh(z[:, 3 * h_size :])
            before, h_before = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            out[t] = h
            if trace is not None:
                trace.append((t, i, f, o, g, before, squashed, h_before))
        return out

    def _run_back(self, x: np.ndarray, side: str, trace: list, d_out: np.ndarray, grads: dict) -> None:
        d_h = d_c = np.zeros_like(d_out[0])
        w_h = self.weights[f"h{side}"]
        d_x, d_w = np.zeros_like(self.weights[f"x{side}"]), np.zeros_like(w_h)
        for t, i, f, o, g, before, squashed, h_before in reversed(trace):
            d_h = d_h + d_out[t]
            d_c = d_c + d_h * o * (1 - squashed**2)
            d_z = np.concatenate(
                [d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], 1
            )
            np.add.at(d_x, x[t], d_z)
            d_w += h_before.T @ d_z
            d_h, d_c = d_z @ w_h.T, d_c * f
        grads[f"x{side}"], grads[f"h{side}"] = d_x, d_w

    def _gradients(self, x: np.ndarray, gold: np.ndarray) -> dict:
        """Gradient of the mean negative log-likelihood of the tag sequences ``gold``."""
        w, steps, n = self.weights, *x.shape
        traces: dict[str, list] = {"l": [], "r": []}
        states = np.concatenate([self._run(x, side, traces[side]) for side in ("l", "r")], 2)
        scores = states @ w["out"] + w["bias"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["next"], 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(w["next"] + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[None, :, None])
        pairs = ahead[:-1, :, :, None] + w["next"] + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None]
        d_next = np.exp(pairs).sum((0, 1))
        np.subtract.at(d_next, (gold[:-1].ravel(), gold[1:].ravel()), 1)
        d_scores[np.arange(steps)[:, None], np.arange(n), gold] -= 1
        d_scores /= n
        grads = {"next": d_next / n, "bias": d_scores.sum((0, 1)), "out": np.einsum("tnh,tnk->hk", states, d_scores)}
        d_states = d_scores @ w["out"].T
        for k, side in enumerate(("l", "r")):
            self._run_back(x, side, traces[side], d_states[:, :, k * self.hidden : (k + 1) * self.hidden], grads)
        return grads

    def fit(self, x: np.ndarray, gold: np.ndarray, rounds: int = 400, batch: int = 48, rate: float = 0.02, seed: int = 3) -> Tagger:
        """Train on windows and their tags, both shaped (windows, steps), with Adam."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            rows = rng.integers(0, len(x), batch)
            pace = rate * min(1, 2 * (1 - step / (rounds + 1)))
            for k, g in self._gradients(x[rows].T, gold[rows].T).items():
                g = np.clip(g, -5, 5)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.weights[k] -= (pace * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tags of each window, shaped like ``x`` (windows, steps)."""
        w, x = self.weights, x.T
        scores = np.concatenate([self._run(x, side) for side in ("l", "r")], 2) @ w["out"] + w["bias"]
        back = np.empty(scores.shape, np.int8)
        best = scores[0]
        for t in range(1, len(x)):
            ways = best[:, :, None] + w["next"]
            back[t] = ways.argmax(1)
            best = ways.max(1) + scores[t]
        tags = np.empty(x.shape, np.int8)
        tags[-1] = best.argmax(1)
        every = np.arange(x.shape[1])
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = back[t][every, tags[t]]
        return tags.T
