"""A small bidirectional LSTM that labels every item of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SequenceLabeller:
    """Gives each item of a sequence a probability, reading the sequence from both ends.

    Sequences come as an array (time, sequence, feature) with a mask (time,
    sequence) of 1 for items and 0 for the padding behind them. The array holds
    only the features listed in ``columns``; all others are 0.
    """

    def __init__(self, features: int, hidden: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {f"{part}{d}": rng.normal(0, scale, shape).astype(np.float32) for d in "fb" for part, scale, shape in (
            ("x", features ** -0.5, (features, 4 * hidden)), ("h", hidden ** -0.5, (hidden, 4 * hidden)), ("b", 0.0, (4 * hidden,)))}
        self.p |= {"out": rng.normal(0, 0.1, 2 * hidden).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, columns: np.ndarray, mask: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """The hidden states in one direction, and what the way back needs."""
        n = self.hidden
        gates = x @ self.p["x" + d][columns] + self.p["b" + d]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, steps = np.zeros((*x.shape[:2], n), np.float32), []
        for t in range(len(x)) if d == "f" else reversed(range(len(x))):
            a = gates[t] + h @ self.p["h" + d]
            s, g, m = _sigmoid(a[:, :3 * n]), np.tanh(a[:, 3 * n:]), mask[t][:, None]
            new = s[:, n:2 * n] * c + s[:, :n] * g
            steps.append((t, h, c, s, g, new))
            h, c = m * s[:, 2 * n:] * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            states[t] = h
        return states, steps

    def _learn(self, x: np.ndarray, columns: np.ndarray, mask: np.ndarray, d: str, steps: list, d_states: np.ndarray, grads: dict) -> None:
        """Add the gradients of one direction's weights, going back through time."""
        n = self.hidden
        d_gates = np.zeros((*x.shape[:2], 4 * n), np.float32)
        dh = dc = np.zeros((x.shape[1], n), np.float32)
        grads["h" + d] = np.zeros_like(self.p["h" + d])
        for t, h, c, s, g, new in reversed(steps):
            m, tanh = mask[t][:, None], np.tanh(new)
            dh = dh + d_states[t]
            d_new = m * (dh * s[:, 2 * n:] * (1 - tanh ** 2) + dc)
            d_s = np.hstack([d_new * g, d_new * c, m * dh * tanh]) * s * (1 - s)
            d_gates[t] = np.hstack([d_s, d_new * s[:, :n] * (1 - g ** 2)])
            grads["h" + d] += h.T @ d_gates[t]
            dh, dc = (1 - m) * dh + d_gates[t] @ self.p["h" + d].T, (1 - m) * dc + d_new * s[:, n:2 * n]
        flat = d_gates.reshape(-1, 4 * n)
        grads["x" + d], grads["b" + d] = np.zeros_like(self.p["x" + d]), flat.sum(axis=0)
        grads["x" + d][columns] = x.reshape(len(flat), -1).T @ flat

    def predict(self, x: np.ndarray, columns: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._read(x, columns, mask, d)[0] for d in "fb"], axis=2)
        return _sigmoid(states @ self.p["out"] + self.p["bias"])

    def fit(self, batches: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], rounds: int, rate: float = 0.01) -> None:
        """Adam on the log loss of batches of (sequences, columns, mask, labels)."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        for _ in range(rounds):
            for x, columns, mask, labels in batches:
                step += 1
                (f, f_steps), (b, b_steps) = self._read(x, columns, mask, "f"), self._read(x, columns, mask, "b")
                states = np.concatenate([f, b], axis=2)
                error = (_sigmoid(states @ self.p["out"] + self.p["bias"]) - labels) * mask / mask.sum()
                grads = {"out": np.einsum("tbh,tb->h", states, error), "bias": error.sum(keepdims=True).ravel()}
                d_states = error[:, :, None] * self.p["out"]
                self._learn(x, columns, mask, "f", f_steps, d_states[:, :, :self.hidden], grads)
                self._learn(x, columns, mask, "b", b_steps, d_states[:, :, self.hidden:], grads)
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.p[k] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
