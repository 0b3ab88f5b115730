"""A bidirectional gated recurrent network over bytes, in numpy.

Both directions read windows of text in step and give every position a
probability for each label. Training is backpropagation through time with Adam.
"""

from __future__ import annotations

import numpy as np


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ByteGru:
    """``weights`` hold, per direction, the input table and recurrent matrix, then the output layer."""

    def __init__(self, labels: int, hidden: int, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        shapes = [(256, 3 * hidden), (hidden, 3 * hidden)] * 2 + [(2 * hidden, labels), (1, labels)]
        self.hidden = hidden
        self.weights = [(random.normal(size=s) * (0.3 if s[0] == 256 else s[0] ** -0.5)).astype(np.float32) for s in shapes]
        self.weights[-1][:] = 0

    def _run(self, x: np.ndarray, table: np.ndarray, recur: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each of the steps of ``x`` (steps by windows)."""
        k = self.hidden
        h, states = np.zeros((x.shape[1], k), np.float32), np.empty((*x.shape, k), np.float32)
        for t in range(len(x)):
            given, back = table[x[t]], h @ recur
            gates = _gate(given[:, :2 * k] + back[:, :2 * k])
            new = np.tanh(given[:, 2 * k:] + gates[:, k:] * back[:, 2 * k:])
            if keep is not None:
                keep.append((h, gates, new, back[:, 2 * k:]))
            h = new + gates[:, :k] * (h - new)
            states[t] = h
        return states

    def probabilities(self, x: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities at every position, and the states behind them."""
        first, last = keep or (None, None)
        both = np.concatenate([self._run(x, *self.weights[:2], first), self._run(x[::-1], *self.weights[2:4], last)[::-1]], 2)
        scores = both @ self.weights[4] + self.weights[5]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True), both

    def _back(self, x: np.ndarray, recur: np.ndarray, kept: list, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        k, carried = self.hidden, 0
        given, d_recur = np.empty((*x.shape, 3 * k), np.float32), np.zeros_like(recur)
        for t in reversed(range(len(x))):
            before, gates, new, back = kept[t]
            keep, reset = gates[:, :k], gates[:, k:]
            d = error[t] + carried
            d_new = d * (1 - keep) * (1 - new * new)
            given[t] = np.concatenate([d * (before - new) * keep * (1 - keep), d_new * back * reset * (1 - reset), d_new], 1)
            recurrent = given[t].copy()
            recurrent[:, 2 * k:] *= reset
            d_recur += before.T @ recurrent
            carried = d * keep + recurrent @ recur.T
        order = np.argsort(x, axis=None, kind="stable")
        used, start = np.unique(x.ravel()[order], return_index=True)
        d_table = np.zeros((256, 3 * k), np.float32)
        d_table[used] = np.add.reduceat(given.reshape(-1, 3 * k)[order], start)
        return d_table, d_recur

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient by each weight."""
        keep: tuple[list, list] = ([], [])
        p, both = self.probabilities(x, keep)
        windows = np.arange(x.shape[1])
        loss = -float(np.log(p[:, windows, labels] + 1e-9).mean())
        p[:, windows, labels] -= 1
        p /= x.size
        flat, k = p.reshape(-1, p.shape[2]), self.hidden
        error = p @ self.weights[4].T
        return loss, [*self._back(x, self.weights[1], keep[0], error[:, :, :k]),
                      *self._back(x[::-1], self.weights[3], keep[1], error[::-1, :, k:]),
                      both.reshape(-1, 2 * k).T @ flat, flat.sum(0, keepdims=True)]

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256, rate: float = 0.02, seed: int = 0) -> None:
        """Fit to ``windows`` (one per row), whose positions all have the window's label,
        in at least ``steps`` steps and until each window was seen."""
        order = np.random.default_rng(seed).permutation(len(windows))
        steps = max(steps, -(-len(windows) // batch))
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            pick = order[np.arange((step - 1) * batch, step * batch) % len(order)]
            _, slopes = self.gradients(np.ascontiguousarray(windows[pick].T), labels[pick])
            size = np.sqrt(sum(float((g * g).sum()) for g in slopes))
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, m, s, g in zip(self.weights, mean, square, slopes):
                g = g / max(1.0, size)
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
