"""One LSTM layer with a linear head, for training on lookback windows inside tasks."""

from __future__ import annotations

import numpy as np


class Lstm:
    """Weights in one flat vector: gates (input, forget, cell, output) and the head, each with its bias last."""

    def __init__(self, features: int, hidden: int, seed: int = 0):
        self.features, self.hidden = features, hidden
        size = 4 * hidden * (features + hidden + 1) + hidden + 1
        self.flat = np.random.default_rng(seed).uniform(-1, 1, size) / np.sqrt(hidden)

    def _split(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = len(flat) - self.hidden - 1
        return flat[:cut].reshape(-1, 4 * self.hidden), flat[cut:]

    def _run(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        gates, head = self._split(self.flat)
        n, h = len(x), self.hidden
        out, cell, steps = np.zeros((n, h)), np.zeros((n, h)), []
        for t in range(x.shape[1]):
            given = np.concatenate((x[:, t], out, np.ones((n, 1))), axis=1)
            z = given @ gates
            i, f, o = (1 / (1 + np.exp(-np.clip(z[:, k * h: (k + 1) * h], -40, 40))) for k in (0, 1, 3))
            g, before = np.tanh(z[:, 2 * h: 3 * h]), cell
            cell = f * cell + i * g
            steps.append((given, i, f, g, o, before, np.tanh(cell)))
            out = o * steps[-1][-1]
        return np.concatenate((out, np.ones((n, 1))), axis=1) @ head, steps

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self._run(x)[0]

    def gradient(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Of the mean squared error, by backpropagation through time."""
        gates, head = self._split(self.flat)
        predicted, steps = self._run(x)
        error = 2 * (predicted - y) / len(y)
        last = np.concatenate((steps[-1][4] * steps[-1][6], np.ones((len(y), 1))), axis=1)
        d_gates, d_head = np.zeros_like(gates), error @ last
        d_out, d_cell = np.outer(error, head[:-1]), 0.0
        for given, i, f, g, o, before, squashed in reversed(steps):
            d_cell = d_cell + d_out * o * (1 - squashed**2)
            z = np.concatenate((d_cell * g * i * (1 - i), d_cell * before * f * (1 - f), d_cell * i * (1 - g**2), d_out * squashed * o * (1 - o)), axis=1)
            d_gates += given.T @ z
            d_out, d_cell = (z @ gates.T)[:, self.features: self.features + self.hidden], d_cell * f
        return np.concatenate((d_gates.ravel(), d_head))

    def train_epoch(self, x: np.ndarray, y: np.ndarray, rate: float, batch: int, rng: np.random.Generator) -> None:
        """One pass of mini-batch Adam in random order."""
        first, second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        order = rng.permutation(len(y))
        for step, k in enumerate(range(0, len(y), batch), 1):
            g = self.gradient(x[order[k: k + batch]], y[order[k: k + batch]])
            first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
            self.flat = self.flat - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
