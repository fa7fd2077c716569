"""A gated recurrent language model with a class-factored output, in numpy.

Tokens are ranks in a vocabulary ordered by frequency. Output words are grouped
into classes of neighbours in that order, about as many as a class has words, so
that the work per token grows with the root of the vocabulary. A word's
probability is that of its class times that of the word within it, both given the
hidden state. The last class stands for every word outside the vocabulary. Output
biases start at the words' own frequencies, so training only has to learn what
context adds.

Training runs backpropagation through ``WINDOW`` steps at a time and carries the
hidden state, but no gradient, from window to window.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
#: Words of a class, at least.
CLASS = 64
WINDOW = 32
RATE = 0.08


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _softmax(x: np.ndarray) -> np.ndarray:
    """In place; each row adds up to 1."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _log_softmax_at(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Log of the softmax of each row of ``x``, at one column."""
    x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(x)), column]
    return chosen - np.log(np.exp(x, out=x).sum(axis=1))


class GatedModel:
    """Parameters are float32 arrays in ``p``; ``counts`` has the training count of
    every vocabulary word and, last, of all other words together."""

    def __init__(self, counts: np.ndarray, seed: int = 1) -> None:
        self.words = len(counts) - 1
        self.width = max(CLASS, int(np.ceil(np.sqrt(self.words))))
        self.classes = -(-self.words // self.width)
        rng = np.random.default_rng(seed)
        padded = np.full(self.classes * self.width, 1e-9)
        padded[: self.words] = counts[:-1]
        in_class = padded.reshape(-1, self.width).sum(axis=1)
        small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = {
            "input": small(self.words + 1, 3 * HIDDEN),
            "gates": small(HIDDEN, 2 * HIDDEN),
            "state": small(HIDDEN, HIDDEN),
            "class": small(HIDDEN, self.classes + 1) * 0.1,
            "class_bias": np.log(np.r_[in_class, counts[-1]] + 1).astype(np.float32),
            "word": small(self.classes, HIDDEN, self.width) * 0.1,
            "word_bias": np.log(padded).reshape(-1, self.width).astype(np.float32),
        }

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates and candidate that made it."""
        given = self.p["input"][token]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + state @ self.p["gates"])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + (reset * state) @ self.p["state"])
        return new + keep * (state - new), keep, reset, new

    def _by_class(self, target: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """Places of the targets of each class, without the last class."""
        group = np.minimum(target // self.width, self.classes)
        group[target == self.words] = self.classes
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(self.classes + 1))
        return [(c, order[s:e]) for c, (s, e) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if e > s]

    def log_probability(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log probability of each target given the state before it."""
        group = np.where(target == self.words, self.classes, target // self.width)
        out = _log_softmax_at(states @ self.p["class"] + self.p["class_bias"], group)
        for c, at in self._by_class(target):
            out[at] += _log_softmax_at(states[at] @ self.p["word"][c] + self.p["word_bias"][c], target[at] - c * self.width)
        return out

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log probability of each whole text, its state carried from window to window."""
        order = np.argsort([-len(x) for x in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        total, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        start = 0
        while start < lengths.max(initial=0):
            active = int(np.searchsorted(-lengths, -start))
            tokens = np.full((WINDOW, active), -1, np.int64)
            for i, text in enumerate(order[:active]):
                part = texts[text][start : start + WINDOW]
                tokens[: len(part), i] = part
            states = np.empty((WINDOW, active, HIDDEN), np.float32)
            now = state[:active]
            for t in range(WINDOW):
                states[t] = now
                alive = int(np.searchsorted(-lengths, -(start + t)))
                now = now.copy()
                now[:alive] = self.step(now[:alive], tokens[t, :alive])[0]
            state[:active] = now
            there = tokens >= 0
            scores = np.zeros(tokens.shape)
            scores[there] = self.log_probability(states[there], tokens[there])
            total[:active] += scores.sum(axis=0)
            start += WINDOW
        out = np.empty(len(texts))
        out[order] = total
        return out

    def _gradients(self, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """One window of ``tokens`` (steps by sequences): the state after it, and gradients."""
        p, steps = self.p, len(tokens)
        trail, states = [], [state]
        for token in tokens[:-1]:
            new_state, *parts = self.step(states[-1], token)
            trail.append(parts)
            states.append(new_state)
        hidden, target = np.concatenate(states), tokens.ravel()
        n, rows = len(target), np.arange(len(target))
        grad = {name: np.zeros_like(x) for name, x in p.items()}
        error = _softmax(hidden @ p["class"] + p["class_bias"])
        error[rows, np.where(target == self.words, self.classes, target // self.width)] -= 1
        grad["class"], grad["class_bias"] = hidden.T @ error / n, error.sum(axis=0) / n
        back = error @ p["class"].T
        for c, at in self._by_class(target):
            error = _softmax(hidden[at] @ p["word"][c] + p["word_bias"][c])
            error[np.arange(len(at)), target[at] - c * self.width] -= 1
            grad["word"][c], grad["word_bias"][c] = hidden[at].T @ error / n, error.sum(axis=0) / n
            back[at] += error @ p["word"][c].T
        back = (back / n).reshape(steps, -1, HIDDEN)
        given = np.zeros((steps - 1, tokens.shape[1], 3 * HIDDEN), back.dtype)
        held = np.zeros((steps - 1, tokens.shape[1], HIDDEN), back.dtype)
        later = back[-1]
        for t in range(steps - 2, -1, -1):
            (keep, reset, new), old = trail[t], states[t]
            into_new = later * (1 - keep) * (1 - new * new)
            through = into_new @ p["state"].T
            gates = given[t, :, : 2 * HIDDEN]
            held[t] = reset * old
            gates[:, :HIDDEN] = later * (old - new) * keep * (1 - keep)
            gates[:, HIDDEN:] = through * held[t] * (1 - reset)
            given[t, :, 2 * HIDDEN :] = into_new
            later = back[t] + later * keep + through * reset + gates @ p["gates"].T
        given = given.reshape(-1, 3 * HIDDEN)
        grad["state"] = held.reshape(-1, HIDDEN).T @ given[:, 2 * HIDDEN :]
        grad["gates"] = hidden[: len(given)].T @ given[:, : 2 * HIDDEN]
        order = np.argsort(tokens[:-1], axis=None, kind="stable")
        used, first = np.unique(tokens[:-1].ravel()[order], return_index=True)
        grad["input"] = (used, np.add.reduceat(given[order], first, axis=0))
        return self.step(states[-1], tokens[-1])[0], grad

    def train(self, sequences: np.ndarray, batch: int = 128) -> None:
        """One pass over sequences (rows of tokens, a multiple of ``WINDOW`` long)."""
        seen = {name: np.full_like(x, 1e-6) for name, x in self.p.items()}
        for first in range(0, len(sequences), batch):
            some = sequences[first : first + batch].T.astype(np.int64)
            state = np.zeros((some.shape[1], HIDDEN), np.float32)
            for start in range(0, len(some), WINDOW):
                state, grad = self._gradients(state, some[start : start + WINDOW])
                for name, x in grad.items():
                    at, x = x if name == "input" else (slice(None), x)
                    seen[name][at] += x * x
                    self.p[name][at] -= RATE * x / np.sqrt(seen[name][at])

    def pack(self) -> bytes:
        return np.concatenate([x.ravel() for x in self.p.values()]).astype(np.float32).tobytes()

    def unpack(self, data: bytes) -> GatedModel:
        """Take over packed parameters."""
        flat, start = np.frombuffer(data, np.float32), 0
        for name, x in self.p.items():
            self.p[name] = flat[start : start + x.size].reshape(x.shape).copy()
            start += x.size
        return self
