"""Linear classifiers on hashed character n-grams.

A text is scored by looking up one weight for each of its n-grams and averaging,
so a fitted model is one small array whose size does not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from attrition.llm.textbytes import as_bytes, lower, segments

_MULTIPLIER = 0x9E3779B97F4A7C15


def ngram_slots(data: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The table slot of the n-gram that starts at each byte.

    ``size`` is at most 8 bytes. N-grams that would run into the next text get the
    slot ``2**bits``, which every table keeps at zero.
    """
    packed = data.astype(np.uint64)
    for k in range(1, size):
        packed[:-k or None] |= data[k:].astype(np.uint64) << np.uint64(8 * k)
    packed += np.uint64(size)
    packed *= np.uint64(_MULTIPLIER)
    packed ^= packed >> np.uint64(29)
    packed *= np.uint64(0xBF58476D1CE4E5B9)
    slots = (packed >> np.uint64(64 - bits)).astype(np.int64)
    for k in range(1, size):
        slots[np.maximum(offsets[1:] - k, offsets[:-1])[offsets[1:] > offsets[:-1]]] = 1 << bits
    return slots


@dataclass(frozen=True)
class Grams:
    """Which n-grams a classifier reads, and how many table slots they share."""

    sizes: tuple[int, ...] = (4, 5)
    bits: int = 20
    fold: bool = True

    def slots(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        data, offsets = as_bytes(texts)
        data = lower(data) if self.fold else data
        return [ngram_slots(data, offsets, n, self.bits) for n in self.sizes], offsets

    def means(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """The mean weight of each text's n-grams; 0 for a text without any."""
        table = np.append(weights, weights.dtype.type(0))
        out = np.zeros(len(texts))
        for i, j in segments(texts):
            slots, offsets = self.slots(texts.slice(i, j - i))
            sums = np.zeros(j - i)
            for s in slots:
                running = np.zeros(len(s) + 1)
                np.cumsum(table[s], out=running[1:])
                sums += running[offsets[1:]] - running[offsets[:-1]]
            out[i:j] = sums / np.maximum(self.totals(offsets), 1)
        return out

    def totals(self, offsets: np.ndarray) -> np.ndarray:
        return sum(np.maximum(np.diff(offsets) - n + 1, 0) for n in self.sizes)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """How often each slot occurs in all texts together."""
        total = np.zeros(1 << self.bits, dtype=np.int64)
        for i, j in segments(texts):
            for s in self.slots(texts.slice(i, j - i))[0]:
                total += np.bincount(s, minlength=len(total) + 1)[:-1]
        return total

    def rows(self, texts: pa.Array, used: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its distinct slots and the share of its n-grams in each.

        ``used`` is a mask of the slots that count; by default all do.
        """
        used = np.append(np.ones(1 << self.bits, dtype=bool) if used is None else used, False)
        out = []
        for i, j in segments(texts):
            slots, offsets = self.slots(texts.slice(i, j - i))
            totals = self.totals(offsets)
            for k in range(j - i):
                own = np.concatenate([s[offsets[k]:offsets[k + 1]] for s in slots])
                found, n = np.unique(own[used[own]], return_counts=True)
                out.append((found.astype(np.int32), (n / max(totals[k], 1)).astype(np.float32)))
        return out


class Sparse:
    """Rows of (slots, values), kept in three flat arrays."""

    def __init__(self, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        self.ends = np.concatenate([[0], np.cumsum([len(s) for s, _ in rows], dtype=np.int64)])
        self.slots = np.concatenate([s for s, _ in rows] or [np.zeros(0, np.int32)])
        self.values = np.concatenate([v for _, v in rows] or [np.zeros(0, np.float32)])
        self.owner = np.repeat(np.arange(len(rows), dtype=np.int32), np.diff(self.ends))
        self.n = len(rows)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, self.values * weights[self.slots], minlength=self.n)

    def back(self, by_row: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.slots, self.values * by_row[self.owner].astype(np.float32), minlength=size)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: Sparse, y: np.ndarray, size: int, scale: np.ndarray | float = 1.0,
                 weight: np.ndarray | None = None, l2: float = 1e-4,
                 steps: int = 80) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by full-batch Adam steps.

    ``scale`` multiplies each feature before the fit; the returned weights apply to
    the features as given. All weights start from the best common factor, which
    matters for slots that the sample does not show. With one class only, or no
    rows, every text gets the smoothed share of positives.
    """
    scale = np.broadcast_to(np.asarray(scale, dtype=np.float64), (size,))
    prior = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(prior / (1 - prior)))
    if not len(y) or y.min() == y.max():
        return np.zeros(size, dtype=np.float32), bias
    weight = np.ones(len(y)) if weight is None else weight
    weight = weight / weight.sum()
    base = x.dot(scale)
    spread = base.std() or 1.0
    shared, own, state = 1.0 / spread, np.zeros(size), None
    unit = 1.0 / spread
    for t in range(1, steps + 1):
        margin = x.dot(scale * own) * unit + base * shared + bias
        gap = weight * (sigmoid(margin) - y)
        grads = (x.back(gap, size) * scale * unit + l2 * own, float(gap @ base) * unit, float(gap.sum()))
        if state is None:
            state = [(np.zeros_like(g), np.zeros_like(g)) for g in map(np.asarray, grads)]
        moves = []
        for k, g in enumerate(grads):
            m, v = state[k]
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * np.square(g)
            state[k] = m, v
            moves.append(0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8))
        own -= moves[0]
        shared -= float(moves[1]) * unit
        bias -= float(moves[2])
    return (scale * (own * unit + shared)).astype(np.float32), bias


def log_count_ratios(positive: np.ndarray, negative: np.ndarray, strength: float = 10.0) -> np.ndarray:
    """Naive Bayes log-count ratio of each slot.

    ``strength`` pseudo-counts are split as the classes are, so that a slot without
    evidence gets 0.
    """
    p, n = max(positive.sum(), 1), max(negative.sum(), 1)
    share = p / (p + n)
    return np.log((positive + strength * share) / p) - np.log((negative + strength * (1 - share)) / n) \
        - np.log(strength * share / p) + np.log(strength * (1 - share) / n)


@dataclass(frozen=True)
class Calibration:
    """Turns margins into probabilities; large margins are compressed first."""

    unit: float
    slope: float
    bias: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.arcsinh(margins / self.unit) + self.bias)


def calibrate(margins: np.ndarray, y: np.ndarray) -> Calibration:
    """Fit a :class:`Calibration` by Newton steps on the logistic loss.

    With one class only, every margin gets the smoothed share of positives.
    """
    prior = (y.sum() + 1) / (len(y) + 2)
    if not len(y) or y.min() == y.max():
        return Calibration(1.0, 0.0, float(np.log(prior / (1 - prior))))
    unit = float(np.median(np.abs(margins))) or float(np.abs(margins).max()) or 1.0
    x = np.stack([np.arcsinh(margins / unit), np.ones(len(y))], axis=1)
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    at = np.array([0.0, float(np.log(prior / (1 - prior)))])

    def loss(w):
        z = x @ w
        return float((np.logaddexp(0, z) - target * z).sum() + 1e-3 * w @ w)

    for _ in range(50):
        p = sigmoid(x @ at)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 2e-3 * np.eye(2), x.T @ (p - target) + 2e-3 * at)
        size, now = 1.0, loss(at)
        while size > 1e-6 and loss(at - size * step) > now:
            size /= 2
        at = at - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return Calibration(unit, float(at[0]), float(at[1]))
