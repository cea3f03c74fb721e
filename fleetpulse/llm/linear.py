"""Sparse linear text classifiers, trained in NumPy on a bounded sample.

A text has one or more kinds of hashed features (say words and word pairs).
A feature's value is its share of the text's features of its kind, so a score
is the mean weight of each kind, summed: texts of any length are scored in one
pass, without counting features first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Feature numbers of all texts of a run, and where each text begins in them (one more at the end).
Part = tuple[np.ndarray, np.ndarray]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


@dataclass
class LinearModel:
    """Weights of each class but the first, whose score is 0, with a scale and shifts that calibrate them."""

    weights: np.ndarray
    scale: float
    shift: np.ndarray

    def probabilities(self, parts: list[Part]) -> np.ndarray:
        """One row per text, one column per class."""
        return self.range_probabilities([(features, first[:-1], first[1:]) for features, first in parts])

    def range_probabilities(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """The same for ranges that may overlap: each part has features, and where each range begins and ends in them."""
        scores = np.zeros((len(parts[0][1]), len(self.weights) + 1))
        for features, begins, ends in parts:
            counts = np.maximum(ends - begins, 1)
            sums = np.zeros(len(features) + 1)
            for k, weights in enumerate(self.weights, 1):
                np.cumsum(weights[features], out=sums[1:])
                scores[:, k] += (sums[ends] - sums[begins]) / counts
        scores[:, 1:] = scores[:, 1:] * self.scale + self.shift
        return _softmax(scores)


def feature_shares(parts: list[Part]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct features and their shares."""
    out = []
    for k in range(len(parts[0][1]) - 1):
        found = [np.unique(features[first[k] : first[k + 1]], return_counts=True) for features, first in parts]
        out.append((np.concatenate([f for f, _ in found]), np.concatenate([n / max(n.sum(), 1) for _, n in found])))
    return out


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, buckets: int, classes: int, steps: int = 100) -> LinearModel:
    """Logistic regression by Adam; a fifth of the texts is left out of it and calibrates the scores.

    Texts are weighted so that each class counts alike. The calibration fits one
    scale and a shift for each class to the classes of the texts left out, as
    they are.
    """
    aside = np.arange(len(labels)) % 5 == 4 if len(labels) >= 50 else np.zeros(len(labels), bool)
    rows = np.repeat(np.arange(len(texts)), [len(cells) for cells, _ in texts])
    shares = np.concatenate([share for _, share in texts]).astype(np.float64)
    sizes = np.array([len(cells) for cells, _ in texts])
    first, filled = np.append(0, np.cumsum(sizes))[:-1], (sizes > 0)[:, None]
    used, cells = np.unique(np.concatenate([own for own, _ in texts]), return_inverse=True)
    truth = np.eye(classes)[labels]
    weight = np.where(aside, 0, (1 / classes / np.maximum(truth[~aside].sum(axis=0), 1))[labels])[:, None]
    weights, bias = np.zeros((len(used), classes)), np.zeros(classes)

    def scores() -> np.ndarray:
        return np.add.reduceat(np.append(weights[cells] * shares[:, None], np.zeros((1, classes)), axis=0), first, axis=0) * filled

    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        error = (_softmax(scores() + bias) - truth) * weight
        slope = np.stack([np.bincount(cells, shares * error[rows, c], len(used)) for c in range(classes)], axis=1)
        slope += 1e-7 * weights
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.5 * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        bias -= error.sum(axis=0)
    held = aside if aside.any() else ~aside
    raw = scores()[held]
    raw = raw[:, 1:] - raw[:, :1]
    scale, shift = 1 / max(float(raw.std()), 1e-6), np.zeros(classes - 1)
    unit = scale
    for _ in range(1000):
        full = np.concatenate([np.zeros((len(raw), 1)), raw * scale + shift], axis=1)
        error = (_softmax(full) - truth[held])[:, 1:] / held.sum()
        scale = max(scale - 0.5 * unit * float((error * raw * unit).sum()), 0.01 * unit)
        shift -= 0.5 * error.sum(axis=0)
    full = np.zeros((classes - 1, buckets), np.float32)
    full[:, used] = (weights[:, 1:] - weights[:, :1]).T
    return LinearModel(full, scale, shift)
