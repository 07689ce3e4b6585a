"""Gradient-boosted decision trees on a small feature matrix, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_DEPTH = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BoostedTrees:
    """Binary classifier: trees of depth three on log-loss gradients.

    A tree is stored level by level: seven split features and thresholds, then
    eight leaf values.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.2, bins: int = 32,
            least: int = 5, smoothing: float = 10.0) -> BoostedTrees:
        """Fit on rows ``x`` with labels 0 or 1.

        ``least`` is the smallest number of rows in a leaf. ``smoothing`` is added to a
        leaf's weight, so that a few mislabelled rows can't turn it.
        """
        mean = np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3)
        model = cls(float(np.log(mean / (1 - mean))), np.zeros((0, 2**_DEPTH - 1), int), np.zeros((0, 2**_DEPTH - 1)),
                    np.zeros((0, 2**_DEPTH)))
        if len(np.unique(y)) < 2:
            return model
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
        raw, parts = np.full(len(y), model.base), []
        for _ in range(trees):
            p = _sigmoid(raw)
            feature, threshold, node = np.zeros(2**_DEPTH - 1, int), np.full(2**_DEPTH - 1, np.inf), np.zeros(len(y), int)
            for at in range(2**_DEPTH - 1):
                own = np.flatnonzero(node == at)
                best = 1e-6
                split = np.zeros(len(own), bool)
                for f, cut in enumerate(cuts):
                    if not len(cut) or not len(own):
                        continue
                    count, g, h = (np.cumsum(np.bincount(binned[own, f], weights=w, minlength=len(cut) + 1)) for w in (
                        None, (y - p)[own], (p * (1 - p))[own]))
                    gain = g[:-1] ** 2 / (h[:-1] + smoothing) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + smoothing) - g[-1] ** 2 / (h[-1] + smoothing)
                    gain[(count[:-1] < least) | (count[-1] - count[:-1] < least)] = 0
                    if gain.max() > best:
                        best, i = gain.max(), int(gain.argmax())
                        feature[at], threshold[at], split = f, cut[i], binned[own, f] > i
                node[own] = 2 * at + 1 + split
            leaf = node - (2**_DEPTH - 1)
            g, h = (np.bincount(leaf, weights=w, minlength=2**_DEPTH) for w in (y - p, p * (1 - p)))
            value = rate * g / (h + smoothing)
            raw += value[leaf]
            parts.append((feature, threshold, value))
        return cls(model.base, *(np.array(column) for column in zip(*parts)))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        raw, row = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, value in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), int)
            for _ in range(_DEPTH):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            raw += value[node - (2**_DEPTH - 1)]
        return _sigmoid(raw)
