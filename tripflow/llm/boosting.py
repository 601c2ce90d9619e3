"""Gradient-boosted decision trees for yes-or-no labels, in numpy."""

from __future__ import annotations

import numpy as np

DEPTH = 3


class BoostedTrees:
    """Full trees of one depth, fitted by Newton steps on the log loss.

    Node ``i`` of a tree compares one feature with one cut and goes on to ``2i + 1`` or,
    if the feature is larger, ``2i + 2``.
    """

    def __init__(self, trees: int = 40, rate: float = 0.3):
        self.trees, self.rate = trees, rate
        self.features: list[np.ndarray] = []
        self.cuts: list[np.ndarray] = []
        self.leaves: list[np.ndarray] = []

    def _leaf_of(self, x: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), int), np.arange(len(x))
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
        return node - (2 ** DEPTH - 1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        odds = np.zeros(len(x))
        options = [np.unique(np.quantile(column, np.linspace(0, 1, 17), method="lower"))[:-1] for column in x.T]
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-odds))
            slope, curve = y - p, p * (1 - p)
            features, cuts = np.zeros(2 ** DEPTH - 1, int), np.full(2 ** DEPTH - 1, np.inf)
            node = np.zeros(len(x), int)
            for i in range(2 ** DEPTH - 1):
                here = node == i
                if here.any():
                    features[i], cuts[i] = self._best_split(x[here], slope[here], curve[here], options)
                node[here] = 2 * i + 1 + (x[here, features[i]] > cuts[i])
            leaf = node - (2 ** DEPTH - 1)
            size = 2 ** DEPTH
            values = self.rate * np.bincount(leaf, slope, size) / (np.bincount(leaf, curve, size) + 1)
            odds += values[leaf]
            self.features.append(features)
            self.cuts.append(cuts)
            self.leaves.append(values)
        return self

    @staticmethod
    def _best_split(x, slope, curve, options) -> tuple[int, float]:
        whole, weight, best = slope.sum(), curve.sum(), (0.0, 0, np.inf)
        for feature, cuts in enumerate(options):
            for cut in cuts:
                over = x[:, feature] > cut
                a, b = slope[over].sum(), curve[over].sum()
                gain = a * a / (b + 1) + (whole - a) ** 2 / (weight - b + 1) - whole ** 2 / (weight + 1)
                best = max(best, (gain, feature, cut))
        return best[1], best[2]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        odds = np.zeros(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            odds += leaves[self._leaf_of(x, features, cuts)]
        return 1 / (1 + np.exp(-odds))
