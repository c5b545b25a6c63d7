"""Gradient-boosted trees for yes/no questions over small integer features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth: per tree the split features and cuts by level order, then the leaf values.

    A row goes right where its feature is over the cut.
    """

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, wanted: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3) -> BoostedTrees:
        """Fit by second-order boosting of the logistic loss; features are integers from 0 to 63."""
        bins, inner = 64, 2**depth - 1
        share = np.clip(wanted.mean(), 1e-3, 1 - 1e-3)
        margin = np.full(len(rows), start := float(np.log(share / (1 - share))))
        features, cuts = np.zeros((trees, inner), np.int16), np.full((trees, inner), bins, np.int16)
        leaves = np.zeros((trees, inner + 1))
        for tree in range(trees):
            chance = sigmoid(margin)
            slope, bend = wanted - chance, chance * (1 - chance)
            node = np.zeros(len(rows), np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-6)
                for feature in range(rows.shape[1]):
                    key = (node - first) * bins + rows[:, feature]
                    g = np.bincount(key, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                    h = np.bincount(key, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    at = gain.argmax(axis=1)
                    top = gain[np.arange(width), at]
                    better = np.flatnonzero(top > best)
                    best[better] = top[better]
                    features[tree, first + better], cuts[tree, first + better] = feature, at[better]
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > cuts[tree, node])
            leaf = node - inner
            leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
            margin += leaves[tree, leaf]
        return BoostedTrees(start, features, cuts, leaves)

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row."""
        margin, index = np.full(len(rows), self.start), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[index, features[node]] > cuts[node])
            margin += leaves[node - inner]
        return sigmoid(margin)
