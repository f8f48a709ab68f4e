"""Gradient-boosted decision trees for a yes/no question over a few numeric features."""

from __future__ import annotations

import numpy as np

ROUNDS, DEPTH, RATE, BINS = 40, 3, 0.3, 16


class Boosting:
    """Logistic boosting with second-order leaf values; each tree splits all nodes of a level before the next."""

    def __init__(self, x: np.ndarray, y: np.ndarray) -> None:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        self.start = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        binned, raw = self._bins(x), np.full(len(x), self.start)
        for _ in range(ROUNDS):
            chance = 1 / (1 + np.exp(-raw))
            tree = self._grow(binned, y - chance, chance * (1 - chance))
            self.trees.append(tree)
            raw += self._value(tree, binned)

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c) for e, c in zip(self.edges, x.T)], 1)

    @staticmethod
    def _grow(binned: np.ndarray, slope: np.ndarray, weight: np.ndarray):
        nodes = 2**DEPTH - 1
        feature, cut, node = np.zeros(nodes, int), np.full(nodes, BINS), np.zeros(len(binned), int)
        for parent in range(nodes):
            rows = np.flatnonzero(node == parent)
            best = 1e-6
            for f in range(binned.shape[1]):
                g = np.cumsum(np.bincount(binned[rows, f], slope[rows], BINS))
                h = np.cumsum(np.bincount(binned[rows, f], weight[rows], BINS))
                gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                at = int(gain.argmax())
                if gain[at] > best:
                    best, feature[parent], cut[parent] = gain[at], f, at
            node[rows] = 2 * parent + 1 + (binned[rows, feature[parent]] > cut[parent])
        leaf = node - nodes
        g, h = (np.bincount(leaf, v, 2**DEPTH) for v in (slope, weight))
        return feature, cut, RATE * g / (h + 1)

    @staticmethod
    def _value(tree, binned: np.ndarray) -> np.ndarray:
        feature, cut, value = tree
        node = np.zeros(len(binned), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (binned[np.arange(len(binned)), feature[node]] > cut[node])
        return value[node - len(feature)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        binned = self._bins(x)
        return 1 / (1 + np.exp(-self.start - sum(self._value(t, binned) for t in self.trees)))
