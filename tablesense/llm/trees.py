"""Small gradient-boosted trees over features in steps from 0 to 15."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

STEPS = 16


@dataclass
class BoostedTrees:
    """Trees of equal depth; each level asks whether one feature exceeds a step."""

    depth: int = 3
    bias: float = 0.0
    feature: list[np.ndarray] = field(default_factory=list)      # of each inner node, level by level
    above: list[np.ndarray] = field(default_factory=list)
    leaf: list[np.ndarray] = field(default_factory=list)

    def raw(self, x: np.ndarray) -> np.ndarray:
        """The log odds of each row of features."""
        out, row = np.full(len(x), self.bias), np.arange(len(x))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            out += leaf[self._place(x, row, feature, above, self.depth)]
        return out

    @staticmethod
    def _place(x: np.ndarray, row: np.ndarray, feature: np.ndarray, above: np.ndarray, depth: int) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            at = 2 ** level - 1 + node
            node = 2 * node + (x[row, feature[at]] > above[at])
        return node

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 40, rate: float = 0.3, depth: int = 3) -> BoostedTrees:
        """Logistic loss with second-order steps; splits come from histograms of all rows."""
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        model = cls(depth, float(np.log(share / (1 - share))))
        if not len(y) or y.min() == y.max():
            return model
        score, row, features = np.full(len(y), model.bias), np.arange(len(y)), x.shape[1]
        cell = x + STEPS * np.arange(features)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            feature, above = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, STEPS)
            for level in range(depth):
                nodes = 2 ** level
                place = (node[:, None] * features * STEPS + cell).ravel()
                sums = [np.bincount(place, np.repeat(v, features), nodes * features * STEPS)
                        .reshape(nodes, features, STEPS).cumsum(axis=2) for v in (slope, curve)]
                (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
                gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
                best = gain.reshape(nodes, -1).argmax(axis=1)
                at = slice(nodes - 1, 2 * nodes - 1)
                feature[at], above[at] = best // STEPS, best % STEPS
                node = 2 * node + (x[row, feature[at][node]] > above[at][node])
            leaf = rate * np.bincount(node, slope, 2 ** depth) / (np.bincount(node, curve, 2 ** depth) + 1)
            score += leaf[node]
            model.feature.append(feature)
            model.above.append(above)
            model.leaf.append(leaf)
        return model
