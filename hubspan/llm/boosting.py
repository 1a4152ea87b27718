"""A small gradient-boosted tree classifier for two classes, on binned features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of equal depth; inner node ``i`` sends a row to ``2i+1``, or ``2i+2`` if its feature exceeds the cut."""

    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray
    leaves: np.ndarray  # trees x leaves, in log-odds
    bias: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, each = np.full(len(rows), self.bias), np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.3,
              ridge: float = 1.0) -> BoostedTrees:
    """Fit to labels 0 and 1 by second-order boosting of the logistic loss."""
    n, width = rows.shape
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)  # cuts x features
    binned = np.column_stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(width)])
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    total, inner = np.full(n, bias), (1 << depth) - 1
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend, node = labels - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            slots = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            sums = [np.bincount(slots.ravel(), np.repeat(x, width), count * width * BINS).reshape(count, width, BINS)
                    for x in (slope, bend)]
            below = [np.cumsum(s, axis=2)[:, :, :-1] for s in sums]
            above = [s.sum(axis=2, keepdims=True) - b for s, b in zip(sums, below)]
            gain = below[0] ** 2 / (below[1] + ridge) + above[0] ** 2 / (above[1] + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            features[t, first : first + count], cuts[t, first : first + count] = feature, edges[cut, feature]
            node = 2 * node + 1 + (binned[np.arange(n), feature[node - first]] > cut[node - first])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        total += leaves[t][leaf]
    return BoostedTrees(features, cuts, leaves, bias)
