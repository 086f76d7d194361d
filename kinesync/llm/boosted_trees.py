"""Gradient-boosted decision trees for two classes, kept as flat node arrays.

All trees are complete, so a node's children follow from its number and many rows walk all trees at once. A chosen
feature can be made monotonic: a higher value then never lowers (+1) or never raises (-1) the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    feature: np.ndarray    # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); values above it go right
    leaf: np.ndarray       # (trees, leaves)
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for every row of ``x``."""
        trees, inner = self.feature.shape
        tree, node = np.arange(trees)[None, :], np.zeros((len(x), trees), np.int64)
        rows = np.arange(len(x))[:, None]
        while inner and node.size and node[0, 0] < inner:
            node = 2 * node + 1 + (x[rows, self.feature[tree, node]] > self.threshold[tree, node])
        return self.start + self.leaf[tree, node - inner].sum(axis=1)


def fit_trees(x: np.ndarray, y: np.ndarray, monotonic: dict[int, int], trees: int = 60, depth: int = 4,
              rate: float = 0.15, bins: int = 64, ridge: float = 5.0) -> Trees:
    """Fit to labels ``y`` in {0, 1}. With no rows, or rows of one class only, every score is the same."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return Trees(np.zeros((1, 1), np.int64), np.full((1, 1), np.inf), np.zeros((1, 2)), start)
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f], side="left") for f, c in enumerate(cuts)])
    inner, score = 2 ** depth - 1, np.full(len(y), start)
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = y - p, p * (1 - p)
        node, low, high = np.zeros(len(y), np.int64), {0: -np.inf}, {0: np.inf}
        for k in range(inner):
            here = np.flatnonzero(node == k)
            best, side, f = (1e-6, None), None, None
            for g in range(len(cuts)):
                if not len(here) or not len(cuts[g]):
                    continue
                n = len(cuts[g]) + 1
                gs = np.cumsum(np.bincount(binned[g, here], slope[here], n))
                ws = np.cumsum(np.bincount(binned[g, here], weight[here], n))
                left, right = gs[:-1] / (ws[:-1] + ridge), (gs[-1] - gs[:-1]) / (ws[-1] - ws[:-1] + ridge)
                gain = gs[:-1] * left + (gs[-1] - gs[:-1]) * right - gs[-1] ** 2 / (ws[-1] + ridge)
                if monotonic.get(g):
                    gain = np.where((right - left) * monotonic[g] < 0, 0, gain)
                if gain.max() > best[0]:
                    at = int(gain.argmax())
                    best, side, f = (gain[at], at), (left[at], right[at]), g
            a, b = 2 * k + 1, 2 * k + 2
            low[a], high[a], low[b], high[b] = low[k], high[k], low[k], high[k]
            if f is None:
                node[here] = a
                continue
            feature[t, k], threshold[t, k] = f, cuts[f][best[1]]
            node[here] = np.where(binned[f, here] > best[1], b, a)
            if monotonic.get(f):
                middle = float(np.clip(np.mean(side), low[k], high[k]))
                up, down = (b, a) if monotonic[f] > 0 else (a, b)
                low[up], high[down] = middle, middle
        for k in range(inner, 2 * inner + 1):
            here = node == k
            value = slope[here].sum() / (weight[here].sum() + ridge)
            leaf[t, k - inner] = rate * float(np.clip(value, low[k], high[k]))
        score += leaf[t, node - inner]
    return Trees(feature, threshold, leaf, start)
