"""Histogram gradient-boosted trees in NumPy, for binary labels.

Training bins each feature once by its quantiles and then only sums gradients per
bin.  All trees have the same depth and are stored as flat arrays, so a whole
batch of rows walks down a tree with a few array lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` hold the inner nodes of each tree, level by level."""

    base: float
    feature: np.ndarray  # trees x (2**depth - 1)
    threshold: np.ndarray
    leaf: np.ndarray  # trees x 2**depth

    def margin(self, x: np.ndarray) -> np.ndarray:
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        total = np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(node) else 0.0
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    l2: float = 1.0,
    min_weight: float = 1.0,
) -> BoostedTrees:
    """Fit by logistic loss.  Without rows, or with one label only, the model is a constant."""
    n, width = x.shape
    prior = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(prior / (1 - prior)))
    inner = 2**depth - 1
    if n == 0 or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], 1)
    thresholds = np.full((width, bins), np.inf)
    for j, c in enumerate(cuts):
        thresholds[j, : len(c)] = c
    cells = binned + np.arange(width) * bins
    margin = np.full(n, base)
    out = BoostedTrees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(at, np.repeat(gradient, width), nodes * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(weight, width), nodes * width * bins).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + l2) + (all_g - g) ** 2 / (all_h - h + l2) - all_g**2 / (all_h + l2)
            gain[(h < min_weight) | (all_h - h < min_weight) | np.isinf(thresholds)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            useful = gain.reshape(nodes, -1).max(1) > 1e-9
            feature, cut = best // bins, best % bins
            out.feature[t, first : first + nodes] = feature
            out.threshold[t, first : first + nodes] = np.where(useful, thresholds[feature, cut], np.inf)
            here = node - first
            node = 2 * node + 1 + (x[np.arange(n), feature[here]] > out.threshold[t, node])
        leaf = node - inner
        step = np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + l2)
        out.leaf[t] = rate * step
        margin += out.leaf[t, leaf]
    return out
