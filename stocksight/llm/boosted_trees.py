"""Gradient-boosted decision trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth; a row goes right where its feature's bin lies above the split."""

    edges: list[np.ndarray]
    features: np.ndarray  # tree x inner node
    splits: np.ndarray
    leaves: np.ndarray    # tree x leaf

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of the second class for every row of feature values."""
        bins = _binned(rows, self.edges)
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        depth = self.leaves.shape[1].bit_length() - 1
        for features, splits, leaves in zip(self.features, self.splits, self.leaves, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (bins[every, features[at]] > splits[at])
            total += leaves[at - len(splits)]
        return total


def _binned(rows: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T, strict=True)], 1).astype(np.int16)


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 50, depth: int = 4, bins: int = 24,
              rate: float = 0.25, smoothing: float = 2.0) -> BoostedTrees:
    """Fit to ``labels`` (0 or 1), each tree to what the ones before leave unexplained."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = _binned(rows, edges)
    count, width = rows.shape
    cells = binned + np.arange(width) * bins
    margin = np.zeros(count)
    features = np.zeros((trees, 2**depth - 1), np.int64)
    splits = np.full((trees, 2**depth - 1), bins, np.int64)
    leaves = np.zeros((trees, 2**depth))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        at = np.zeros(count, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            cell = ((at - first)[:, None] * (width * bins) + cells).ravel()
            s, c = (np.bincount(cell, np.repeat(v, width), nodes * width * bins).reshape(
                nodes, width, bins).cumsum(2) for v in (slope, curve))
            # Gain of sending the bins up to each one left and the others right.
            gain = (s**2 / (c + smoothing) + (s[..., -1:] - s)**2 / (c[..., -1:] - c + smoothing)
                    - s[..., -1:]**2 / (c[..., -1:] + smoothing)).reshape(nodes, -1)
            best = gain.argmax(1)
            useful = gain[np.arange(nodes), best] > 1e-6
            features[tree, first:first + nodes] = best // bins
            splits[tree, first:first + nodes] = np.where(useful, best % bins, bins)
            at = 2 * at + 1 + (binned[np.arange(count), features[tree][at]] > splits[tree][at])
        at -= 2**depth - 1
        leaves[tree] = rate * np.bincount(at, slope, 2**depth) / (np.bincount(at, curve, 2**depth) + smoothing)
        margin += leaves[tree][at]
    return BoostedTrees(edges, features, splits, leaves)
