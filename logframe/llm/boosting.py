"""Gradient-boosted decision trees for two classes, on numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of one depth: node i splits to 2i+1 and 2i+2."""
    bias: float
    column: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    value: np.ndarray  # trees x leaves

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.bias), np.arange(len(rows))
        for column, limit, value in zip(self.column, self.limit, self.value):
            at = np.zeros(len(rows), dtype=np.int64)
            while len(at) and at[0] < len(column):
                at = 2 * at + 1 + (rows[every, column[at]] > limit[at])
            total += value[at - len(column)] if len(at) else 0
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32,
        smoothing: float = 5.0) -> Trees:
    """Newton boosting with logistic loss over quantile bins; equal inputs give
    equal trees."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], axis=1)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    bias, inner = float(np.log(share / (1 - share))), 2**depth - 1
    odds = np.full(len(rows), bias)
    columns, limits, values = (np.zeros((trees, n)) for n in (inner, inner, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = labels - p, p * (1 - p)
        at = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            gain, where = np.zeros(width), np.zeros((width, 2), dtype=np.int64)
            for c in range(rows.shape[1]):
                slot = (at - first) * bins + binned[:, c]
                g = np.bincount(slot, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(slot, curve, width * bins).reshape(width, bins).cumsum(axis=1)
                score = (g**2 / (h + smoothing) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + smoothing)
                         - g[:, -1:]**2 / (h[:, -1:] + smoothing))[:, :max(1, len(edges[c]))]
                best = score.argmax(axis=1)
                better = (score[np.arange(width), best] > gain + 1e-9) & (len(edges[c]) > 0)
                gain[better] = score[np.arange(width), best][better]
                where[better] = np.stack([np.full(width, c), best], axis=1)[better]
            nodes = first + np.arange(width)
            columns[t, nodes] = where[:, 0]
            limits[t, nodes] = [edges[c][b] if g > 0 else np.inf for g, (c, b) in zip(gain, where)]
            column = columns[t, at].astype(np.int64)
            at = 2 * at + 1 + (rows[np.arange(len(rows)), column] > limits[t, at])
        leaf = at - inner
        values[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + smoothing)
        odds += values[t, leaf]
    return Trees(bias, columns.astype(np.int64), limits, values)
