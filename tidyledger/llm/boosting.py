"""Small gradient-boosted trees for yes-or-no decisions on a few features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    feature: int
    below: float
    left: Split | float
    right: Split | float


def _values(node: Split | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(node, tuple):
        return np.full(len(x), node)
    left = x[:, node[0]] < node[1]
    out = np.empty(len(x))
    out[left], out[~left] = _values(node[2], x[left]), _values(node[3], x[~left])
    return out


def _grow(x: np.ndarray, residual: np.ndarray, weight: np.ndarray, depth: int, cuts: list[np.ndarray]) -> Split | float:
    """A tree of Newton steps; each split is the one that lowers the logistic loss most."""
    value = float(residual.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(x) < 10:
        return value
    best, choice = residual.sum() ** 2 / (weight.sum() + 1.0) + 1e-3, None
    for feature, edges in enumerate(cuts):
        if not len(edges):
            continue
        bins = np.searchsorted(edges, x[:, feature], "right")
        r, w = (np.cumsum(np.bincount(bins, v, len(edges) + 1)) for v in (residual, weight))
        gain = r[:-1] ** 2 / (w[:-1] + 1) + (r[-1] - r[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        if gain.max() > best:
            best, choice = gain.max(), (feature, float(edges[gain.argmax()]))
    if choice is None:
        return value
    left = x[:, choice[0]] < choice[1]
    return Split(*choice, *(_grow(x[side], residual[side], weight[side], depth - 1, cuts) for side in (left, ~left)))


class BoostedTrees(NamedTuple):
    trees: list[Split | float]
    rate: float
    threshold: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.rate * sum(_values(t, x) for t in self.trees)))


def fit_boosted(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3,
                precision: float = 0.99) -> BoostedTrees:
    """Fit on three quarters of the rows; the threshold is the lowest at which, on the other quarter,
    at least ``precision`` of the accepted rows are right."""
    held = np.arange(len(x)) % 4 == 3
    cuts = []
    for column in x[~held].T:
        values = np.unique(column)
        cuts.append(np.unique(np.quantile((values[1:] + values[:-1]) / 2, np.linspace(0, 1, 24))) if len(values) > 1
                    else values[:0])
    trees: list[Split | float] = []
    odds = np.zeros((~held).sum())
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(x[~held], y[~held] - p, p * (1 - p), depth, cuts))
        odds += rate * _values(trees[-1], x[~held])
    model = BoostedTrees(trees, rate, 0.5)
    p = model.probability(x[held])
    order = np.argsort(-p)
    right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= precision)
    return model._replace(threshold=max(0.5, float(p[order][enough[-1]])) if len(enough) else 1.1)
