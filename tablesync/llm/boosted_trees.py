"""Gradient-boosted trees for yes-or-no labels, small enough to fit on the driver.

Trees are full binary trees of one depth in flat arrays (children of node i are 2i+1 and 2i+2), so a
batch of rows walks all trees at once with numpy. A feature may be held to a direction: the score
then never falls (1) or never rises (-1) as that feature grows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # larger values go right
    value: np.ndarray  # trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of yes for each row; missing values go left."""
        tree = np.arange(len(self.feature))
        node = np.zeros((len(x), len(tree)), np.int64)
        for _ in range(self.value.shape[1].bit_length() - 1):
            right = np.take_along_axis(x, self.feature[tree, node], 1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        total = self.start + self.value[tree, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 4, rate: float = 0.15,
        bins: int = 32, smooth: float = 5.0) -> Trees:
    """Fit on rows ``x`` with labels ``y``; without both labels the score is a constant."""
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    if len(set(y.tolist())) < 2:
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges.T, x.T)], 1)
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    value, total = np.zeros((trees, inner + 1)), np.full(len(y), start)
    direction = np.array(directions)[:, None]
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        pull, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            sums = [np.stack([np.bincount(c, w[here], bins) for c in codes[here].T]).cumsum(1) for w in (pull, weight)]
            (gl, hl), (g, h) = sums, (s[:, -1:] for s in sums)
            left, right = (np.clip(a / (b + smooth), low[i], high[i]) for a, b in ((gl, hl), (g - gl, h - hl)))
            gain = sum(2 * v * a - v * v * (b + smooth) for v, a, b in ((left, gl, hl), (right, g - gl, h - hl)))
            gain[(direction * (right - left) < 0) | (hl <= 0) | (h - hl <= 1e-9)] = -np.inf
            whole = np.clip(g[0, 0] / (h[0, 0] + smooth), low[i], high[i])
            f, b = np.unravel_index(gain[:, :-1].argmax(), gain[:, :-1].shape)
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            if gain[f, b] > 2 * whole * g[0, 0] - whole ** 2 * (h[0, 0] + smooth) + 1e-9:
                feature[t, i], threshold[t, i] = f, edges[b, f]
                middle = (left[f, b] + right[f, b]) / 2
                if directions[f]:
                    up, down = (2 * i + 2, 2 * i + 1)[::directions[f]]
                    low[up], high[down] = middle, middle
            node[here] = 2 * i + 1 + (x[here, feature[t, i]] > threshold[t, i])
        leaf = node - inner
        sums = [np.bincount(leaf, w, inner + 1) for w in (pull, weight)]
        value[t] = rate * np.clip(sums[0] / (sums[1] + smooth), low[inner:], high[inner:])
        total += value[t, leaf]
    return Trees(start, feature, threshold, value)
