"""Gradient-boosted trees and isotonic calibration, for a training sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

BINS = 64
DEPTH = 3
LEARNING_RATE = 0.25
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree in heap order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        row_indices = np.arange(len(rows))
        for _ in range(DEPTH):
            node = (
                2 * node
                + 1
                + (rows[row_indices, self.features[node]] > self.cuts[node])
            )
        return self.leaves[node - len(self.cuts)]


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Tree, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (tree.predict(rows) for tree in self.trees), np.full(len(rows), self.prior)
        )


def _cut_points(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return ``BINS`` ascending cut points midway between observed values, padded with infinity.

    Quantiles are computed per class, so a rare class gets the same resolution as a common one.
    """
    distinct = np.unique(values)
    midpoints = np.append((distinct[:-1] + distinct[1:]) / 2, np.inf)
    levels = np.linspace(0, 1, BINS // 2 - 1)
    quantiles = [
        np.quantile(values[labels == label], levels) for label in np.unique(labels)
    ]
    cuts = np.unique(midpoints[np.searchsorted(midpoints, np.concatenate(quantiles))])
    return np.pad(cuts, (0, BINS - len(cuts)), constant_values=np.inf)


def _grow(
    bins: np.ndarray,
    cuts: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    monotone: np.ndarray,
) -> Tree:
    """Grow a tree level by level from histograms of the negative gradients and Hessians."""
    num_rows, num_features = bins.shape
    node, features, thresholds = np.zeros(num_rows, np.int64), [], []
    for num_nodes in 2 ** np.arange(DEPTH):
        indices = (
            (node[:, None] * num_features + np.arange(num_features)) * BINS + bins
        ).ravel()
        grad, hess = (
            np.bincount(
                indices,
                np.repeat(weights, num_features),
                num_nodes * num_features * BINS,
            )
            .reshape(num_nodes, num_features, BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        right_grad = grad[..., -1:] - grad
        right_hess = hess[..., -1:] - hess
        left = grad / (hess + L2_PENALTY)
        right = right_grad / (right_hess + L2_PENALTY)
        gains = np.round(left * grad + right * right_grad, 9)
        # The last cut sends every row left. It is always valid and is chosen if no split adds gain.
        gains[..., :-1][(monotone[:, None] & (right < left))[..., :-1]] = -np.inf
        feature, cut = np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), BINS)
        node = 2 * node + (bins[np.arange(num_rows), feature[node]] > cut[node])
        features.extend(feature)
        thresholds.extend(cuts[feature, cut])
    grad, hess = (
        np.bincount(node, weights, 2**DEPTH) for weights in (residuals, hessians)
    )
    return Tree(
        np.array(features),
        np.array(thresholds),
        LEARNING_RATE * grad / (hess + L2_PENALTY),
    )


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, num_trees: int
) -> BoostedTrees:
    """Fit ``num_trees`` trees to 0/1 labels using Newton steps on the logistic loss.

    A split on a feature flagged in ``monotone`` must not give the right child a lower value than
    the left. Ties in gain after rounding are broken by the lowest feature index.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if not len(rows):
        return BoostedTrees(prior, ())
    cuts = np.array([_cut_points(values, labels) for values in rows.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(cuts, rows.T)])
    log_odds, trees = np.full(len(rows), prior), []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        trees.append(_grow(bins, cuts, labels - probs, probs * (1 - probs), monotone))
        log_odds += trees[-1].predict(rows)
    return BoostedTrees(prior, tuple(trees))


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from raw scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    def apply(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


def fit_isotonic(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit by pooling adjacent violators, mapping each pool's mean score to its positive rate.

    With no training examples, every score maps to 0.
    """
    if not len(scores):
        return Calibration(np.zeros(1), np.zeros(1))
    _, groups = np.unique(scores, return_inverse=True)
    pools: list[tuple[float, float, float]] = []
    for size, positives, score_sum in zip(
        *(np.bincount(groups, w) for w in (None, labels, scores))
    ):
        while pools and pools[-1][1] * size >= positives * pools[-1][0]:
            size, positives, score_sum = map(
                sum, zip(pools.pop(), (size, positives, score_sum))
            )
        pools.append((size, positives, score_sum))
    sizes, positives, score_sums = np.array(pools).T
    return Calibration(score_sums / sizes, positives / sizes)
