"""Gradient-boosted trees with monotonic constraints, and isotonic calibration, for a bounded sample of dense rows.

Spark ML's trees do not support monotonic constraints. Without them, a few noisy labels are enough to let highly
toxic text pass the filter.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_BINS = 256
_LEARNING_RATE = 0.3
_L2_PENALTY = 1.0
# Minimum log-likelihood gain for a split, high enough that noise alone rarely reaches it.
_MIN_SPLIT_GAIN = 3.0
# Fraction of features sampled per split, so that the model does not rely on just a few of them.
_FEATURE_FRACTION = 0.4


class Split(NamedTuple):
    """An internal tree node. A leaf is a float holding its contribution to the log-odds."""

    feature: int
    threshold: float
    below: "Split | float"
    above: "Split | float"


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.threshold,
        _predict_tree(tree.below, features),
        _predict_tree(tree.above, features),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def predict(trees: list[Split | float], features: np.ndarray) -> np.ndarray:
    """Return the ensemble's uncalibrated probability for each row."""
    return _sigmoid(
        sum((_predict_tree(tree, features) for tree in trees), np.zeros(len(features)))
    )


def _candidate_thresholds(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
    return midpoints[np.linspace(0, len(midpoints) - 1, _MAX_BINS).astype(int)]


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss. `rising` marks the features in which the score must be non-decreasing."""

    rising: np.ndarray
    rounds: int = 40
    depth: int = 3

    def fit(self, features: np.ndarray, labels: np.ndarray) -> list[Split | float]:
        """Fit trees to 0/1 labels deterministically. The first tree is a single leaf for the base rate."""
        rng = np.random.default_rng(0)
        thresholds = [_candidate_thresholds(column) for column in features.T]
        bin_indices = np.column_stack(
            [
                np.searchsorted(edges, features[:, i]) + i * _MAX_BINS
                for i, edges in enumerate(thresholds)
            ]
        )

        def fit_leaf(
            sums: np.ndarray, lower: float, upper: float
        ) -> tuple[np.ndarray, np.ndarray]:
            value = np.clip(sums[0] / (sums[1] + _L2_PENALTY), lower, upper)
            return value, sums[0] * value - (sums[1] + _L2_PENALTY) * value**2 / 2

        def grow_tree(
            row_indices: np.ndarray,
            grad_hess: np.ndarray,
            depth: int,
            lower: float,
            upper: float,
        ) -> Split | float:
            """Grow a subtree, clipping leaves to `lower` and `upper` to preserve the monotonicity of ancestor splits."""
            totals = grad_hess[:, row_indices].sum(axis=1)
            value, parent_score = fit_leaf(totals, lower, upper)
            if depth == 0:
                return _LEARNING_RATE * float(value)
            weights = grad_hess[:, row_indices].repeat(len(thresholds), axis=1)
            histograms = np.array(
                [
                    np.bincount(
                        bin_indices[row_indices].ravel(), w, len(thresholds) * _MAX_BINS
                    )
                    for w in weights
                ]
            )
            left_sums = histograms.reshape(2, -1, _MAX_BINS).cumsum(axis=2)
            (left, right), child_scores = fit_leaf(
                np.stack([left_sums, totals[:, None, None] - left_sums], axis=1),
                lower,
                upper,
            )
            is_sampled = rng.random((len(thresholds), 1)) < _FEATURE_FRACTION
            gains = np.where(
                is_sampled & ~(self.rising[:, None] & (left > right)),
                child_scores.sum(axis=0) - parent_score,
                0,
            )
            feature, split_bin = best = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best] < _MIN_SPLIT_GAIN:
                return _LEARNING_RATE * float(value)
            midpoint = (left[best] + right[best]) / 2
            goes_left = features[row_indices, feature] <= thresholds[feature][split_bin]
            return Split(
                int(feature),
                float(thresholds[feature][split_bin]),
                grow_tree(
                    row_indices[goes_left],
                    grad_hess,
                    depth - 1,
                    lower,
                    midpoint if self.rising[feature] else upper,
                ),
                grow_tree(
                    row_indices[~goes_left],
                    grad_hess,
                    depth - 1,
                    midpoint if self.rising[feature] else lower,
                    upper,
                ),
            )

        trees = [float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))]
        log_odds = np.zeros(len(features))
        for _ in range(self.rounds):
            log_odds += _predict_tree(trees[-1], features)
            probabilities = _sigmoid(log_odds)
            grad_hess = np.stack(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            trees.append(
                grow_tree(
                    np.arange(len(features)), grad_hess, self.depth, -np.inf, np.inf
                )
            )
        return trees


def fit_isotonic_curve(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit scores to label rates with pool adjacent violators (PAVA). Returns curve points from (0, 0) to (1, 1)."""
    unique_scores, inverse, counts = np.unique(
        scores, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [unique_scores * counts, np.bincount(inverse, labels), counts]
    ):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.array([[0, 0, 1], *pools, [1, 1, 1]]).T
    return score_sums / sizes, label_sums / sizes
