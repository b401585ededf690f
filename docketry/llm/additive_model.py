"""A generalized additive classifier with pairwise interactions (Lou et al., 2013).

Features are binned. Cyclic gradient boosting fits a shallow tree to one feature at a time, so
each feature's trees sum to a single lookup table. The feature pairs that best explain the
residuals are then boosted into their own lookup tables in the same way.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

_L2_REGULARIZATION = 5.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting the model."""

    n_bins: int = 64
    n_rounds: int = 40
    n_leaves: int = 3
    n_pairs: int = 6
    n_pair_bins: int = 16
    n_pair_rounds: int = 30
    learning_rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, X[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and lookup tables that sum to the log-odds of the positive class."""

    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, X: np.ndarray) -> np.ndarray:
        """Return the intercept plus all term contributions for each sample."""
        base_scores = np.full(len(X), self.intercept)
        return sum(
            (term.table.ravel()[term.cells(X)] for term in self.terms), base_scores
        )

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each sample."""
        return _sigmoid(self.log_odds(X))


def fit_additive_model(
    X: np.ndarray, labels: np.ndarray, config: BoostingConfig
) -> AdditiveModel:
    """Fit labels in [0, 1] with logistic loss. With no samples, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    if not len(X):
        return AdditiveModel(intercept, ())
    scores = np.full(len(X), intercept)

    def boost_terms(terms: list[Term], n_rounds: int) -> None:
        nonlocal scores
        term_bin_ids = [term.cells(X) for term in terms]
        for _ in range(n_rounds):
            for term, bin_ids in zip(terms, term_bin_ids):
                histogram = _build_histogram(
                    bin_ids, _compute_loss_derivatives(scores, labels), term.table.shape
                )
                is_pair = len(term.features) == 2
                tree = (
                    _fit_interaction_tree(histogram)[1]
                    if is_pair
                    else _fit_tree(histogram, config.n_leaves)
                )
                term.table[...] += config.learning_rate * tree
                scores += config.learning_rate * tree.ravel()[bin_ids]

    main_effects = [
        _init_term({i: _compute_bin_edges(column, config.n_bins)})
        for i, column in enumerate(X.T)
    ]
    boost_terms(main_effects, config.n_rounds)

    coarse_edges = [_compute_bin_edges(column, config.n_pair_bins) for column in X.T]
    coarse_bins = [
        np.searchsorted(edges, column) for edges, column in zip(coarse_edges, X.T)
    ]
    derivatives = _compute_loss_derivatives(scores, labels)

    def compute_interaction_gain(pair: Term) -> float:
        bin_ids = np.ravel_multi_index(
            [coarse_bins[i] for i in pair.features], pair.table.shape
        )
        return _fit_interaction_tree(
            _build_histogram(bin_ids, derivatives, pair.table.shape)
        )[0]

    interactions = [
        _init_term(dict(pair)) for pair in combinations(enumerate(coarse_edges), 2)
    ]
    interactions = sorted(interactions, key=compute_interaction_gain, reverse=True)[
        : config.n_pairs
    ]
    boost_terms(interactions, config.n_pair_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values).astype(float)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    lower_idx = np.unique(
        np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    )
    lower_idx = lower_idx[lower_idx >= 0]
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _init_term(edges: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(edges),
        tuple(edges.values()),
        np.zeros([len(e) + 1 for e in edges.values()]),
    )


def _sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


def _compute_loss_derivatives(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(scores)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    bin_ids: np.ndarray, derivatives: tuple, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the negative gradients and Hessians per bin, stacked along a last axis of size two."""
    sums = [np.bincount(bin_ids, weights, np.prod(shape)) for weights in derivatives]
    return np.stack(sums, axis=-1).reshape(*shape, 2)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_REGULARIZATION)


def _find_best_split(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's gain and left-leaf bin count for each row of bins."""
    left_sums = histogram.cumsum(axis=-2)
    gains = _gain(left_sums) + _gain(left_sums[..., -1:, :] - left_sums)
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _fit_tree(histogram: np.ndarray, n_leaves: int) -> np.ndarray:
    """Grow a tree leaf-wise to at most ``n_leaves`` leaves and return its value for each bin."""

    def find_leaf_split(start: int, end: int) -> tuple[float, int]:
        gain, split_idx = _find_best_split(histogram[start:end])
        return gain - _gain(histogram[start:end].sum(axis=0)), start + split_idx

    leaf_bounds = [0, len(histogram)]
    for _ in range(n_leaves - 1):
        leaf_bounds = sorted(
            {
                *leaf_bounds,
                max(find_leaf_split(*leaf) for leaf in pairwise(leaf_bounds))[1],
            }
        )
    leaf_sums = np.add.reduceat(histogram, leaf_bounds[:-1])
    return np.repeat(
        leaf_sums[:, 0] / (leaf_sums[:, 1] + _L2_REGULARIZATION), np.diff(leaf_bounds)
    )


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin values of the best depth-two tree for a feature pair.

    The root splits on one feature, and each child splits on the other.
    """
    candidates = []
    for axes in ((0, 1), (1, 0)):
        left_sums = histogram.transpose(*axes, 2).cumsum(axis=0)
        right_sums = left_sums[-1] - left_sums
        gains = _find_best_split(left_sums)[0] + _find_best_split(right_sums)[0]
        best_idx = gains.argmax()
        subtrees = [
            _fit_tree(left_sums[best_idx], 2),
            _fit_tree(right_sums[best_idx], 2),
        ]
        bin_values = np.repeat(
            subtrees, [best_idx + 1, len(left_sums) - best_idx - 1], axis=0
        )
        candidates.append((gains[best_idx], bin_values.transpose(axes)))
    return max(candidates, key=lambda candidate: candidate[0])
