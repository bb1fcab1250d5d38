"""Gradient-boosted oblivious trees for binary classification.

All nodes on one level of an oblivious tree share the same split, so a task can score a whole batch with a few array
comparisons per tree. A page's nodes can thus be scored in the task that parses it, with no explode and regroup step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as the split feature and threshold per tree and level, and the leaf values per tree."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        feature_matrix: np.ndarray,
        labels: np.ndarray,
        trees: int = 200,
        depth: int = 6,
        learning_rate: float = 0.15,
        rows_per_tree: int = 8000,
        seed: int = 0,
    ) -> BoostedTrees:
        """Fit by Newton boosting of the logistic loss. `feature_matrix` has shape (n_features, n_samples).

        Each tree's splits are chosen on about `rows_per_tree` samples, importance-sampled to favor large residuals. Its
        leaf values are computed from all samples.
        """
        rng = np.random.default_rng(seed)
        bin_edges = [_bin_edges(column) for column in feature_matrix]
        bins = np.array(
            [
                np.searchsorted(edges, column).astype(np.uint8)
                for edges, column in zip(bin_edges, feature_matrix)
            ]
        )
        model = cls(
            np.zeros((trees, depth), np.int64),
            np.zeros((trees, depth)),
            np.zeros((trees, 1 << depth)),
        )
        log_odds = np.zeros(len(labels))
        for tree in range(trees):
            probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
            residuals, hessians = labels - probs, probs * (1 - probs)
            importance = np.abs(residuals) + np.abs(residuals).mean() / 4 + 1e-12
            sampling_probs = np.minimum(
                importance * rows_per_tree / importance.sum(), 1
            )
            sample_indices = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
            reweighted = (
                values[sample_indices] / sampling_probs[sample_indices]
                for values in (residuals, hessians)
            )
            splits = _find_best_splits(bins[:, sample_indices], *reweighted, depth)
            for level, (feature, split_bin) in enumerate(splits):
                model.features[tree, level] = feature
                model.thresholds[tree, level] = bin_edges[feature][
                    min(split_bin, len(bin_edges[feature]) - 1)
                ]
            leaf_indices = model._leaves_of(tree, feature_matrix)
            residual_sums, hessian_sums = (
                np.bincount(leaf_indices, values, 1 << depth)
                for values in (residuals, hessians)
            )
            model.leaves[tree] = learning_rate * residual_sums / (hessian_sums + 1)
            log_odds += model.leaves[tree, leaf_indices]
        return model

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        return sum(
            values.take(self._leaves_of(tree, feature_matrix))
            for tree, values in enumerate(self.leaves)
        )

    def _leaves_of(self, tree: int, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_indices = np.zeros(feature_matrix.shape[1], np.int32)
        for feature, threshold in zip(self.features[tree], self.thresholds[tree]):
            leaf_indices += leaf_indices + (feature_matrix[feature] > threshold)
        return leaf_indices


def _bin_edges(column: np.ndarray) -> np.ndarray:
    distinct = np.unique(column)
    if len(distinct) < _NUM_BINS:
        return distinct
    # Use quantiles of all values for half the edges and quantiles of the distinct values for the rest, so that one
    # frequent value cannot collapse all the bins.
    quantiles = np.linspace(0, 1, _NUM_BINS // 2 - 1, endpoint=False)
    return np.unique(
        [
            np.quantile(values, quantiles, method="lower")
            for values in (column, distinct)
        ]
    )


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """For each level, greedily select the (feature, bin) split with the largest loss reduction across all leaves."""
    splits = []
    leaf_indices = np.zeros(len(residuals), np.int64)
    for level in range(depth):
        histogram_indices, shape = bins + leaf_indices * _NUM_BINS, (
            len(bins),
            1 << level,
            _NUM_BINS,
        )
        cum_residuals, cum_hessians = (
            np.reshape(
                [
                    np.bincount(row, values, _NUM_BINS << level)
                    for row in histogram_indices
                ],
                shape,
            ).cumsum(axis=2)
            for values in (residuals, hessians)
        )
        gain = cum_residuals**2 / (cum_hessians + 1) + (
            cum_residuals[..., -1:] - cum_residuals
        ) ** 2 / (cum_hessians[..., -1:] - cum_hessians + 1)
        feature, split_bin = divmod(int(gain.sum(axis=1).argmax()), _NUM_BINS)
        splits.append((feature, split_bin))
        leaf_indices += leaf_indices + (bins[feature] > split_bin)
    return splits
