"""Gradient-boosted decision trees for binary classification, with probability calibration."""

from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import sigmoid

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees stored in heap order.

    Node ``n`` routes to child ``2n + 2`` if the feature exceeds its split threshold, otherwise to ``2n + 1``.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of feature values."""
        n_trees, n_splits = self.features.shape
        rows = np.arange(len(values))[:, None]
        trees = np.arange(n_trees)
        nodes = np.zeros((len(values), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (values[rows, self.features[trees, nodes]] > self.cuts[trees, nodes])
            )
        return self.leaves[trees, nodes - n_splits].sum(axis=1)


def fit_boosted_trees(
    values: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Minimize log loss with Newton boosting, growing each tree level-wise from histograms."""
    n_rows, n_features = values.shape
    edges = np.stack([_bin_edges(column) for column in values.T])
    bins = np.stack(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, values.T)
        ],
        axis=1,
    )
    feature_bins = bins + BINS * np.arange(n_features)
    split_shape = (n_trees, 2**depth - 1)
    model = BoostedTrees(
        np.zeros(split_shape, np.int64),
        np.zeros(split_shape),
        np.zeros((n_trees, 2**depth)),
    )
    margins = np.zeros(n_rows)
    for tree in range(n_trees):
        probs = sigmoid(margins)
        residual, hessian = labels - probs, probs * (1 - probs)
        repeated_terms = [np.repeat(term, n_features) for term in (residual, hessian)]
        nodes = np.zeros(n_rows, np.int64)
        for n_nodes in 2 ** np.arange(depth):
            hist_indices = (feature_bins + (nodes * n_features * BINS)[:, None]).ravel()
            left_residual, left_hessian = (
                np.bincount(hist_indices, term, n_nodes * n_features * BINS)
                .reshape(n_nodes, -1, BINS)
                .cumsum(axis=2)
                for term in repeated_terms
            )
            right_gain = (left_residual[..., -1:] - left_residual) ** 2 / (
                left_hessian[..., -1:] - left_hessian + l2_reg
            )
            gains = left_residual**2 / (left_hessian + l2_reg) + right_gain
            split_feature, split_bin = np.divmod(
                gains.reshape(n_nodes, -1).argmax(axis=1), BINS
            )
            model.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_feature
            model.cuts[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                split_feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[np.arange(n_rows), split_feature[nodes]] > split_bin[nodes]
            )
        leaf_residual, leaf_hessian = (
            np.bincount(nodes, term, 2**depth) for term in (residual, hessian)
        )
        model.leaves[tree] = learning_rate * leaf_residual / (leaf_hessian + l2_reg)
        margins += model.leaves[tree, nodes]
    return model


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return ``BINS`` ascending upper edges, spread evenly over the distinct values. The last is infinite."""
    unique_values = np.unique(column)
    return np.append(
        unique_values[
            np.linspace(0, len(unique_values) - 1, BINS - 1).round().astype(int)
        ],
        np.inf,
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid calibration to held-out margins and return its slope and intercept (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])
