"""Logistic regression classifier chain: earlier models' probabilities are added as features (Read et al., 2011)."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

FOLDS = 5

# L1 and L2 (elastic net) regularization strengths.
L1_PENALTY = 0.05
L2_PENALTY = 0.002

NEW_COLUMNS = 100
MAX_STEPS = 5_000
TOLERANCE = 1e-4


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a column vector."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a column vector."""
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )

    def only(self, column_mask: np.ndarray) -> "Sparse":
        """Return the submatrix of columns selected by ``column_mask``."""
        entry_mask = column_mask[self.columns]
        new_indices = np.cumsum(column_mask) - 1
        return Sparse(
            (self.shape[0], column_mask.sum()),
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.values[entry_mask],
        )

    def with_column(self, values: np.ndarray) -> "Sparse":
        """Return a new matrix with ``values`` appended as the last column."""
        n_rows, n_cols = self.shape
        rows = np.append(self.rows, np.arange(n_rows))
        columns = np.append(self.columns, np.full(n_rows, n_cols))
        return Sparse(
            (n_rows, n_cols + 1), rows, columns, np.append(self.values, values)
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _run_gradient_descent(
    features: Sparse,
    labels: np.ndarray,
    train_mask: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Optimize the weights with accelerated projected gradient descent. The last entry is the bias."""
    features = features.with_column(np.ones(len(labels)))
    is_weight = np.arange(len(initial_weights)) < len(initial_weights) - 1
    lower_bounds = np.where(is_weight, 0, -np.inf)
    step_sizes = 1 / (
        features.transposed_times(
            train_mask * features.times(np.ones(len(initial_weights)))
        )
        / 4
        + L2_PENALTY
    )
    weights = initial_weights
    lookahead = initial_weights
    momentum_steps = 0
    for _ in range(MAX_STEPS):
        residuals = train_mask * (_sigmoid(features.times(lookahead)) - labels)
        gradient = (
            features.transposed_times(residuals)
            + L2_PENALTY * lookahead
            + L1_PENALTY * is_weight
        )
        weights, prev_weights = (
            np.maximum(lookahead - step_sizes * gradient, lower_bounds),
            weights,
        )
        if np.abs(weights - lookahead).max() < TOLERANCE:
            break
        momentum_steps = (
            0
            if ((lookahead - weights) / step_sizes) @ (weights - prev_weights) > 0
            else momentum_steps + 1
        )
        lookahead = weights + momentum_steps / (momentum_steps + 3) * (
            weights - prev_weights
        )
    return weights


def _fit(
    features: Sparse, labels: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias on the rows selected by ``train_mask``.

    Because weights are non-negative, adding benign words to a text can dilute its signal but never cancel it.
    Most weights converge to zero, so gradient descent runs on an active set of columns. Inactive columns with
    the steepest gradients are added, at most once each, until no unvisited column would get a non-zero weight.
    """
    weights = np.zeros(features.shape[1])
    bias = 0.0
    visited = np.zeros(features.shape[1], bool)
    if not labels[train_mask].any():
        return weights, -np.inf
    column_norms = np.sqrt(
        np.bincount(features.columns, features.values**2, len(weights))
    )
    active = visited.copy()
    while True:
        *weights[active], bias = _run_gradient_descent(
            features.only(active), labels, train_mask, np.append(weights[active], bias)
        )
        neg_gradient = (
            features.transposed_times(
                train_mask * (labels - _sigmoid(features.times(weights) + bias))
            )
            - L1_PENALTY
        )
        candidates = np.flatnonzero((neg_gradient > 0) & ~visited)
        if not len(candidates):
            return weights, bias
        selected = candidates[
            np.argsort(
                -neg_gradient[candidates] / column_norms[candidates], kind="stable"
            )[:NEW_COLUMNS]
        ]
        active = weights > 0
        active[selected] = visited[selected] = True


@dataclass(frozen=True)
class ClassifierChain:
    """Weights and bias for each classifier in the chain, with one weight per feature and per preceding classifier."""

    links: list[tuple[np.ndarray, float]]

    @classmethod
    def fit(cls, features: Sparse, labels: np.ndarray) -> Self:
        """Fit one classifier per column of ``labels``. NaN marks a missing label; rows must be in random order.

        Each classifier is trained on out-of-fold probabilities from the preceding ones. These match the quality
        of the probabilities it receives at inference time, whereas in-sample predictions would be overweighted.
        """
        fold_ids = np.arange(len(labels)) % FOLDS
        classifiers = []
        for label_column in labels.T:
            is_labeled = ~np.isnan(label_column)
            targets = np.nan_to_num(label_column)
            classifiers.append(_fit(features, targets, is_labeled))
            if len(classifiers) < labels.shape[1]:
                out_of_fold_probs = np.zeros(len(labels))
                for fold in range(FOLDS):
                    weights, bias = _fit(
                        features, targets, is_labeled & (fold_ids != fold)
                    )
                    out_of_fold_probs += _sigmoid(features.times(weights) + bias) * (
                        fold_ids == fold
                    )
                features = features.with_column(out_of_fold_probs)
        return cls(classifiers)

    def predict(self, features: Sparse) -> list[np.ndarray]:
        """Return the predicted probabilities from each classifier in the chain."""
        probabilities = []
        for weights, bias in self.links:
            probabilities.append(_sigmoid(features.times(weights) + bias))
            features = features.with_column(probabilities[-1])
        return probabilities
