"""NumPy reference objectives and solvers for validating the iteratively trained models.

Parameter arrays have one row per class: the intercept, then the weights of the unscaled features.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class DesignMatrix:
    """Sparse matrix built from feature_ids and feature_values, with a leading intercept column."""

    def __init__(self, table: pa.Table, n_features: int):
        feature_ids = table["feature_ids"].combine_chunks()
        self.n_rows = table.num_rows
        self.n_features = n_features
        self._rows = pc.list_parent_indices(feature_ids).to_numpy()
        self._ids = feature_ids.flatten().to_numpy().astype(np.intp)
        self._values = pc.list_flatten(table["feature_values"]).to_numpy()
        self._mean = np.bincount(self._ids, self._values, n_features) / self.n_rows
        sum_squares = np.bincount(self._ids, self._values**2, n_features)
        self.std = np.sqrt(
            np.maximum(sum_squares - self.n_rows * self._mean**2, 0) / (self.n_rows - 1)
        )
        self._scale = np.divide(
            1, self.std, out=np.zeros(n_features), where=self.std > 1e-12
        )

    def scores(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the linear score for each class and row."""
        products = parameters[:, 1:][:, self._ids] * self._values
        return parameters[:, :1] + [
            np.bincount(self._rows, class_products, self.n_rows)
            for class_products in products
        ]

    def unscaled(self, scaled_params: np.ndarray) -> np.ndarray:
        """Convert parameters for centered, standardized features to the original feature scale."""
        weights = scaled_params[:, 1:] * self._scale
        return np.column_stack([scaled_params[:, 0] - weights @ self._mean, weights])

    def mean_products(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute row_weights @ X / n_rows per class, with X's features centered and standardized."""
        products = row_weights[:, self._rows] * self._values
        sums = np.array(
            [
                np.bincount(self._ids, class_products, self.n_features)
                for class_products in products
            ]
        )
        totals = row_weights.sum(axis=1, keepdims=True)
        return (
            np.hstack([totals, (sums - totals * self._mean) * self._scale])
            / self.n_rows
        )

    def curvature(self) -> float:
        """Estimate the standardized covariance's largest eigenvalue by power iteration, plus 5%."""
        direction = np.ones((1, self.n_features + 1))
        for _ in range(40):
            unit_vector = direction / np.linalg.norm(direction)
            direction = self.mean_products(self.scores(self.unscaled(unit_vector)))
        return 1.05 * np.linalg.norm(direction)

    def penalty(self, parameters: np.ndarray, reg: float, l1_ratio: float) -> float:
        scaled_weights = parameters[:, 1:] * self.std
        return (
            reg
            * (
                l1_ratio * np.abs(scaled_weights)
                + (1 - l1_ratio) * scaled_weights**2 / 2
            ).sum()
        )


def log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Compute the log-softmax by class and row. A single score row is treated as binary margins."""
    logits = np.vstack([np.zeros_like(scores), scores]) if len(scores) == 1 else scores
    return logits - np.logaddexp.reduce(logits, axis=0)


def logistic_objective(
    design: DesignMatrix,
    labels: np.ndarray,
    parameters: np.ndarray,
    reg: float,
    l1_ratio: float,
) -> float:
    log_likelihoods = log_probabilities(design.scores(parameters))[
        labels, np.arange(len(labels))
    ]
    return design.penalty(parameters, reg, l1_ratio) - log_likelihoods.mean()


def logistic_minimiser(
    design: DesignMatrix, labels: np.ndarray, reg: float, l1_ratio: float
) -> np.ndarray:
    """Return the optimal parameters: one row for binary labels, otherwise one row per class."""
    n_outputs = 1 if labels.max() == 1 else labels.max() + 1
    one_hot_labels = np.eye(labels.max() + 1)[labels].T
    step_size = 1 / (design.curvature() / 2 + reg)

    def proximal_gradient_step(scaled_params: np.ndarray) -> np.ndarray:
        residuals = (
            np.exp(log_probabilities(design.scores(design.unscaled(scaled_params))))
            - one_hot_labels
        )
        updated = scaled_params - step_size * design.mean_products(
            residuals[-n_outputs:]
        )
        thresholded = np.maximum(np.abs(updated[:, 1:]) - step_size * reg * l1_ratio, 0)
        updated[:, 1:] = (
            np.sign(updated[:, 1:])
            * thresholded
            / (1 + step_size * reg * (1 - l1_ratio))
        )
        return updated

    return design.unscaled(
        _accelerated_descent(
            proximal_gradient_step, np.zeros((n_outputs, design.n_features + 1))
        )
    )


def hinge_objective(
    design: DesignMatrix, label_signs: np.ndarray, parameters: np.ndarray, reg: float
) -> float:
    losses = np.maximum(0, 1 - label_signs * design.scores(parameters))
    return losses.mean() + design.penalty(parameters, reg, 0.0)


def hinge_minimum(
    design: DesignMatrix, label_signs: np.ndarray, reg: float
) -> tuple[float, np.ndarray]:
    """Solve the SVM dual; return a lower bound on the objective and the optimal parameters."""
    step_size = reg / design.curvature()

    def compute_scaled_weights(dual_vars: np.ndarray) -> np.ndarray:
        return design.mean_products((dual_vars * label_signs)[np.newaxis]) / reg

    def projected_gradient_step(dual_vars: np.ndarray) -> np.ndarray:
        scores = design.scores(design.unscaled(compute_scaled_weights(dual_vars)))[0]
        return _project_dual_variables(
            dual_vars + step_size * (1 - label_signs * scores), label_signs
        )

    dual_vars = _accelerated_descent(projected_gradient_step, np.zeros(design.n_rows))
    parameters = design.unscaled(compute_scaled_weights(dual_vars))
    # The optimal intercept is the k-th smallest hinge breakpoint, where k counts the positive rows.
    parameters[0, 0] += np.sort(label_signs - design.scores(parameters)[0])[
        (label_signs > 0).sum() - 1
    ]
    return dual_vars.mean() - design.penalty(parameters, reg, 0.0), parameters


def _project_dual_variables(
    dual_vars: np.ndarray, label_signs: np.ndarray
) -> np.ndarray:
    """Project the dual variables onto [0, 1], subject to equal sums for both classes."""
    high = np.abs(dual_vars).max() + 1
    low = -high
    for _ in range(50):
        middle = (low + high) / 2
        projected = np.clip(dual_vars - middle * label_signs, 0, 1)
        low, high = (middle, high) if projected @ label_signs > 0 else (low, middle)
    return projected


def _accelerated_descent(
    step: Callable[[np.ndarray], np.ndarray], initial: np.ndarray
) -> np.ndarray:
    """Run Nesterov-accelerated descent, restarting when momentum opposes the descent direction."""
    current, lookahead, n_steps = initial, initial, 0
    for _ in range(10_000):
        updated = step(lookahead)
        if np.linalg.norm(updated - lookahead) <= 1e-8 * np.linalg.norm(updated):
            return updated
        n_steps = (
            0 if np.vdot(lookahead - updated, updated - current) > 0 else n_steps + 1
        )
        current, lookahead = updated, updated + n_steps / (n_steps + 3) * (
            updated - current
        )
    raise AssertionError("the minimiser did not converge")
