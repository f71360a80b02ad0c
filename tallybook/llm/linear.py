"""Logistic regression on sparse matrices small enough to train in a single process."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallybook.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(
            weights.astype(np.float32, copy=False)[self.columns] * self.values,
            self.bounds,
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        weighted = np.repeat(row_weights.astype(np.float64), np.diff(self.bounds))
        weighted *= self.values
        return np.bincount(self.columns, weighted, self.width)

    def take(self, row_indexer: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.bounds)[row_indexer]
        value_indices = concat_ranges(self.bounds[:-1][row_indexer], lengths)
        return SparseRows(
            lengths_to_bounds(lengths),
            self.columns[value_indices],
            self.values[value_indices],
            self.width,
        )

    def narrowed(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns in `column_mask` and reindex them from 0."""
        value_indices = np.flatnonzero(column_mask[self.columns])
        column_mapping = np.zeros(self.width, np.int64)
        column_mapping[column_mask] = np.arange(width := np.count_nonzero(column_mask))
        bounds = np.searchsorted(value_indices, self.bounds)
        return SparseRows(
            bounds,
            column_mapping[self.columns[value_indices]],
            self.values[value_indices],
            width,
        )

    def widened(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with `values`, one per row, appended as a new column."""
        row_ends = self.bounds[1:]
        return SparseRows(
            self.bounds + np.arange(len(self.bounds)),
            np.insert(self.columns, row_ends, self.width),
            np.insert(self.values, row_ends, values),
            self.width + 1,
        )


@dataclass(frozen=True)
class Logistic:
    weights: np.ndarray
    bias: float

    def margins(self, features: SparseRows) -> np.ndarray:
        return features.dot(self.weights) + self.bias

    def probabilities(self, features: SparseRows) -> np.ndarray:
        return sigmoid(self.margins(features))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    l2_penalty: float,
    feature_mask: np.ndarray,
) -> Logistic:
    """Minimise log loss + `l2_penalty` / 2 * ||weights||^2 over the columns in `feature_mask`."""
    selected_features = features.narrowed(feature_mask)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = selected_features.dot(weights) + params[-1]
        errors = sigmoid(margins) - targets
        loss = (np.logaddexp(0, margins) - targets * margins).sum()
        gradient = np.append(
            selected_features.column_sums(errors) + l2_penalty * weights, errors.sum()
        )
        return loss + l2_penalty * weights @ weights / 2, gradient

    solution = minimise(objective, np.zeros(selected_features.width + 1))
    weights = np.zeros(features.width, np.float32)
    weights[feature_mask] = solution[:-1]
    return Logistic(weights, float(solution[-1]))


def calibrate(model: Logistic, features: SparseRows, targets: np.ndarray) -> Logistic:
    """Calibrate a model's probabilities on held-out data using Platt scaling.

    Fits a sigmoid to smoothed targets, as in Platt, "Probabilistic Outputs for Support Vector
    Machines" (1999). Single-class data cannot determine the scale and leaves the model unchanged.
    """
    n_samples = len(targets)
    n_positive = targets.sum()
    if n_positive in (0, n_samples):
        return model
    smoothed_targets = np.where(
        targets, (n_positive + 1) / (n_positive + 2), 1 / (n_samples - n_positive + 2)
    )
    margins = SparseRows(
        np.arange(n_samples + 1), np.zeros(n_samples, int), model.margins(features), 1
    )
    calibrator = fit_logistic(margins, smoothed_targets, 1e-3, np.ones(1, bool))
    scale = float(calibrator.weights[0])
    return Logistic(model.weights * scale, model.bias * scale + calibrator.bias)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 80,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a convex objective returning (value, gradient)."""
    value, gradient = objective(params)
    history: deque = deque(maxlen=10)
    for _ in range(max_steps):
        direction = -_inverse_hessian_times(gradient, history)
        slope = gradient @ direction
        if -slope <= tolerance * max(1, abs(value)):
            break
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value <= value + 1e-4 * step_size * slope:
                break
        param_delta = step_size * direction
        grad_delta = new_gradient - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        params = params + param_delta
        value = new_value
        gradient = new_gradient
    return params


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(1, np.linalg.norm(vector))
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ vector / (param_delta @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    vector = vector * (param_delta @ grad_delta / (grad_delta @ grad_delta))
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector
            + (alpha - grad_delta @ vector / (param_delta @ grad_delta)) * param_delta
        )
    return vector
