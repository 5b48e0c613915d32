"""Regression models for a single series of a few dozen rows. NaN features are imputed with the training mean."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

# Directions of the unit-norm feature matrix with singular values below this are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-10


def column_means(features: np.ndarray) -> np.ndarray:
    """Return each column's mean ignoring NaN, or 0 if it has no non-NaN values."""
    return np.nansum(features, axis=0) / np.maximum(
        (~np.isnan(features)).sum(axis=0), 1
    )


def impute_means(features: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(features), means, features)


@dataclass(frozen=True)
class LinearModel:
    """Linear model with intercept ``level`` and ``weights`` for unscaled features centred on the training ``means``."""

    means: np.ndarray
    level: float
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        return (
            self.level
            + (impute_means(features, self.means) - self.means) @ self.weights
        )


class LinearProblem:
    """Training data preprocessed once for reuse across regularisation strengths. The intercept is never penalised."""

    def __init__(self, features: np.ndarray, target: np.ndarray):
        self._means = column_means(features)
        self._level = target.mean()
        self._varying = np.fmin.reduce(features, axis=0) < np.fmax.reduce(
            features, axis=0
        )
        centred = (impute_means(features, self._means) - self._means)[:, self._varying]
        self._lengths = np.linalg.norm(centred, axis=0)
        self._unit, self._target = centred / self._lengths, target - self._level
        self._svd = np.linalg.svd(self._unit, full_matrices=False)

    def _model(self, unit_weights: np.ndarray) -> LinearModel:
        weights = np.zeros(len(self._means))
        weights[self._varying] = unit_weights / self._lengths
        return LinearModel(self._means, self._level, weights)

    def ridge(self, alpha: float) -> LinearModel:
        """Minimise the sum of squared errors plus ``alpha`` times the squared weights of the unit-norm features."""
        u, s, vt = self._svd
        shrinkage = np.divide(
            s, s**2 + alpha, out=np.zeros_like(s), where=s > COLLINEARITY_TOLERANCE
        )
        return self._model(vt.T @ (shrinkage * (u.T @ self._target)))

    def lasso(self, alpha: float) -> LinearModel:
        """Minimise half the mean squared error plus ``alpha`` times the L1 norm of the unscaled features' weights."""
        return next(self.lasso_path([alpha]))

    def lasso_path(self, alphas: Iterable[float]) -> Iterator[LinearModel]:
        """Yield a lasso model for each alpha, warm-starting from the previous solution."""
        weights = np.zeros(len(self._lengths))
        gram = self._unit.T @ self._unit + 1e-13 * np.eye(len(weights))
        xty = self._unit.T @ self._target
        for alpha in alphas:
            weights = _solve_lasso_active_set(
                gram, xty, len(self._target) * alpha / self._lengths, weights
            )
            yield self._model(weights)


def _solve_lasso_active_set(
    gram: np.ndarray, xty: np.ndarray, penalties: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve the lasso with an active-set search over the signs of the weights.

    This reaches the exact minimum, whereas coordinate descent converges slowly on highly correlated features such
    as metrics from the same business.
    """
    signs = np.sign(weights)
    for _ in range(50 * len(weights)):
        active = signs != 0
        candidate = np.zeros(len(weights))
        candidate[active] = np.linalg.solve(
            gram[active][:, active], (xty - penalties * signs)[active]
        )
        if len(sign_flips := np.flatnonzero(candidate * signs < 0)):
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            weights, signs[sign_flips[step_sizes.argmin()]] = (
                weights + step_sizes.min() * (candidate - weights),
                0,
            )
            continue
        weights = candidate
        residual_corr = xty - gram @ candidate
        kkt_violations = np.where(active, 0, np.abs(residual_corr) - penalties)
        if kkt_violations.max() <= 1e-12 * np.abs(xty).max():
            break
        signs[kkt_violations.argmax()] = np.sign(residual_corr[kkt_violations.argmax()])
    return weights


def _find_best_splits(
    features: np.ndarray, target: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and threshold that most reduce each node's squared error.

    The threshold is infinity if no split reduces the error.
    """
    node_sizes = np.bincount(node_ids)
    node_offsets = np.cumsum(node_sizes) - node_sizes
    sorted_node_ids = np.sort(node_ids)
    order = np.array([np.lexsort((column, node_ids)) for column in features.T])
    values = np.take_along_axis(features.T, order, axis=1)
    # Residuals sum to 0 within each node, so a single cumulative sum works across all nodes.
    left_sums = np.cumsum(
        (target - (np.bincount(node_ids, target) / node_sizes)[node_ids])[order], axis=1
    )
    n_left = np.arange(1, len(node_ids) + 1) - node_offsets[sorted_node_ids]
    n_right = node_sizes[sorted_node_ids] - n_left
    next_values = np.roll(values, -1, axis=1)
    gains = np.where(
        (n_right > 0) & (next_values > values),
        left_sums**2 / (n_left * np.maximum(n_right, 1)),
        0,
    )
    split_idx = np.lexsort((-gains.max(axis=0), sorted_node_ids))[node_offsets]
    feature_idx = gains[:, split_idx].argmax(axis=0)
    lower = values[feature_idx, split_idx]
    upper = next_values[feature_idx, split_idx]
    thresholds = np.minimum((lower + upper) / 2, np.nextafter(upper, -np.inf))
    return feature_idx, np.where(gains[feature_idx, split_idx] > 0, thresholds, np.inf)


def fit_predict_trees(
    features: np.ndarray,
    target: np.ndarray,
    sample_indices: np.ndarray,
    test_features: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Fit one regression tree per row of ``sample_indices`` and predict on ``test_features``.

    All trees are grown together, level by level. The result has shape (max_depth, n_trees, n_test_rows), where
    entry d holds the predictions of the trees truncated at depth d + 1.
    """
    means = column_means(features)
    tree_ids = np.arange(len(sample_indices))
    features, target = (
        impute_means(features, means)[sample_indices.ravel()],
        target[sample_indices.ravel()],
    )
    node_ids, test_node_ids = tree_ids.repeat(sample_indices.shape[1]), tree_ids.repeat(
        len(test_features)
    )
    test_features, predictions = (
        np.tile(impute_means(test_features, means), (len(tree_ids), 1)),
        [],
    )
    for _ in range(max_depth):
        feature_idx, thresholds = _find_best_splits(features, target, node_ids)
        child_ids, test_child_ids = (
            2 * parent_ids
            + (
                rows[np.arange(len(rows)), feature_idx[parent_ids]]
                > thresholds[parent_ids]
            )
            for rows, parent_ids in (
                (features, node_ids),
                (test_features, test_node_ids),
            )
        )
        unique_child_ids, node_ids = np.unique(child_ids, return_inverse=True)
        test_node_ids = np.searchsorted(unique_child_ids, test_child_ids)
        predictions.append(
            (np.bincount(node_ids, target) / np.bincount(node_ids))[test_node_ids]
        )
    return np.reshape(predictions, (max_depth, len(tree_ids), -1))


def full_and_bootstrap_indices(n_rows: int, n_trees: int, seed: int = 0) -> np.ndarray:
    """Build sample indices for ``fit_predict_trees``.

    The first row selects the full dataset for a single tree, followed by one bootstrap sample per forest tree.
    """
    return np.vstack(
        [
            np.arange(n_rows),
            np.random.default_rng(seed).integers(n_rows, size=(n_trees, n_rows)),
        ]
    )
