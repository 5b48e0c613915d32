"""Linear models derived from a DataFrame's first and second moments, which are computed in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import has_multiple_values
from tallyforge.operators.reshape import explode_column_pairs

# A correlation matrix is treated as singular if its smallest eigenvalue is below this threshold.
SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Covariances:
    """Means and population covariances of non-null columns. Covariances with a constant column are exactly 0."""

    columns: list[str]
    means: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        covariance = F.when(
            has_multiple_values("x") & has_multiple_values("y"), F.covar_pop("x", "y")
        ).otherwise(0.0)
        pair_stats = (
            explode_column_pairs(df, columns, diagonal=True)
            .groupBy("a", "b")
            .agg(F.avg("x"), covariance)
        )
        means = np.zeros(len(columns))
        matrix = np.zeros((len(columns), len(columns)))
        for i, j, mean, value in pair_stats.collect():
            means[i], matrix[i, j], matrix[j, i] = mean, value, value
        return cls(list(columns), means, matrix)

    @property
    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.matrix))

    @property
    def correlations(self) -> np.ndarray:
        return self.matrix / np.outer(self.deviations, self.deviations)

    def subset(self, indexer: np.ndarray) -> Self:
        return type(self)(
            np.array(self.columns)[indexer].tolist(),
            self.means[indexer],
            self.matrix[np.ix_(indexer, indexer)],
        )


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], target: str
) -> tuple[np.ndarray, float] | None:
    """Fit ordinary least squares and return the weights and intercept, or None if the solution is not unique."""
    moments = Covariances.of(train_df, [*features, target])
    feature_moments = moments.subset(np.arange(len(features)))
    if (
        not feature_moments.deviations.all()
        or np.linalg.eigvalsh(feature_moments.correlations)[0] < SINGULARITY_TOLERANCE
    ):
        return None
    weights = (
        np.linalg.solve(
            feature_moments.correlations,
            moments.matrix[:-1, -1] / feature_moments.deviations,
        )
        / feature_moments.deviations
    )
    return weights, float(moments.means[-1] - weights @ feature_moments.means)


def compute_principal_components(moments: Covariances) -> tuple[np.ndarray, np.ndarray]:
    """Return descending explained variance ratios and one row of loadings per component of the standardised columns.

    Each component's sign is chosen so that its largest-magnitude loading (the first, if tied) is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(moments.correlations)
    eigenvalues = eigenvalues[::-1].clip(0)
    components = eigenvectors.T[::-1]
    signs = [
        np.sign(
            axis[
                np.isclose(
                    np.abs(axis), np.abs(axis).max(), rtol=1e-12, atol=0
                ).argmax()
            ]
        )
        for axis in components
    ]
    return eigenvalues / eigenvalues.sum(), components * np.reshape(signs, (-1, 1))
