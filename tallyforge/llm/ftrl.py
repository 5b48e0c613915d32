"""Logistic regression with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with a per-coordinate learning rate of alpha / (beta + sqrt(sum of squared gradients)).

    A weight is exactly zero unless the magnitude of its linear accumulator (``z`` in the paper) exceeds ``l1``.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 4

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: np.ndarray,
        values: np.ndarray,
        offset: float,
    ) -> np.ndarray:
        """Fit one weight per feature using online updates.

        Each example is an array of distinct feature indices, whose feature values are looked up in ``values``.
        ``offset`` is a fixed intercept added to every logit.
        """
        z = np.zeros(len(values))
        grad_sq_sum = np.zeros(len(values))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                indices = examples[i]
                inputs = values[indices]
                old_sq_sum = grad_sq_sum[indices]
                weights = self._weights(z[indices], old_sq_sum)
                gradient = (sigmoid(offset + weights @ inputs) - labels[i]) * inputs
                grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
        return self._weights(z, grad_sq_sum)
