"""Correlograms, unit-root tests and autoregressive forecasts for a single evenly spaced time series."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Z_SCORE_95 = 1.96

# With unit-norm columns, a pivot below this indicates a singular design matrix, and a residual below it a perfect fit.
ZERO_TOLERANCE = 1e-10


def lag_matrix(series: np.ndarray, lags: Sequence[int]) -> np.ndarray:
    """Build a matrix with one row per time step and one column per lag, zero-padded before the series starts."""
    indices = np.arange(len(series))[:, None] - np.asarray(lags, int)
    return np.where(indices >= 0, series[indices.clip(0)], 0.0)


def cross_correlations(
    leading: np.ndarray, lagging: np.ndarray, max_lag: int
) -> np.ndarray:
    """Correlate ``leading`` with ``lagging`` 0 to ``max_lag`` steps later, normalising by the full series length."""
    x = leading - leading.mean()
    y = lagging - lagging.mean()
    return np.correlate(y, x, "full")[len(x) - 1 : len(x) + max_lag] / (
        np.linalg.norm(x) * np.linalg.norm(y)
    )


def partial_autocorrelations(autocorrelations: np.ndarray) -> np.ndarray:
    """Compute the PACF (starting at lag 1) from the ACF (starting at lag 0) using the Durbin-Levinson recursion."""
    coefs, pacf = np.zeros(0), []
    for lag in range(1, len(autocorrelations)):
        previous_acf = autocorrelations[1:lag]
        pacf.append(
            (autocorrelations[lag] - coefs @ previous_acf[::-1])
            / (1 - coefs @ previous_acf)
        )
        coefs = np.append(coefs - pacf[-1] * coefs[::-1], pacf[-1])
    return np.array(pacf)


class UnitRootTestResult(NamedTuple):
    lags: int
    observations: int
    statistic: float


def augmented_dickey_fuller(
    series: np.ndarray, max_lags: int
) -> UnitRootTestResult | None:
    """Run the ADF test with a constant and AIC lag selection. Return None for a singular or perfect fit."""
    diffs = np.diff(series)
    level = series[:-1] - series.mean()
    intercept = np.ones(len(diffs))
    lagged_diffs = lag_matrix(diffs, range(1, max_lags + 1))

    def compute_r_factor(
        regressors: list[np.ndarray], skip_rows: int
    ) -> np.ndarray | None:
        """Return R from the QR decomposition of the unit-norm regressors and response, or None if singular."""
        matrix = np.column_stack([*regressors, diffs])[skip_rows:]
        norms = np.linalg.norm(matrix, axis=0)
        r_factor = np.linalg.qr(matrix / np.where(norms > 0, norms, 1), mode="r")
        return r_factor if np.abs(np.diag(r_factor)).min() > ZERO_TOLERANCE else None

    # The candidate models are nested, so the response column of R gives the residual sum of squares for all of them.
    if (full_r := compute_r_factor([intercept, level, lagged_diffs], max_lags)) is None:
        return None
    rss = np.cumsum(full_r[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin((len(diffs) - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1))
    )
    if (
        best_r := compute_r_factor([intercept, lagged_diffs[:, :lags], level], lags)
    ) is None:
        return None
    observations = len(diffs) - lags
    residual_std = abs(best_r[-1, -1]) / np.sqrt(observations - lags - 2)
    return UnitRootTestResult(
        lags,
        observations,
        float(np.sign(best_r[-2, -2]) * best_r[-2, -1] / residual_std),
    )


def extend(
    series: np.ndarray, coefs: np.ndarray, steps: int, constant: float = 0.0
) -> np.ndarray:
    """Recursively forecast ``steps`` values from an autoregressive model with ``coefs`` for lags 1, 2, and so on."""
    path = np.concatenate([np.zeros(len(coefs)), series, np.zeros(steps)])
    for t in range(len(path) - steps, len(path)):
        path[t] = constant + coefs[::-1] @ path[t - len(coefs) : t]
    return path[len(path) - steps :]


def differenced_ar_forecast(series: np.ndarray, order: int, steps: int) -> np.ndarray:
    """Forecast with an AR model fitted to the first differences by least squares, without a constant."""
    diffs = np.diff(series)
    coefs = np.linalg.lstsq(
        lag_matrix(diffs, range(1, order + 1))[order:], diffs[order:]
    )[0]
    return series[-1] + np.cumsum(extend(diffs, coefs, steps))


def seasonal_forecast(
    series: np.ndarray, period: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return forecasts and 95% prediction interval half-widths from an AR model of the seasonal differences.

    The differences are regressed on lags 1, 2 and ``period``. The coefficients are shrunk if necessary to keep
    the differences stationary, so the intervals stay finite.
    """
    diffs = series[period:] - series[:-period]
    lags = np.array([1, 2, period])
    drift = diffs.mean()
    regressors = lag_matrix(diffs - drift, lags)
    fitted_coefs = np.linalg.lstsq(regressors, diffs - drift)[0]
    polynomial = np.zeros(period + 1)
    polynomial[0], polynomial[lags] = 1, -fitted_coefs
    polynomial *= min(
        1.0, 0.98 / np.abs(np.roots(polynomial)).max(initial=0.98)
    ) ** np.arange(period + 1)
    residuals = diffs - drift + regressors @ polynomial[lags]
    variance = residuals @ residuals / (len(residuals) - len(lags) - 1)

    coefs = -np.convolve(polynomial, np.r_[1, np.zeros(period - 1), -1])[1:]
    impulse_response = np.r_[1, extend(np.ones(1), coefs, steps - 1)]
    margins = Z_SCORE_95 * np.sqrt(variance * np.cumsum(impulse_response**2))
    return extend(series, coefs, steps, drift * polynomial.sum()), margins


def arima_forecasts(
    series: np.ndarray, orders: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ARIMA(p, 1, q) for each row (p, q) of ``orders``. Return forecasts shaped (orders, steps) and the AICs.

    Uses the two-stage regression of Hannan and Rissanen (1982): a high-order AR model estimates the innovations,
    then the first differences are regressed on their own lags and the lagged innovations. A ridge penalty equivalent
    to one observation keeps models with more coefficients than observations solvable.
    """
    scale = np.sqrt(np.mean(np.diff(series) ** 2)) or 1.0
    diffs = np.diff(series) / scale
    lagged = lag_matrix(diffs, range(1, len(diffs) // 3 + 1))
    innovations = diffs - lagged @ np.linalg.solve(
        lagged.T @ lagged + np.eye(lagged.shape[1]), lagged.T @ diffs
    )

    ar_lags, ma_lags = (np.arange(1, max_order + 1) for max_order in orders.max(axis=0))
    regressors = np.hstack(
        [lag_matrix(diffs, ar_lags), lag_matrix(innovations, ma_lags)]
    )
    lag_mask = np.hstack([ar_lags <= orders[:, :1], ma_lags <= orders[:, 1:]])
    grams = regressors.T @ regressors * (
        lag_mask[:, :, None] & lag_mask[:, None, :]
    ) + np.eye(lag_mask.shape[1])
    coefs = np.linalg.solve(grams, (regressors.T @ diffs * lag_mask)[..., None])[..., 0]
    variances = (
        np.mean((diffs - coefs @ regressors.T) ** 2, axis=1).clip(ZERO_TOLERANCE**2)
        * scale**2
    )
    aic = len(diffs) * (np.log(2 * np.pi * variances) + 1) + 2 * (
        orders.sum(axis=1) + 1
    )

    start = len(ar_lags) + len(diffs)
    paths = np.tile(
        np.r_[np.zeros(len(ar_lags)), diffs, np.zeros(steps)], (len(orders), 1)
    )
    paths[:, start:] = (
        coefs[:, len(ar_lags) :]
        @ lag_matrix(np.r_[innovations, np.zeros(steps)], ma_lags)[-steps:].T
    )
    for t in range(start, start + steps):
        paths[:, t] += (coefs[:, : len(ar_lags)] * paths[:, t - ar_lags]).sum(axis=1)
    return series[-1] + scale * np.cumsum(paths[:, start:], axis=1), aic
