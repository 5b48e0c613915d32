"""Quantiles and tail probabilities of the normal and Student's t distributions."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import as_column

# Numerator and denominator coefficients, highest power first, of algorithm AS 241 (Wichura, 1988) for the
# central, tail and far-tail regions of the normal quantile function.
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)

# Truncation depth for the incomplete beta continued fraction; sufficient for a sample size of one million.
_CONTINUED_FRACTION_DEPTH = 200


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coeff: acc * x + coeff, coeffs) for coeffs in coefficients
    )
    return F.try_divide(numerator, denominator)


def normal_quantile(probability: Column | str) -> Column:
    """Compute the standard normal quantile (inverse CDF) to double precision, for 0 < ``probability`` < 1."""
    probability = as_column(probability)
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    central = offset * _evaluate_rational(
        0.180625 - offset * offset, _CENTRAL_COEFFICIENTS
    )
    tails = (
        F.signum(offset) * _evaluate_rational(r - shift, coeffs)
        for shift, coeffs in ((1.6, _TAIL_COEFFICIENTS), (5, _FAR_TAIL_COEFFICIENTS))
    )
    # Conditional branches prevent Spark's subexpression elimination, so evaluate all three and select by index.
    return F.array(central, *tails)[
        (F.abs(offset) > 0.425).cast("int") + (r > 5).cast("int")
    ]


def _incomplete_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the regularised incomplete beta function via its continued fraction (DLMF 8.17.22), bottom-up."""
    use_symmetry = x > (a + 1) / (a + b + 2)
    x, a, b = (
        np.where(use_symmetry, 1 - x, x),
        np.where(use_symmetry, b, a),
        np.where(use_symmetry, a, b),
    )
    fraction = np.ones_like(x)
    for step in range(_CONTINUED_FRACTION_DEPTH, 0, -1):
        m = step // 2
        factor = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        fraction = 1 + factor * x / ((a + step - 1) * (a + step) * fraction)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    with np.errstate(divide="ignore"):
        log_prefactor = (
            a * np.log(x)
            + b * np.log1p(-x)
            + log_gamma(a + b)
            - log_gamma(a)
            - log_gamma(b)
        )
    value = np.exp(log_prefactor) / (a * fraction)
    return np.where(use_symmetry, 1 - value, value)


def correlation_p_value(correlation: Column | str, sample_size: Column | str) -> Column:
    """Compute the two-sided t-test p-value for Pearson's r using a pandas UDF. Requires ``sample_size`` >= 3."""

    @F.pandas_udf("double")
    def tail_probability(r: pd.Series, n: pd.Series) -> pd.Series:
        unexplained_variance = np.clip(((1 - r) * (1 + r)).to_numpy(float), 0, 1)
        return pd.Series(
            _incomplete_beta(
                unexplained_variance, (n.to_numpy(float) - 2) / 2, np.full(len(r), 0.5)
            )
        )

    return tail_probability(correlation, sample_size)
