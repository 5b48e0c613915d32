"""Safe arithmetic for dirty numeric data, and row-wise statistics."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import as_column

# Every double of at least this magnitude is an integer.
DOUBLE_INTEGER_THRESHOLD = 2.0**52


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite, preserving nulls. NaN yields false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def safe_divide(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Return the quotient, or ``default`` if the denominator is 0 or either operand is null."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if default is None else F.coalesce(quotient, F.lit(default))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimals: int
) -> Column:
    """Divide two integers and round half away from zero. Return null if the denominator is 0.

    Uses decimal division because binary floating point cannot represent ties such as 29/200 exactly.
    """
    quotient = F.try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return F.round(quotient, decimals).cast("double")


def floor_as_double(value: Column | str) -> Column:
    """Return the floor as a double, including for values outside the 64-bit integer range."""
    return F.when(
        F.abs(value) < DOUBLE_INTEGER_THRESHOLD, F.floor(value).cast("double")
    ).otherwise(as_column(value))


def floor_divide(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", as_column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def apply_discount(price: Column | str, discount_rate: Column | str) -> Column:
    """Return the price after applying a discount expressed as a fraction."""
    return as_column(price) * (1 - as_column(discount_rate))


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms, propagating nulls. Pairwise summation keeps the expression tree shallow for wide inputs."""
    terms = list(terms)
    middle = len(terms) // 2
    return total(terms[:middle]) + total(terms[middle:]) if middle else terms[0]


def row_sum(values: Iterable[Column | str]) -> Column:
    """Return the row-wise sum, ignoring nulls."""
    return total(F.coalesce(value, F.lit(0)) for value in values)


def count_true(conditions: Iterable[Column]) -> Column:
    return row_sum(condition.cast("int") for condition in conditions)


def any_not_null(values: Iterable[Column | str]) -> Column:
    """Check whether at least one value is non-null. The columns may have different types."""
    return count_true(map(F.isnotnull, values)) > 0


def row_mean(values: Sequence[Column | str]) -> Column:
    """Return the row-wise mean, ignoring nulls."""
    return safe_divide(row_sum(values), count_true(map(F.isnotnull, values)))


def row_range(values: Sequence[Column | str]) -> Column:
    return F.greatest(*values) - F.least(*values)


def row_l2_norm(values: Iterable[Column | str]) -> Column:
    """Return the row-wise Euclidean norm, ignoring nulls."""
    return F.sqrt(row_sum(F.pow(value, 2) for value in values))


def squared_distance(columns: Sequence[str], centroid: Sequence[float]) -> Column:
    terms = (
        f" + pow(`{name}` - {float(coord)!r}D, 2)"
        for name, coord in zip(columns, centroid, strict=True)
    )
    return F.expr("0D" + "".join(terms))


def linear_combination(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    terms = (
        f" + `{name}` * {float(weight)!r}D"
        for name, weight in zip(columns, weights, strict=True)
    )
    return F.expr(f"{float(intercept)!r}D" + "".join(terms))


def bin_index(column: str, edges: Sequence[float]) -> Column:
    """Return the bin index, defined as the number of edges strictly below the value."""
    return F.expr(
        "0" + "".join(f" + int(`{column}` > {float(edge)!r}D)" for edge in edges)
    )


def array_argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the array's maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def array_argmin(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the array's minimum."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")
