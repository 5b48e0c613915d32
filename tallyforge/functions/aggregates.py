"""Aggregates composed from built-in ones, so that they combine on the map side like any other."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import as_column
from tallyforge.functions.numeric import clip, safe_divide


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Whether a group holds two different values. A computed variance cannot tell: it is rarely exactly 0."""
    return F.min(value) < F.max(value)


def weighted_mode(value: str, count: str) -> Column:
    """The value with the highest count in a tally, the smallest on ties."""
    return F.min(F.struct(-F.col(count), value))[value]


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson's r over rows in which both sides are present; null, not an error, if a side is constant."""
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        clip(
            safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)), -1.0, 1.0
        ),
    )


def percentage_error(actual: Column | str, predicted: Column | str) -> Column:
    """The absolute percentage error of one row; null where the actual value is 0."""
    return 100 * F.abs(safe_divide(as_column(actual) - as_column(predicted), actual))


def mape(actual: Column | str, predicted: Column | str) -> Column:
    """Mean absolute percentage error over the non-zero actual values."""
    return F.avg(percentage_error(actual, predicted))


def smape(actual: Column | str, predicted: Column | str) -> Column:
    """Symmetric mean absolute percentage error, with 0/0 taken as 0."""
    error = F.abs(as_column(actual) - as_column(predicted))
    return F.avg(200 * safe_divide(error, F.abs(actual) + F.abs(predicted), 0.0))


def mae(actual: Column | str, predicted: Column | str) -> Column:
    return F.avg(F.abs(as_column(actual) - as_column(predicted)))


def mse(actual: Column | str, predicted: Column | str) -> Column:
    return F.avg(F.pow(as_column(actual) - as_column(predicted), 2))


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    return F.sqrt(mse(actual, predicted))


def r_squared(actual: Column | str, predicted: Column | str) -> Column:
    """The share of the actual values' variance that the predictions explain; null if they are constant."""
    return F.when(
        has_multiple_values(actual),
        1 - safe_divide(mse(actual, predicted), F.var_pop(actual)),
    )


def accuracy(actual: Column | str, predicted: Column | str) -> Column:
    """The share of right predictions among the rows that have an actual label."""
    return F.avg((as_column(actual) == as_column(predicted)).cast("double"))


def f1_score(actual: Column | str, predicted: Column | str) -> Column:
    """The F1 score of class 1; 0 if that class neither occurs nor is predicted."""
    is_positive = as_column(actual) == 1
    is_flagged = as_column(predicted) == 1
    return safe_divide(
        2 * F.count_if(is_positive & is_flagged),
        F.count_if(is_positive) + F.count_if(is_flagged),
        0.0,
    )
