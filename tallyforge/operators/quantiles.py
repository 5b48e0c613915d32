"""Exact quantiles that, unlike Spark's ``percentile``, do not collect a column's values in a single task.

The quantile at probability p is at zero-based position p * (n - 1) of the sorted values.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numeric import is_finite
from tallyforge.operators.joins import skew_safe_join
from tallyforge.operators.ordered import OrderedRows

# Buckets per factor of e in an unbounded search. About 730,000 buckets cover the full range of doubles.
LOG_BUCKETS = 512
LINEAR_BUCKETS = 4096


@dataclass(frozen=True)
class Quartiles:
    q1: float
    median: float
    q3: float

    @property
    def spread(self) -> float:
        return self.q3 - self.q1

    def fences(self, iqr_multiplier: float = 1.5) -> tuple[float, float]:
        """Return the lower and upper Tukey fences for outlier detection."""
        return (
            self.q1 - iqr_multiplier * self.spread,
            self.q3 + iqr_multiplier * self.spread,
        )


@dataclass(frozen=True)
class _Stretch:
    """A column's value range from ``low`` to ``high``. ``below`` is the number of values preceding the range."""

    column: str
    low: float = -math.inf
    high: float = math.inf
    below: int = 0

    def bucket(self, value: Column) -> Column:
        if math.isinf(self.low):
            return F.when(
                is_finite(value),
                F.floor(F.signum(value) * F.log1p(F.abs(value)) * LOG_BUCKETS),
            )
        fraction = (value - self.low) / (self.high - self.low)
        return F.when(
            value.between(self.low, self.high), F.floor(fraction * LINEAR_BUCKETS)
        )

    def narrow(self, histogram: pd.DataFrame, position: int) -> "_Stretch":
        """Return the range of the bucket containing ``position``, or a single value if it is at either end."""
        ends = self.below + histogram["rows"].to_numpy().cumsum()
        index = int(np.searchsorted(ends, position, side="right"))
        start = int(ends[index] - histogram["rows"].iat[index])
        low = float(histogram["low"].iat[index])
        high = float(histogram["high"].iat[index])
        if position in (start, ends[index] - 1):
            low = high = low if position == start else high
        return _Stretch(self.column, low, high, start)


def _compute_histograms(
    df: DataFrame, intervals: Sequence[_Stretch]
) -> dict[_Stretch, pd.DataFrame]:
    """Compute the count, min and max of each non-empty bucket for all intervals in a single scan."""
    stack_args = []
    for index, interval in enumerate(intervals):
        value = F.col(interval.column).cast("double")
        stack_args += [F.lit(index), interval.bucket(value), value]
    stacked = df.select(
        F.stack(F.lit(len(intervals)), *stack_args).alias("stretch", "bucket", "value")
    )
    buckets = stacked.where(F.col("bucket").isNotNull()).groupBy("stretch", "bucket")
    buckets = buckets.agg(
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    buckets_pdf = buckets.toArrow().to_pandas().sort_values("bucket")
    return {
        intervals[index]: histogram
        for index, histogram in buckets_pdf.groupby("stretch")
    }


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    *,
    midpoint: bool = False
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, omitting columns that have none.

    Each scan builds fixed-size histograms of the intervals containing the target positions, narrowing them by
    a factor of a few thousand. Two or three scans resolve all columns without shuffling raw values. A quantile
    between two values is linearly interpolated, or is their mean if ``midpoint`` is set.
    """
    histograms = _compute_histograms(df, [_Stretch(column) for column in columns])
    positions = {
        interval.column: [
            probability * (int(histogram["rows"].sum()) - 1)
            for probability in probabilities
        ]
        for interval, histogram in histograms.items()
    }
    intervals = {
        (column, round_fn(position)): _Stretch(column)
        for column in positions
        for position in positions[column]
        for round_fn in (math.floor, math.ceil)
    }
    while histograms:
        for (column, position), interval in intervals.items():
            if interval in histograms:
                intervals[column, position] = interval.narrow(
                    histograms[interval], position
                )
        unresolved = list(
            dict.fromkeys(
                interval
                for interval in intervals.values()
                if interval.low < interval.high
            )
        )
        histograms = _compute_histograms(df, unresolved) if unresolved else {}

    def interpolate(column: str, position: float) -> float:
        lower, upper = (
            intervals[column, round_fn(position)].low
            for round_fn in (math.floor, math.ceil)
        )
        return lower + (upper - lower) * (0.5 if midpoint else position % 1)

    return {
        column: [interpolate(column, position) for position in positions[column]]
        for column in positions
    }


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    return {
        name: Quartiles(*values)
        for name, values in column_quantiles(df, columns, (0.25, 0.5, 0.75)).items()
    }


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    return {
        name: values[0]
        for name, values in column_quantiles(df, columns, (0.5,)).items()
    }


def group_quantiles(
    counts: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles for any number of groups from the ``rows`` count per group and distinct ``value``."""
    cumulative_counts = (
        OrderedRows.of(counts, keys, ["value"])
        .running_totals(through=F.col("rows"))
        .rows
    )
    ranked = skew_safe_join(
        cumulative_counts,
        counts.groupBy(*keys).agg(F.sum("rows").alias("group_rows")),
        keys,
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("through") > position, F.col("value")))

    def compute_quantile(probability: float) -> Column:
        position = probability * (F.col("group_rows") - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return ranked.groupBy(*keys).agg(
        *(compute_quantile(p).alias(name) for name, p in probabilities.items())
    )
