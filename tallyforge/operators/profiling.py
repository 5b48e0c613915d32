"""Descriptive statistics for DataFrames, in long format with one row per column or column pair."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import weighted_mode, pearson, has_multiple_values
from tallyforge.functions.numeric import safe_divide
from tallyforge.operators.joins import skew_safe_join
from tallyforge.operators.quantiles import group_quantiles
from tallyforge.operators.reshape import explode_column_pairs, melt
from tallyforge.runtime import materialize, create_local_dataframe

# Prevents floating-point error in the quartiles from flagging a value exactly on a Tukey fence as an outlier.
FENCE_TOLERANCE = 1e-6


def describe_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, moments, exact quartiles, mode and box plot statistics of non-null ``value`` per group."""
    value, row_count = F.col("value"), F.col("rows")
    counts = materialize(df.groupBy(*keys, "value").agg(F.count("*").alias("rows")))
    basic_stats = counts.groupBy(*keys).agg(
        F.sum(row_count).alias("value_count"),
        F.when(has_multiple_values(value), F.sum(value * row_count) / F.sum(row_count))
        .otherwise(F.min(value))
        .alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(row_count).alias("mode_rows"),
    )
    quartiles = group_quantiles(
        counts, keys, {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
    )
    summary = materialize(skew_safe_join(basic_stats, quartiles, keys))

    fence_offset = 1.5 * (F.col("q3") - F.col("q1")) + FENCE_TOLERANCE
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    sum_of_squares = F.sum(row_count * F.pow(value - F.col("mean_value"), 2))
    full_stats = (
        skew_safe_join(counts, summary, keys)
        .groupBy(*summary.columns)
        .agg(
            F.sqrt(safe_divide(sum_of_squares, F.sum(row_count) - 1)).alias(
                "std_value"
            ),
            F.min(F.when(row_count == F.col("mode_rows"), value)).alias("mode_value"),
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(row_count)).alias("outliers"),
        )
    )
    return full_stats.select(
        *keys,
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
        "mode_value",
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def _count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    string_df = df.select(*by, *(F.col(name).cast("string") for name in columns))
    return (
        melt(string_df, columns, by)
        .groupBy(*by, "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )


def _summarise_value_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts.groupBy(*by, "column_name").agg(
        F.sum("rows").alias("value_count"),
        F.count("*").alias("distinct_values"),
        weighted_mode("value", "rows").alias("mode_value"),
        F.max("rows").alias("mode_count"),
    )


def describe_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's non-null count, distinct count and mode. Ties resolve to the smallest value."""
    return _summarise_value_counts(_count_values(df, columns, by), by)


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``rows`` count and ``share`` of each non-null ``value``, cast to string, with its column summary."""
    counts = _count_values(df, columns, by)
    with_summary = skew_safe_join(
        counts, _summarise_value_counts(counts, by), [*by, "column_name"]
    )
    return with_summary.withColumn("share", F.col("rows") / F.col("value_count"))


def pairwise_correlations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    diagonal: bool = False,
) -> DataFrame:
    """Compute sample covariance and Pearson's r for each column pair, using rows where both are non-null."""
    columns = sorted(columns)
    if not by:
        # Add an all-null row so every pair appears even for empty input. It does not affect the statistics.
        null_row = df.sparkSession.range(0, 1, numPartitions=1).select(
            *(F.lit(None) for _ in columns)
        )
        df = df.select(*columns).union(null_row)
    pairs = explode_column_pairs(df, columns, by, diagonal=diagonal)
    x = F.when(F.isnotnull("y"), F.col("x"))
    y = F.when(F.isnotnull("x"), F.col("y"))
    stats = (
        pairs.select(*by, "a", "b", x.alias("x"), y.alias("y"))
        .groupBy(*by, "a", "b")
        .agg(
            F.count("x").alias("pair_count"),
            F.covar_samp("x", "y").alias("covariance"),
            pearson("x", "y").alias("correlation"),
        )
    )
    names = [F.lit(columns)[F.col(side)].alias(f"column_{side}") for side in "ab"]
    return stats.select(*by, *names, "pair_count", "covariance", "correlation")


def correlations_with(
    df: DataFrame, columns: Sequence[str], target_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's moments, and its covariance and correlation with the target, where both are non-null."""
    return (
        melt(df.dropna(subset=target_col), columns, [*by, target_col])
        .groupBy(*by, "column_name")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.var_pop("value").alias("variance_value"),
            F.covar_samp("value", target_col).alias("covariance"),
            pearson("value", target_col).alias("correlation"),
        )
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Count ``rows`` per combination of null columns, listed in ascending order in ``missing_columns``."""
    pattern_counts = df.groupBy(
        *(F.isnull(name).alias(name) for name in df.columns)
    ).agg(F.count("*").alias("_rows"))
    names = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in sorted(df.columns)))
    )
    return pattern_counts.select(
        names.alias("missing_columns"), F.col("_rows").alias("rows")
    )


def pairwise_null_correlations(df: DataFrame) -> DataFrame:
    """Return the null counts and nullity correlation for each pair of partially null columns."""
    # Append an empty name to every pattern as a sentinel, so its count is the total row count.
    names = F.array_append("missing_columns", "")
    pairs = (
        missing_patterns(df)
        .withColumn("a", F.explode(names))
        .withColumn("b", F.explode(names))
    )
    pair_counts = {
        (a, b): count for a, b, count in pairs.groupBy("a", "b").sum("rows").collect()
    }
    total = pair_counts.get(("", ""), 0)
    nulls = {
        name: pair_counts[name, name]
        for name in sorted(df.columns)
        if 0 < pair_counts.get((name, name), 0) < total
    }

    def compute_pair_stats(a: str, b: str) -> tuple:
        both_null = pair_counts.get((a, b), 0)
        denominator = math.sqrt(
            nulls[a] * (total - nulls[a]) * nulls[b] * (total - nulls[b])
        )
        return (
            a,
            b,
            nulls[a],
            nulls[b],
            both_null,
            (total * both_null - nulls[a] * nulls[b]) / denominator,
        )

    return create_local_dataframe(
        df.sparkSession,
        (compute_pair_stats(a, b) for a, b in combinations(nulls, 2)),
        "column_a string, column_b string, missing_a bigint, missing_b bigint, missing_both bigint, correlation double",
    )
