"""Exploratory revenue analysis by line of business (LOB): leading indicators, autocorrelation and seasonality."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.distributions import correlation_p_value
from tallyforge.kernels.timeseries import (
    augmented_dickey_fuller,
    cross_correlations,
    partial_autocorrelations,
)
from tallyforge.operators.distributions import (
    compute_normality_stats,
    with_simulated_p_value,
)
from tallyforge.operators.profiling import correlations_with, pairwise_correlations
from tallyforge.operators.series import Series, decompose, apply_per_series
from tallyforge.plans.revenue.history import (
    MEASURES,
    load_split,
    measure_name,
    build_monthly_measures,
)
from tallyforge.runtime import materialize
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

SEASONAL_PERIOD = 12
MIN_PAIRS = 3

# The 1% critical value of the Dickey-Fuller statistic for a regression with a constant.
STATIONARITY_THRESHOLD = -3.43


def load_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly total ``revenue`` for each LOB."""
    monthly_revenue = build_monthly_measures(
        read_table(spark, data_dir, "revenue_measures"), ["total_revenue"]
    )
    return monthly_revenue.withColumnRenamed("total_revenue", "revenue")


def revenue_metric_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Correlate each measure with revenue 12 months ahead, using each LOB's training split.

    Writes the result to ``feature_statistics``. Also writes each LOB's measure correlation and covariance
    matrices to ``measure_matrices``, one row per entry on or above the diagonal.
    """
    train_df = materialize(load_split(spark, data_dir, 12, ["train"], prepared_dir))
    output = JobOutput(spark, "revenue_metric_report", output_dir)
    output.table(
        "measure_matrices",
        pairwise_correlations(train_df, list(MEASURES), ["lob"], diagonal=True),
    )
    stats = correlations_with(train_df, list(MEASURES), "target", ["lob"]).filter(
        F.col("pair_count") >= MIN_PAIRS
    )
    report = stats.select(
        "lob",
        measure_name("column_name"),
        F.col("pair_count").alias("months"),
        "mean_value",
        "std_value",
        "covariance",
        "correlation",
        correlation_p_value("correlation", "pair_count").alias("p_value"),
    )
    return output.table("feature_statistics", report)


def revenue_cross_correlation(
    spark: SparkSession,
    data_dir: str,
    prepared_dir: str | None = None,
    max_lag: int = 35,
) -> DataFrame:
    """Cross-correlate each measure with revenue 12 months ahead at additional lags to find leading indicators.

    A correlation whose magnitude exceeds ``bound`` is significant at roughly the 5% level.
    """

    def compute_ccf(series: Series) -> Iterator[tuple]:
        for column, name in MEASURES.items():
            valid_mask = ~np.isnan(series[column])
            measure = series[column][valid_mask]
            target = series["target"][valid_mask]
            if len(measure) >= MIN_PAIRS and np.ptp(measure) > 0 and np.ptp(target) > 0:
                for lag, value in enumerate(
                    cross_correlations(measure, target, max_lag).tolist()
                ):
                    yield name, lag, value, 2 / len(measure) ** 0.5

    train_df = load_split(spark, data_dir, 12, ["train"], prepared_dir)
    return apply_per_series(
        train_df,
        "lob",
        "year_month",
        compute_ccf,
        "measure_name string, lag_months int, ccf double, bound double",
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 40
) -> DataFrame:
    """Compute the autocorrelation and partial autocorrelation of each LOB's revenue for model order selection."""

    def compute_acf_pacf(series: Series) -> Iterator[tuple]:
        revenue = series["revenue"]
        num_lags = min(max_lag, len(revenue) // 2 - 1)
        if num_lags >= 1 and np.ptp(revenue) > 0:
            acf = cross_correlations(revenue, revenue, num_lags)
            yield from zip(
                range(1, num_lags + 1), acf[1:], partial_autocorrelations(acf)
            )

    return apply_per_series(
        load_revenue_series(spark, data_dir),
        "lob",
        "year_month",
        compute_acf_pacf,
        "lag_months int, acf double, pacf double",
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each LOB's revenue into trend, annual seasonality and remainder."""
    return decompose(
        load_revenue_series(spark, data_dir),
        ["lob"],
        "year_month",
        "revenue",
        SEASONAL_PERIOD,
    )


def remainder_normality_test(
    spark: SparkSession, data_dir: str, simulations: int = 1000
) -> DataFrame:
    """Test whether each LOB's decomposition remainder is normally distributed, as forecast intervals assume."""
    remainders = (
        seasonal_decomposition(spark, data_dir)
        .select("lob", F.col("remainder").alias("value"))
        .dropna()
    )
    stats = materialize(compute_normality_stats(materialize(remainders), ["lob"]))
    # Under normality, the K-squared statistic follows a chi-squared distribution with two degrees of freedom.
    return with_simulated_p_value(stats, simulations).withColumn(
        "k_squared_p_value", F.exp(-F.col("k_squared") / 2)
    )


def stationarity_test(
    spark: SparkSession, data_dir: str, min_months: int = 60, max_lags: int = 20
) -> DataFrame:
    """Run the augmented Dickey-Fuller stationarity test on each LOB's revenue and its first difference."""

    def run_adf_test(series: Series) -> Iterator[tuple]:
        if len(revenue := series["revenue"]) >= min_months:
            for name, values in (("level", revenue), ("difference", np.diff(revenue))):
                if result := augmented_dickey_fuller(values, max_lags):
                    yield name, *result, result.statistic < STATIONARITY_THRESHOLD

    schema = "series string, lags int, observations int, statistic double, is_stationary boolean"
    return apply_per_series(
        load_revenue_series(spark, data_dir), "lob", "year_month", run_adf_test, schema
    )
