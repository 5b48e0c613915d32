"""Forecasts for each line of business, based on its operating measures or its seasonal revenue history."""

from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.kernels.regression import LinearProblem, impute_means
from tallyforge.kernels.timeseries import seasonal_forecast
from tallyforge.operators.series import Series, apply_per_series
from tallyforge.plans.revenue.analysis import SEASONAL_PERIOD, load_revenue_series
from tallyforge.plans.revenue.history import (
    MEASURES,
    YEAR,
    build_feature_matrix,
    load_history,
    measure_name,
)
from tallyforge.plans.revenue.tuning import LASSO_ALPHA
from tallyforge.sources.outputs import JobOutput

MIN_TARGETS = 24

# Lasso alpha for each model, keyed by (measure, horizon in months).
REVENUE_MODELS = {
    ("total_revenue", 12): LASSO_ALPHA,
    ("total_revenue", 24): 2 * LASSO_ALPHA,
}
OPERATING_MODELS = {
    ("new_business_revenue", 12): LASSO_ALPHA,
    ("cancellation_revenue", 12): LASSO_ALPHA,
}


def compute_lagged_forecasts(
    history: DataFrame, models: Mapping[tuple[str, int], float]
) -> DataFrame:
    """Fit a lasso model per line of business, measure and horizon, and forecast from the latest months.

    Horizons must be multiples of 12 months. Each forecast row includes its input month and mean-imputed features.
    """

    def forecast_series(series: Series) -> Iterator[tuple]:
        features = build_feature_matrix(series)
        months = series["year_month"].tolist()
        for (column, horizon), alpha in models.items():
            target = series[f"{column}_{horizon}"]
            if (has_target := ~np.isnan(target)).sum() >= MIN_TARGETS:
                model = LinearProblem(features[has_target], target[has_target]).lasso(
                    alpha
                )
                latest_features = impute_means(features[-horizon:], model.means)
                for month, prediction, inputs in zip(
                    months[-horizon:],
                    model.predict(latest_features),
                    latest_features.tolist(),
                ):
                    yield column, horizon, month + horizon // SEASONAL_PERIOD * YEAR, prediction, month, *inputs

    schema = "column_name string, horizon int, forecast_month int, forecast double, year_month int, "
    inputs = history.select(
        "lob",
        "year_month",
        *MEASURES,
        *(f"{column}_{horizon}" for column, horizon in models),
    )
    return apply_per_series(
        inputs,
        "lob",
        "year_month",
        forecast_series,
        schema + ", ".join(f"{name} double" for name in MEASURES),
    )


def revenue_forecast_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Load the history and forecast monthly revenue per line of business at 12- and 24-month horizons.

    Writes ``forecasts``, clustered by ``lob``, and ``forecast_inputs``.
    """
    forecasts = compute_lagged_forecasts(
        load_history(spark, data_dir, prepared_dir), REVENUE_MODELS
    ).drop("column_name")
    output = JobOutput(spark, "revenue_forecast_build", output_dir)
    forecasts = output.table("forecast_inputs", forecasts)
    return output.table(
        "forecasts", forecasts.select("lob", "horizon", "forecast_month", "forecast")
    )


def revenue_operating_forecast(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Forecast next year's new business and cancellation revenue, the two drivers of total revenue, per ``lob``."""
    forecasts = compute_lagged_forecasts(
        load_history(spark, data_dir, prepared_dir), OPERATING_MODELS
    )
    return forecasts.select(
        "lob", measure_name("column_name"), "forecast_month", "forecast"
    )


def revenue_seasonal_forecast(
    spark: SparkSession, data_dir: str, steps: int = 18, min_months: int = 60
) -> DataFrame:
    """Return a seasonal revenue forecast per line of business, with 95% intervals and a one-year backtest."""

    def forecast_series(series: Series) -> Iterator[tuple]:
        if len(revenue := series["revenue"]) >= min_months:
            phases = {
                "backtest": (revenue[:-SEASONAL_PERIOD], revenue[-SEASONAL_PERIOD:]),
                "future": (revenue, np.full(steps, np.nan)),
            }
            for phase, (train_values, actuals) in phases.items():
                forecast_rows = zip(
                    actuals,
                    *seasonal_forecast(train_values, SEASONAL_PERIOD, len(actuals)),
                )
                yield from (
                    (phase, step, *row)
                    for step, row in enumerate(forecast_rows, start=1)
                )

    schema = "phase string, step int, actual double, forecast double, margin double"
    forecasts = apply_per_series(
        load_revenue_series(spark, data_dir),
        "lob",
        "year_month",
        forecast_series,
        schema,
    )
    point_forecast = F.col("forecast")
    margin = F.col("margin")
    return forecasts.withColumns(
        {"lower_bound": point_forecast - margin, "upper_bound": point_forecast + margin}
    ).drop("margin")
