"""Projections of operating measures for each line of business under what-if scenarios.

A scenario adjusts one ``measure`` by a ``percent``. The default scenarios are in ``projection_scenarios.csv`` in this
package; edit that file or pass ``scenario_path`` to override it.
"""

import csv
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numeric import safe_divide, total
from tallyforge.kernels.regression import LinearProblem
from tallyforge.kernels.timeseries import seasonal_forecast
from tallyforge.operators.series import Series, apply_per_series
from tallyforge.plans.revenue.analysis import SEASONAL_PERIOD
from tallyforge.plans.revenue.history import build_monthly_measures
from tallyforge.plans.revenue.scenarios import (
    MAX_COMMON_SCENARIOS,
    cross_join_scenarios,
)
from tallyforge.plans.revenue.tuning import RIDGE_ALPHA
from tallyforge.runtime import create_local_dataframe
from tallyforge.sources.files import read_csv
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

FORECAST_STEPS = 6
MIN_MONTHS = 60
SCENARIO_SCHEMA = "scenario string, measure string, percent double"

# Maps each carried-forward measure to its (source column, lag in months).
CARRIED_FORWARD_MEASURES = {
    "py_total_revenue": ("total_revenue", SEASONAL_PERIOD),
    "new_business_revenue": ("new_business_revenue", SEASONAL_PERIOD),
    "cancellation_revenue": ("cancellation_revenue", SEASONAL_PERIOD),
    "renewal_rate": ("renewal_rate", FORECAST_STEPS),
}
PROJECTED_MEASURES = [
    "total_revenue",
    *CARRIED_FORWARD_MEASURES,
    "rate_commission",
    "rate_commission_share",
]
ADJUSTABLE_MEASURES = PROJECTED_MEASURES[2:]


def _read_scenarios(spark: SparkSession, path: str | None) -> DataFrame:
    if path:
        scenarios = read_csv(
            spark, path, SCENARIO_SCHEMA, enforceSchema=False, mode="FAILFAST"
        )
    else:
        _, *rows = csv.reader(
            files(__package__)
            .joinpath("projection_scenarios.csv")
            .read_text()
            .splitlines()
        )
        records = (
            (name, measure or None, float(percent or 0))
            for name, measure, percent in rows
        )
        scenarios = create_local_dataframe(spark, records, SCENARIO_SCHEMA)
    if invalid_row := scenarios.filter(
        ~F.col("measure").isin(ADJUSTABLE_MEASURES)
    ).first():
        raise ValueError(
            f"Scenario {invalid_row.scenario!r} must change one of {ADJUSTABLE_MEASURES}."
        )
    return scenarios.fillna({"percent": 0})


def _with_commission(measures: np.ndarray) -> np.ndarray:
    """Append rate commission and its share to a matrix of the first five ``PROJECTED_MEASURES``."""
    revenue, prior_revenue, new_business, cancellation, _ = measures.T
    commission = revenue - (cancellation + new_business)
    return np.column_stack(
        [
            measures,
            commission,
            (commission - prior_revenue)
            / np.where(commission == 0, np.nan, commission),
        ]
    )


def _project_series(series: Series) -> Iterator[tuple]:
    """Yield baseline projections for one ``lob``, each with the parameters of its 12-month ridge revenue model."""
    if len(revenue := series["total_revenue"]) < MIN_MONTHS:
        return
    operating_measures = (
        series[name][SEASONAL_PERIOD:] for name in list(CARRIED_FORWARD_MEASURES)[1:]
    )
    features = _with_commission(
        np.column_stack(
            [revenue[SEASONAL_PERIOD:], revenue[:-SEASONAL_PERIOD], *operating_measures]
        )
    )
    model = LinearProblem(
        features[:-SEASONAL_PERIOD], revenue[2 * SEASONAL_PERIOD :]
    ).ridge(RIDGE_ALPHA)
    lagged_measures = (
        series[name][-lag:][:FORECAST_STEPS]
        for name, lag in CARRIED_FORWARD_MEASURES.values()
    )
    projections = _with_commission(
        np.column_stack(
            [
                seasonal_forecast(revenue, SEASONAL_PERIOD, FORECAST_STEPS)[0],
                *lagged_measures,
            ]
        )
    )
    for step, row in enumerate(projections.tolist(), start=1):
        yield step, *row, model.level, model.means, model.weights


def _apply_scenario_changes(baseline: DataFrame) -> DataFrame:
    """Apply each row's percentage change to the measure named by its scenario.

    Adjusting rate commission recomputes its share, and vice versa. No other dependent measures are recomputed.
    """

    def when_adjusted(measure: str, value: Column, fallback_column: str) -> Column:
        return F.when(F.col("measure") == measure, value).otherwise(
            F.col(fallback_column)
        )

    factor = 1 + F.col("percent") / 100
    prior_revenue = F.col("py_total_revenue")
    adjusted = baseline.withColumns(
        {
            name: when_adjusted(name, F.col(name) * factor, name)
            for name in ADJUSTABLE_MEASURES
        }
    )
    commission, share = PROJECTED_MEASURES[-2:]
    return adjusted.withColumns(
        {
            share: when_adjusted(
                commission,
                safe_divide(F.col(commission) - prior_revenue, commission),
                share,
            ),
            commission: when_adjusted(
                share, safe_divide(prior_revenue, 1 - F.col(share)), commission
            ),
        }
    )


def revenue_scenario_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenario_path: str | None = None,
    max_scenarios: int = MAX_COMMON_SCENARIOS,
) -> DataFrame:
    """Project measures, rate commission and its share over the next six months per line of business and scenario.

    Writes ``projections``, clustered by ``lob``, with a 12-month-ahead revenue ``forecast`` on each row.
    Scenarios are sent to every task, so the job raises ``ValueError`` if there are more than ``max_scenarios``.
    """
    measure_fields = ", ".join(f"{name} double" for name in PROJECTED_MEASURES)
    schema = f"step int, {measure_fields}, level double, means array<double>, weights array<double>"
    monthly_measures = build_monthly_measures(
        read_table(spark, data_dir, "revenue_measures"),
        [name for name, _ in CARRIED_FORWARD_MEASURES.values()],
    )
    baseline = apply_per_series(
        monthly_measures, "lob", "year_month", _project_series, schema
    )
    projections = _apply_scenario_changes(
        cross_join_scenarios(
            baseline, _read_scenarios(spark, scenario_path), max_scenarios
        )
    )
    contributions = (
        F.expr(f"coalesce({name} - means[{i}], 0) * weights[{i}]")
        for i, name in enumerate(PROJECTED_MEASURES)
    )
    projections = projections.select(
        "lob",
        "scenario",
        "step",
        *PROJECTED_MEASURES,
        (F.col("level") + total(contributions)).alias("forecast"),
    )
    return (
        JobOutput(spark, "revenue_scenario_projection", output_dir)
        .table("projections", projections)
        .drop("forecast")
    )
