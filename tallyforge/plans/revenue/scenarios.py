"""What-if forecasts.

A scenario table has one row per scenario, with a percentage change for each operating measure. A row with a
``lob`` applies only to that line of business. The default scenarios are in ``scenarios.csv`` in this package; edit
that file or pass ``scenario_path`` to override it.
"""

import csv
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numeric import safe_divide, total
from tallyforge.kernels.regression import LinearProblem, impute_means
from tallyforge.operators.reshape import pivot_wider
from tallyforge.operators.series import Series, apply_per_series
from tallyforge.plans.revenue.forecast import MIN_TARGETS
from tallyforge.plans.revenue.history import (
    MEASURES,
    YEAR,
    build_feature_matrix,
    load_history,
)
from tallyforge.plans.revenue.tuning import RIDGE_ALPHA
from tallyforge.runtime import collect_bounded, materialize, create_local_dataframe
from tallyforge.sources.files import read_csv
from tallyforge.sources.outputs import JobOutput

# Maps each change column in the scenario table to the measure it adjusts.
CHANGE_COLUMN_TO_MEASURE = {
    "new_business_change": "new_business_revenue",
    "cancellation_revenue_change": "cancellation_revenue",
    "renewal_rate_change": "renewal_rate",
    "retention_rate_change": "retention_rate",
    "cancellation_rate_change": "cancellation_rate",
}
SCENARIO_SCHEMA = "scenario string, lob string, " + ", ".join(
    f"{name} double" for name in CHANGE_COLUMN_TO_MEASURE
)
MAX_COMMON_SCENARIOS = 10_000
MAX_MATRIX_MONTHS = 2_400

# Business targets, the period they are evaluated over, and the base year for the growth target.
TARGET_CANCELLATION_RATE = 0.12
TARGET_RETENTION_RATE = 0.88
TARGET_NEW_BUSINESS_GROWTH = 1.15
RECENT_MONTHS = (202007, 202106)
BASE_MONTHS = (202001, 202012)


def read_scenarios(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read scenarios from ``path`` or the bundled default file, filling missing changes with 0."""
    if path:
        return read_csv(
            spark, path, SCENARIO_SCHEMA, enforceSchema=False, mode="FAILFAST"
        ).fillna(0, list(CHANGE_COLUMN_TO_MEASURE))
    rows = csv.DictReader(
        files(__package__).joinpath("scenarios.csv").read_text().splitlines()
    )
    records = (
        (
            row["scenario"],
            row["lob"] or None,
            *(float(row[name] or 0) for name in CHANGE_COLUMN_TO_MEASURE),
        )
        for row in rows
    )
    return create_local_dataframe(spark, records, SCENARIO_SCHEMA)


def forecast_sensitivities(history: DataFrame) -> DataFrame:
    """Compute next year's ridge forecast (``base``) and its sensitivities per line of business and month.

    Each measure column holds the change in the forecast for a 1% increase in that measure.
    """

    def forecast_series(series: Series) -> Iterator[tuple]:
        features = build_feature_matrix(series)
        target = series["total_revenue_12"]
        if (has_target := ~np.isnan(target)).sum() >= MIN_TARGETS:
            model = LinearProblem(features[has_target], target[has_target]).ridge(
                RIDGE_ALPHA
            )
            sensitivities = (
                impute_means(features[~has_target], model.means) * model.weights / 100
            )
            yield from zip(
                series["year_month"][~has_target] + YEAR,
                model.predict(features[~has_target]),
                *sensitivities.T,
            )

    schema = "forecast_month int, base double, " + ", ".join(
        f"{name} double" for name in MEASURES
    )
    return apply_per_series(
        history.select("lob", "year_month", *MEASURES, "total_revenue_12"),
        "lob",
        "year_month",
        forecast_series,
        schema,
    )


def cross_join_scenarios(
    df: DataFrame, scenarios: DataFrame, max_scenarios: int
) -> DataFrame:
    """Cross join ``df`` with ``scenarios``, which are sent to every task and so must not exceed ``max_scenarios``."""
    if scenarios.count() > max_scenarios:
        raise ValueError(
            f"More than max_scenarios = {max_scenarios} scenarios apply to all lines."
        )
    scenario_array = scenarios.agg(
        F.collect_list(F.struct(*scenarios.columns))
    ).scalar()
    return (
        df.withColumn("cases", scenario_array)
        .select("*", F.inline("cases"))
        .drop("cases")
    )


def apply_scenarios(
    sensitivities: DataFrame,
    scenarios: DataFrame,
    max_scenarios: int = MAX_COMMON_SCENARIOS,
) -> DataFrame:
    """Add each scenario's weighted sensitivities to the base forecast. The model is linear, so no refit is needed."""
    common_scenarios = scenarios.filter(F.isnull("lob")).drop("lob")
    lob_scenarios = scenarios.dropna(subset="lob")
    joined = cross_join_scenarios(
        sensitivities, common_scenarios, max_scenarios
    ).unionByName(sensitivities.join(lob_scenarios, "lob"))
    forecast_delta = total(
        F.col(change) * F.col(measure)
        for change, measure in CHANGE_COLUMN_TO_MEASURE.items()
    )
    return joined.select(
        "lob",
        "scenario",
        "forecast_month",
        (F.col("base") + forecast_delta).alias("forecast"),
    )


def revenue_scenario_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prepared_dir: str | None = None,
    scenario_path: str | None = None,
    max_scenarios: int = MAX_COMMON_SCENARIOS,
    max_months: int = MAX_MATRIX_MONTHS,
) -> DataFrame:
    """Forecast next year's revenue per line of business and scenario.

    Writes ``scenario_forecasts`` and ``scenario_matrix``, which is pivoted to one column per month. Fails if there are
    more than ``max_months`` month columns or more than ``max_scenarios`` scenarios that apply to all lines of business.
    """
    sensitivities = materialize(
        forecast_sensitivities(load_history(spark, data_dir, prepared_dir))
    )
    output = JobOutput(spark, "revenue_scenario_forecast", output_dir)
    forecasts = apply_scenarios(
        sensitivities, read_scenarios(spark, scenario_path), max_scenarios
    )
    forecasts = output.table("scenario_forecasts", forecasts)
    month_rows = collect_bounded(
        sensitivities.select("forecast_month").distinct(), max_months, "forecast months"
    )
    pivot_values = sorted(month for (month,) in month_rows)
    output.table(
        "scenario_matrix",
        pivot_wider(
            forecasts,
            ["lob", "scenario"],
            "forecast_month",
            pivot_values,
            F.max("forecast"),
        ),
    )
    return forecasts


def scenario_target_adjustments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scenario_path: str | None = None,
) -> DataFrame:
    """Compute the percentage changes each line of business needs to meet cancellation, retention and growth targets.

    Writes ``scenarios``: the configured scenarios plus one target scenario per ``lob``, for use as input to
    ``revenue_scenario_forecast``.
    """

    def measure_in_range(month_range: tuple[int, int], measure: str) -> Column:
        return F.when(F.col("year_month").between(*month_range), F.col(measure))

    cancellation_rate = F.avg(measure_in_range(RECENT_MONTHS, "cancellation_rate"))
    recent_new_business, base_new_business = (
        F.sum(measure_in_range(months, "new_business_revenue"))
        for months in (RECENT_MONTHS, BASE_MONTHS)
    )
    target_gaps = {
        "cancellation_rate_change": TARGET_CANCELLATION_RATE - cancellation_rate,
        "retention_rate_change": TARGET_RETENTION_RATE
        - F.avg(measure_in_range(RECENT_MONTHS, "retention_rate")),
        "cancellation_revenue_change": safe_divide(
            TARGET_CANCELLATION_RATE - cancellation_rate, cancellation_rate
        ),
        "new_business_change": safe_divide(
            TARGET_NEW_BUSINESS_GROWTH * base_new_business - recent_new_business,
            base_new_business,
        ),
    }
    changes_by_lob = (
        load_history(spark, data_dir)
        .groupBy("lob")
        .agg(
            *(
                F.coalesce(F.round(100 * gap, 9), F.lit(0.0)).alias(name)
                for name, gap in target_gaps.items()
            ),
            F.count(measure_in_range(RECENT_MONTHS, "year_month")).alias(
                "recent_months"
            ),
        )
    )
    adjustments = materialize(
        changes_by_lob.filter(F.col("recent_months") > 0).drop("recent_months")
    )
    target_scenarios = adjustments.withColumn("scenario", F.lit("Business Targets"))
    scenarios = read_scenarios(spark, scenario_path).unionByName(
        target_scenarios, allowMissingColumns=True
    )
    output = JobOutput(spark, "scenario_target_adjustments", output_dir)
    output.csv(
        "scenarios",
        scenarios.fillna(0, list(CHANGE_COLUMN_TO_MEASURE)).hint("rebalance"),
    )
    return adjustments
