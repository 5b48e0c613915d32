"""Monthly history per line of business (``lob``), the input to all revenue analysis and forecasting."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.calendar import year_and_month
from tallyforge.functions.numeric import finite_or_null, safe_divide, row_mean
from tallyforge.operators.reshape import transpose
from tallyforge.operators.series import Series
from tallyforge.runtime import partition_by
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

# Maps each history column to its measure name in the source export.
MEASURES = {
    "total_revenue": "Total Revenue",
    "new_business_revenue": "New Business Revenue",
    "cancellation_revenue": "Cancellation Revenue",
    "renewal_rate": "Renewal Rate",
    "retention_rate": "Retention Rate",
    "cancellation_rate": "Cancellation Rate",
}
RATES = ("renewal_rate", "retention_rate", "cancellation_rate")

HORIZONS = (12, 18, 24)
TARGETS = {
    "total_revenue": HORIZONS,
    "new_business_revenue": (12,),
    "cancellation_revenue": (12,),
}
TEST_MONTHS = 12

# Adding this to a YYYYMM number gives the same month a year later.
YEAR = 100
MONTH_HEADINGS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# One-off events distorted the commercial lines' figures in these months.
COMMERCIAL_PREFIX = "CL"
ANOMALOUS_RATE_MONTHS = (202003, 202004, 202101)
ANOMALOUS_REVENUE_MONTHS = (202003, 202004)
ANOMALOUS_YEAR = 2020


def measure_name(column_name: str) -> Column:
    """Map the history column names stored in ``column_name`` to their measure names in the source export."""
    name_map = F.map_from_arrays(F.lit(list(MEASURES)), F.lit(list(MEASURES.values())))
    return name_map[F.col(column_name)].alias("measure_name")


def build_feature_matrix(series: Series) -> np.ndarray:
    return np.column_stack([series[name] for name in MEASURES])


def build_monthly_measures(
    raw_measures: DataFrame, columns: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Pivot measures to one row per line of business and month, dropping months without total revenue.

    Restated measures are deduplicated by keeping the value with the lowest ``row_id``.
    """

    def first_reported_value(column: str) -> Column:
        row_id = F.when(F.col("measure_name") == MEASURES[column], F.col("row_id"))
        return F.min_by(finite_or_null("measure_value"), row_id).alias(column)

    selected_measures = raw_measures.filter(
        F.col("measure_name").isin([MEASURES[column] for column in columns])
    )
    monthly_measures = selected_measures.groupBy("lob", "year_month").agg(
        *map(first_reported_value, columns)
    )
    return partition_by(monthly_measures.dropna(subset="total_revenue"), "lob")


def with_targets(monthly_measures: DataFrame) -> DataFrame:
    """Add forecast target columns and a chronological train/test/future split label for each horizon."""
    lob_window = Window.partitionBy("lob").orderBy("year_month")

    def is_in_last_months(num_months: int) -> Column:
        return F.lead("year_month", num_months).over(lob_window).isNull()

    def assign_split(horizon: int) -> Column:
        return (
            F.when(is_in_last_months(horizon), "future")
            .when(is_in_last_months(horizon + TEST_MONTHS), "test")
            .otherwise("train")
        )

    targets = {
        f"{name}_{horizon}": F.lead(name, horizon).over(lob_window)
        for name in TARGETS
        for horizon in TARGETS[name]
    }
    splits = {f"split_{horizon}": assign_split(horizon) for horizon in HORIZONS}
    return monthly_measures.withColumns(targets | splits)


def impute_anomalous_months(history: DataFrame) -> DataFrame:
    """Impute each commercial line's anomalous months with its mean rates and its ``ANOMALOUS_YEAR`` mean revenue."""

    def impute_with_mean(
        column: str, months: Sequence[int], baseline: Column
    ) -> Column:
        is_anomalous = F.col("lob").startswith(COMMERCIAL_PREFIX) & F.col(
            "year_month"
        ).isin(*months)
        return F.when(
            is_anomalous, F.avg(baseline).over(Window.partitionBy("lob"))
        ).otherwise(F.col(column))

    anomalous_year_revenue = F.when(
        year_and_month("year_month")["year"] == ANOMALOUS_YEAR, F.col("total_revenue")
    )
    imputed_rates = {
        rate: impute_with_mean(rate, ANOMALOUS_RATE_MONTHS, F.col(rate))
        for rate in RATES
    }
    return history.withColumns(
        {
            **imputed_rates,
            "total_revenue": impute_with_mean(
                "total_revenue", ANOMALOUS_REVENUE_MONTHS, anomalous_year_revenue
            ),
        }
    )


def load_history(
    spark: SparkSession, data_dir: str, prepared_dir: str | None = None
) -> DataFrame:
    """Load the history with targets and splits, from the raw export or imputed ``revenue_history_prepare`` output."""
    if prepared_dir:
        return spark.read.parquet(f"{prepared_dir}/full")
    return with_targets(
        build_monthly_measures(read_table(spark, data_dir, "revenue_measures"))
    )


def load_split(
    spark: SparkSession,
    data_dir: str,
    horizon: int,
    splits: Sequence[str],
    prepared_dir: str | None = None,
) -> DataFrame:
    """Load the requested train/test splits, with total revenue ``horizon`` months ahead as ``target``."""
    if prepared_dir:
        datasets = spark.read.parquet(f"{prepared_dir}/sets")
    else:
        datasets = _build_model_datasets(load_history(spark, data_dir), [horizon])
    return datasets.filter(
        (F.col("horizon") == horizon) & F.col("split").isin(*splits)
    ).drop("horizon")


def _build_model_datasets(history: DataFrame, horizons: Sequence[int]) -> DataFrame:
    stack_args = ", ".join(
        f"{horizon}, split_{horizon}, total_revenue_{horizon}" for horizon in horizons
    )
    datasets = history.selectExpr(
        "lob",
        "year_month",
        *MEASURES,
        f"stack({len(horizons)}, {stack_args}) AS (horizon, split, target)",
    )
    return datasets.dropna(subset="target")


def revenue_history_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the long-format export to monthly rows, add targets and chronological splits, and impute anomalies.

    Writes ``full``, sorted by ``lob`` and month within partitions, and ``sets``, the train and test sets per horizon.
    Downstream revenue jobs read these when the output directory is passed as ``prepared_dir``.
    """
    history = impute_anomalous_months(load_history(spark, data_dir))
    output = JobOutput(spark, "revenue_history_prepare", output_dir)
    full_history = output.table(
        "full",
        history.withColumns(year_and_month("year_month")).sortWithinPartitions(
            "lob", "year_month"
        ),
    )
    output.table(
        "sets",
        _build_model_datasets(full_history, HORIZONS).hint(
            "rebalance", "horizon", "split"
        ),
        ["horizon", "split"],
    )
    return full_history.drop(
        "year", "month", *(f"split_{horizon}" for horizon in HORIZONS[1:])
    )


def revenue_derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth, sales velocity and rate commission metrics per line of business and month."""
    prior_year_window = (
        Window.partitionBy("lob")
        .orderBy(F.col("year_month").cast("bigint"))
        .rangeBetween(-YEAR, -YEAR)
    )
    revenue = F.col("total_revenue")
    prior_revenue = F.col("py_total_revenue")
    new_business = F.col("new_business_revenue")
    commission = revenue - (F.col("cancellation_revenue") + new_business)
    monthly_measures = build_monthly_measures(
        read_table(spark, data_dir, "revenue_measures"), list(TARGETS)
    )
    return monthly_measures.withColumn(
        "py_total_revenue", F.max(revenue).over(prior_year_window)
    ).select(
        "lob",
        "year_month",
        "py_total_revenue",
        safe_divide(revenue - prior_revenue, prior_revenue).alias("revenue_growth"),
        safe_divide(new_business, prior_revenue).alias("sales_velocity"),
        commission.alias("rate_commission"),
        safe_divide(commission - prior_revenue, commission).alias(
            "rate_commission_share"
        ),
    )


def revenue_month_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the history into a planning sheet with one row per ``lob``, year and measure, and one column per month."""
    date_parts = year_and_month("year_month")
    monthly_measures = build_monthly_measures(
        read_table(spark, data_dir, "revenue_measures")
    ).select(
        "lob",
        date_parts["year"].alias("year"),
        F.get(F.lit(MONTH_HEADINGS), date_parts["month"] - 1).alias("month"),
        *MEASURES,
    )
    pivoted = transpose(monthly_measures, ["lob", "year"], "month", MONTH_HEADINGS)
    return pivoted.select(
        "lob",
        "year",
        measure_name("column_name"),
        *MONTH_HEADINGS,
        row_mean(MONTH_HEADINGS).alias("monthly_mean"),
    )
