"""Operators for processing many short time series in parallel.

The input must already be aggregated to one row per key and period. Series length is then bounded by the number
of periods, regardless of the raw row count, and Spark distributes the series across the cluster.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.functions.aggregates import has_multiple_values
from tallyforge.functions.numeric import safe_divide
from tallyforge.kernels.timeseries import Z_SCORE_95
from tallyforge.runtime import partition_by

Series = Mapping[str, np.ndarray]


def apply_per_series(
    df: DataFrame,
    key: str,
    period_col: str,
    func: Callable[[Series], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each key's columns, sorted by period, and return its output rows prefixed with the key.

    Numeric nulls are passed in as NaN, and NaN results are converted to null.
    """
    output_schema = StructType([df.schema[key], *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_series(series: pa.Table) -> pa.Table:
        series = series.sort_by(period_col)
        records = list(
            func({name: series[name].to_numpy() for name in series.column_names})
        )
        if not records:
            return arrow_schema.empty_table()
        columns = [[series[key][0].as_py()] * len(records), *zip(*records)]
        arrays = [
            pa.array(values, field.type, from_pandas=True)
            for values, field in zip(columns, arrow_schema)
        ]
        return pa.table(arrays, schema=arrow_schema)

    return (
        partition_by(df, key).groupBy(key).applyInArrow(process_series, output_schema)
    )


def decompose(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    season_length: int,
) -> DataFrame:
    """Add the ``trend``, ``seasonal`` and ``remainder`` of a classical additive decomposition.

    Series shorter than two seasons are dropped.
    """
    series_window = Window.partitionBy(*keys)
    half_season = season_length // 2
    ordered_window = series_window.orderBy(period_col)
    endpoint_sum = F.lag(value_col, half_season).over(ordered_window) + F.lead(
        value_col, half_season
    ).over(ordered_window)
    # For an even season length, the centred moving average spans one extra value and half-weights both endpoints.
    trend = (
        F.sum(value_col).over(ordered_window.rowsBetween(-half_season, half_season))
        - endpoint_sum * (0.0 if season_length % 2 else 0.5)
    ) / season_length
    with_trend = df.withColumns(
        {
            "trend": trend,
            "_position": F.row_number().over(ordered_window),
            "_length": F.count("*").over(series_window),
        }
    ).where(F.col("_length") >= 2 * season_length)
    phase_window = Window.partitionBy(*keys, F.col("_position") % season_length)
    with_seasonal = with_trend.withColumn(
        "_swing", F.avg(F.col(value_col) - F.col("trend")).over(phase_window)
    )
    seasonal_mean = F.avg(
        F.when(F.col("_position") <= season_length, F.col("_swing"))
    ).over(series_window)
    return with_seasonal.withColumn("seasonal", F.col("_swing") - seasonal_mean).select(
        *df.columns,
        "trend",
        "seasonal",
        (F.col(value_col) - F.col("trend") - F.col("seasonal")).alias("remainder"),
    )


def first_order_forecast(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    steps: int,
    min_pairs: int,
) -> DataFrame:
    """Forecast each series with an AR(1) model fitted by least squares. Series must have no missing periods.

    Returns ``step``, its period, ``forecast`` and ``margin``, the half-width of the 95% prediction interval.
    """
    lagged = df.withColumn(
        "_before", F.lag(value_col).over(Window.partitionBy(*keys).orderBy(period_col))
    )
    slope = F.regr_slope(value_col, "_before")
    residual_ss = F.greatest(
        F.regr_syy(value_col, "_before") - slope * F.regr_sxy(value_col, "_before"),
        F.lit(0.0),
    )
    models = (
        lagged.dropna(subset="_before")
        .groupBy(*keys)
        .agg(
            slope.alias("slope"),
            F.regr_intercept(value_col, "_before").alias("intercept"),
            safe_divide(residual_ss, F.count("*") - 2).alias("variance"),
            F.max(period_col).alias("last_period"),
            F.max_by(value_col, period_col).alias("last_value"),
            ((F.count("*") >= min_pairs) & has_multiple_values("_before")).alias(
                "is_usable"
            ),
        )
    )
    horizons = models.where("is_usable").withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(steps)))
    )
    step_range, slope = F.sequence(F.lit(1), "step"), F.col("slope")
    forecast = F.aggregate(
        step_range, F.col("last_value"), lambda acc, _: F.col("intercept") + slope * acc
    )
    variance = F.aggregate(
        step_range, F.lit(0.0), lambda acc, _: F.col("variance") + slope * slope * acc
    )
    return horizons.select(
        *keys,
        "step",
        (F.col("last_period") + F.col("step")).alias(period_col),
        forecast.alias("forecast"),
        (Z_SCORE_95 * F.sqrt(variance)).alias("margin"),
    )
