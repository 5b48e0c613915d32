"""Gap filling for calendar rollups, so that periods with no data still appear."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_empty_periods(
    totals: DataFrame, keys: Sequence[str], period: str, only: Column | None = None
) -> DataFrame:
    """Add zero-filled rows for the missing period numbers between each key's first and last period.

    ``totals`` has one row per key and period, so the number of calendar periods bounds the rows per key. If ``only``
    is given, only keys that satisfy this condition are filled.
    """
    next_period = F.lead(period).over(Window.partitionBy(*keys).orderBy(period))
    fill_end = F.coalesce(
        (next_period if only is None else F.when(only, next_period)) - 1, period
    )
    exploded = totals.withColumn("_reach", fill_end).withColumn(
        "_period", F.explode(F.sequence(period, "_reach"))
    )
    measures = [name for name in totals.columns if name not in (*keys, period)]
    values = {
        name: F.when(F.col("_period") == F.col(period), F.col(name)).otherwise(0)
        for name in measures
    }
    return exploded.withColumns({**values, period: F.col("_period")}).select(
        *totals.columns
    )
