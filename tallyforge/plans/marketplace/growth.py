"""Marketplace growth metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.calendar import to_calendar_date
from tallyforge.sources.tables import read_table


def company_registration_curve(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2020-01-01",
    last_day: str = "2023-03-05",
) -> DataFrame:
    """Return daily registrations, deletions and running totals for the period, including days with no events."""
    start = to_calendar_date(F.lit(first_day))
    end = to_calendar_date(F.lit(last_day))
    events = read_table(spark, data_dir, "companies").selectExpr(
        "stack(2, date(registered_at), 1, 0, date(deleted_at), 0, 1) AS (calendar_day, registrations, deletions)"
    )
    date_spine = spark.range(1).select(
        F.explode(F.sequence(start, end)), F.lit(0), F.lit(0)
    )
    daily = (
        events.filter(F.col("calendar_day").between(start, end))
        .union(date_spine)
        .groupBy("calendar_day")
    )
    daily = daily.agg(
        F.sum("registrations").alias("registrations"),
        F.sum("deletions").alias("deletions"),
    )
    # An unpartitioned window is safe here: the input has one row per day, regardless of the number of companies.
    window = Window.orderBy("calendar_day")
    totals = daily.withColumns(
        {
            f"total_{name}": F.sum(name).over(window)
            for name in ("registrations", "deletions")
        }
    )
    return totals.withColumn(
        "net_companies", F.col("total_registrations") - F.col("total_deletions")
    )
