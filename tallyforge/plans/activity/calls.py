"""Metrics for repeat calls, which usually indicate an unresolved issue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.calendar import to_calendar_date
from tallyforge.operators.joins import skew_safe_join
from tallyforge.operators.ordered import OrderedRows
from tallyforge.runtime import materialize
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

# Maps each follow-up count column to its offset in days.
FOLLOW_UP_DAYS = {"next_day_calls": 1, "second_day_calls": 2}

# Calls of this type get null follow-up counts, but are still included in the counts of other calls.
FAILED_CALL = "error"


def count_redials(events: DataFrame) -> DataFrame:
    """For each call, count the caller's later calls that day and their calls on each of the next two days."""
    calls = events.dropna(subset=["user_id", "ts"]).select(
        "user_id",
        to_calendar_date("ts").alias("call_day"),
        "ts",
        "event_id",
        F.isnull("event_type").alias("is_untyped"),
        "event_type",
        F.monotonically_increasing_id().alias("copy"),
    )
    # Materialize to make the generated ids stable. They break ties, so even duplicate calls can span partitions.
    calls = materialize(calls)
    keys = ["user_id", "call_day"]
    numbered = (
        OrderedRows.of(calls, keys, calls.columns[2:]).numbered("call_number").rows
    )

    window = Window.partitionBy("user_id").orderBy(F.unix_date("call_day"))
    daily_counts = (
        calls.groupBy(*keys)
        .count()
        .withColumns(
            {
                name: F.sum("count").over(window.rangeBetween(offset, offset))
                for name, offset in FOLLOW_UP_DAYS.items()
            }
        )
    )
    is_successful = ~F.col("event_type").eqNullSafe(FAILED_CALL)
    return skew_safe_join(numbered, daily_counts.fillna(0), keys).select(
        *keys,
        (F.col("count") - F.col("call_number")).alias("later_same_day"),
        "event_id",
        *(F.when(is_successful, F.col(name)).alias(name) for name in FOLLOW_UP_DAYS),
    )


def redial_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each caller's repeat calls on the same day and each of the next two. Writes ``call_log`` as CSV."""
    redial_counts = materialize(count_redials(read_table(spark, data_dir, "events")))
    JobOutput(spark, "redial_counters", output_dir).csv("call_log", redial_counts)
    return redial_counts
