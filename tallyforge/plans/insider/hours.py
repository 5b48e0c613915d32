"""Cleaning of weekly timesheets, which hold a time range like ``08:05-17:30`` per user and day of the week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numeric import any_not_null, count_true, row_sum
from tallyforge.functions.parsing import parse_decimal_hours
from tallyforge.functions.strings import piece
from tallyforge.sources.files import read_csv
from tallyforge.sources.outputs import JobOutput

WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]
WEEKEND = WEEKDAYS[5:]
SHEET_SCHEMA = ", ".join(f"{name} string" for name in ["user_name", *WEEKDAYS])


def clean_weekly_hours(
    timesheet: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Compute each user's days present, earliest start, latest end and total hours. Writes ``weekly_hours``.

    Times are in decimal hours. An unparseable value still counts as a day present, but adds no hours.
    """
    starts, ends = (
        [parse_decimal_hours(piece(day, "-", index)) for day in WEEKDAYS]
        for index in (0, 1)
    )
    summary = timesheet.select(
        "user_name",
        count_true(map(F.isnotnull, WEEKDAYS)).alias("days_present"),
        F.least(*starts).alias("earliest_start"),
        F.greatest(*ends).alias("latest_end"),
        row_sum(end - start for start, end in zip(starts, ends)).alias("weekly_hours"),
        any_not_null(WEEKEND).cast("int").alias("on_weekends"),
    )
    return JobOutput(timesheet.sparkSession, "tidy_weekly_hours", output_dir).table(
        "weekly_hours", summary
    )


def tidy_hours_file(
    spark: SparkSession, sheet_path: str, output_dir: str | None = None
) -> DataFrame:
    """Clean a weekly timesheet CSV whose header is ``user_name`` followed by ``monday`` to ``sunday``."""
    return clean_weekly_hours(
        read_csv(spark, sheet_path, SHEET_SCHEMA, enforceSchema=False), output_dir
    )
