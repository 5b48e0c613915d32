"""Date and time expressions for timestamps without a time zone (TIMESTAMP_NTZ)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Meteorological seasons by month number.
SEASONS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
}

# Days from the epoch (Thursday 1970-01-01) to the first week-ending date. Grains are named after the week's last day.
WEEK_END_OFFSETS = {"week_mon": 4, "week_sun": 3}


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds between two timestamps.

    Avoids ``timestampdiff``, which would apply the session time zone's daylight saving rules.
    """
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(moment: Column | str) -> Column:
    return (elapsed_seconds(_epoch(), moment) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_micros(micros: Column | str) -> Column:
    return F.timestamp_add("MICROSECOND", as_column(micros), _epoch())


def epoch_minute(moment: Column | str) -> Column:
    return (
        F.unix_date(to_calendar_date(moment)).cast("bigint") * 24 + F.hour(moment)
    ) * 60 + F.minute(moment)


def from_epoch_minute(minute: Column | str) -> Column:
    return F.timestamp_add("MINUTE", as_column(minute), _epoch())


def to_calendar_date(moment: Column | str) -> Column:
    return as_column(moment).cast("date")


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days from ``start`` to ``end``, inclusive."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start)) + 1


def period_index(moment: Column | str, grain: str) -> Column:
    """Map a timestamp to a sequential period index at the given grain (day, week_mon, week_sun or month)."""
    if grain == "month":
        return (F.year(moment) - 1970) * 12 + F.month(moment) - 1
    epoch_day = F.unix_date(to_calendar_date(moment))
    return (
        epoch_day
        if grain == "day"
        else F.ceil((epoch_day - WEEK_END_OFFSETS[grain]) / 7).cast("int")
    )


def period_end(number: Column | str, grain: str) -> Column:
    """Return the last date of the period whose ``period_index`` is ``number``."""
    number = as_column(number)
    if grain == "month":
        return F.last_day(F.add_months(to_calendar_date(_epoch()), number))
    return F.date_from_unix_date(
        number if grain == "day" else number * 7 + WEEK_END_OFFSETS[grain]
    )


def in_season(moment: Column | str, season: str) -> Column:
    return F.month(moment).isin(*SEASONS[season])


def is_weekend(moment: Column | str) -> Column:
    return F.weekday(moment) >= 5


def decimal_hour(moment: Column | str) -> Column:
    """Return the time of day in decimal hours, ignoring seconds."""
    return F.hour(moment) + F.minute(moment) / 60


def quarters_since(moment: Column | str, year: int) -> Column:
    """Return the zero-based calendar quarter offset from Q1 of ``year``."""
    return (F.year(moment) - year) * 4 + F.quarter(moment) - 1


def age_in_years(moment: Column | str, as_of_year: int) -> Column:
    return as_of_year - F.year(moment)


def year_and_month(year_month: Column | str) -> Mapping[str, Column]:
    """Split a YYYYMM number into year and month columns."""
    return {
        "year": F.floor(as_column(year_month) / 100).cast("int"),
        "month": F.pmod(year_month, F.lit(100)),
    }
