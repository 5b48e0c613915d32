"""Parsers for numbers, dates and durations in scraped text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import as_column
from tallyforge.functions.numeric import row_sum
from tallyforge.functions.strings import extract_first_match, case_when

NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Multipliers for the suffixes of abbreviated numbers.
UNIT_SUFFIXES = {"k": 1_000, "M": 1_000_000}

# Two-digit years at or above this value are parsed as 19xx.
CENTURY_PIVOT = 69


def full_match_or_null(text: Column | str, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_unsigned_number(text: Column | str) -> Column:
    """Parse digits with an optional fractional part. Anything else (sign, exponent, whitespace) yields null."""
    return full_match_or_null(text, NUMBER_PATTERN).try_cast("double")


def parse_unsigned_integer(text: Column | str) -> Column:
    return full_match_or_null(text, "[0-9]+").try_cast("bigint")


def parse_abbreviated_number(text: Column | str) -> Column:
    """Parse a number such as ``921``, ``64.9k`` or ``3.2M`` into an integer, rounding half up."""
    text = as_column(text)
    number = extract_first_match(
        text, rf"\A({NUMBER_PATTERN})[{''.join(UNIT_SUFFIXES)}]?\z"
    ).try_cast("decimal(30,11)")
    factor = case_when(
        ((text.endswith(suffix), factor) for suffix, factor in UNIT_SUFFIXES.items()), 1
    )
    return F.round(number * factor.cast("decimal(7,0)")).try_cast("bigint")


def parse_compact_date(text: Column | str) -> Column:
    """Parse a date such as ``24May21`` (case-insensitive). Return null for malformed or nonexistent dates."""
    date_str = full_match_or_null(text, "[0-9]{2}[A-Za-z]{3}[0-9]{2}")
    century = F.when(date_str.substr(6, 2) >= str(CENTURY_PIVOT), "19").otherwise("20")
    return F.try_to_date(F.overlay(date_str, century, 6, 0), "ddMMMyyyy")


def parse_duration_years(text: Column | str) -> Column:
    """Parse a duration such as ``7yrs 3mths`` into years. A missing part is 0; return null if both are missing."""
    years, months = (
        extract_first_match(text, f"(?<![0-9])([0-9]+){unit}").try_cast("double")
        for unit in ("yr", "mth")
    )
    return F.when(years.isNotNull() | months.isNotNull(), row_sum([years, months / 12]))


def parse_decimal_hours(text: Column | str) -> Column:
    """Parse a time such as ``12:15`` or ``8:5`` into decimal hours, or null if invalid. ``24:00`` means end of day."""
    time_str = full_match_or_null(
        F.trim(text), "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]|24:0?0"
    )
    hours, minutes = (
        F.substring_index(time_str, ":", side).cast("int") for side in (1, -1)
    )
    return hours + minutes / 60
