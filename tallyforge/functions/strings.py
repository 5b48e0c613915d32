"""Column expressions for cleaning and recoding strings."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions import as_column


def remove_substrings(text: Column | str, *substrings: str) -> Column:
    """Remove all occurrences of each literal substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring), F.lit(""))
    return as_column(text)


def strip_characters(
    text: Column | str, leading: str = "", trailing: str = ""
) -> Column:
    """Strip characters from each end. ``leading`` and ``trailing`` are character sets, not a prefix and suffix."""
    return F.rtrim(F.ltrim(text, F.lit(leading)), F.lit(trailing))


def extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def piece(text: Column | str, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at zero-based ``index``, or null if out of range."""
    return F.get(F.split(text, re.escape(separator)), index)


def split_distinct(text: Column | str, separator: str) -> Column:
    """Split a delimited string into distinct, trimmed, non-empty items."""
    items = F.transform(F.split(text, re.escape(separator)), lambda item: F.trim(item))
    return F.array_distinct(F.array_remove(items, ""))


def title_case(text: Column | str) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""
    words = F.split(text, " ")
    title_words = F.transform(
        words,
        lambda word: F.concat(
            F.upper(word.substr(1, 1)), F.lower(F.substr(word, F.lit(2)))
        ),
    )
    return F.array_join(title_words, " ")


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, evaluated in order."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def recode(
    value: Column | str, labels: Mapping[str, Sequence], default: object = None
) -> Column:
    """Map a value to the first label whose list contains it."""
    return case_when(
        ((as_column(value).isin(*values), label) for label, values in labels.items()),
        default,
    )


def recode_by_prefix(
    text: Column | str, labels: Mapping[str, str], default: object = None
) -> Column:
    """Map text to the label of the first matching prefix."""
    return case_when(
        (
            (as_column(text).startswith(prefix), label)
            for prefix, label in labels.items()
        ),
        default,
    )


def format_yes_no(flag: Column | str) -> Column:
    return F.when(as_column(flag), "Yes").otherwise("No")


def url_section(url: Column | str) -> Column:
    """Return the URL's first path segment in lowercase, or an empty string if it has no scheme or no path."""
    return F.coalesce(F.lower(piece(piece(url, "//", 1), "/", 1)), F.lit(""))
