"""Column expressions that return null instead of raising on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing expressions through unchanged."""
    return F.col(value) if isinstance(value, str) else value
