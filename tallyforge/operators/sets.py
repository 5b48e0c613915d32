"""Set operations on DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.reshape import union_with_label


def count_occurrences_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row of either input with its ``left_rows`` and ``right_rows`` counts, in one shuffle.

    The result is the set union. Filter on the counts to get the intersection or either difference.
    """
    combined = union_with_label("_is_left", {True: left, False: right})
    is_left = F.col("_is_left")
    return combined.groupBy(*left.columns).agg(
        F.count_if(is_left).alias("left_rows"), F.count_if(~is_left).alias("right_rows")
    )


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames contain the same rows, including duplicates and ignoring order."""
    return (
        count_occurrences_by_side(left, right)
        .filter(F.col("left_rows") != F.col("right_rows"))
        .isEmpty()
    )
