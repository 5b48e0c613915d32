"""Top-k queries. Each task keeps only its local top k rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order, with a 1-based rank in ``place``."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit on the map side, so a hot key shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
