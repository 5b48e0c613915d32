"""Shared reader and column definitions for the home equity loan dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numeric import finite_or_null
from tallyforge.operators.reshape import map_columns
from tallyforge.sources.tables import read_table

NUMERIC_COLUMNS = [
    "loan_amount",
    "mortdue",
    "home_value",
    "yoj",
    "derog",
    "delinq",
    "clage",
    "ninq",
    "clno",
    "debtinc",
]
CATEGORICAL_COLUMNS = ["reason", "job"]


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans table, replacing NaN and infinite values with null."""
    return map_columns(
        read_table(spark, data_dir, "loans"), NUMERIC_COLUMNS, finite_or_null
    )


def is_settled() -> Column:
    """Return a predicate for loans with a known outcome: ``bad`` is 1 (defaulted) or 0 (repaid)."""
    return F.col("bad").isin(0, 1)
