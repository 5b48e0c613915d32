"""Ingestion of the firm directory from statistics service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.reshape import drop_columns_by_prefix, sanitize_column_names
from tallyforge.sources.files import read_json_matrices
from tallyforge.sources.outputs import JobOutput

# The service returns every value as a string, so these columns must be cast to numeric types.
NUMERIC_COLUMNS = {"firm_id": "bigint", "geo_id": "int", "firm_balance": "double"}
ANNOTATION_PREFIX = "flag_"


def ingest_firm_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of JSON matrices with header rows into one typed table, dropping annotation columns.

    Writes the table as CSV to ``firms``.
    """
    firms = drop_columns_by_prefix(
        sanitize_column_names(read_json_matrices(spark, data_dir)), ANNOTATION_PREFIX
    )
    firms = firms.withColumns(
        {
            name: F.col(name).try_cast(data_type)
            for name, data_type in NUMERIC_COLUMNS.items()
        }
    )
    JobOutput(spark, "ingest_firm_responses", output_dir).csv("firms", firms)
    return firms
