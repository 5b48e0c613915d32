"""JDBC reads and writes for relational databases. Credentials are supplied by the caller."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class KeyRange:
    """Partitioning for a parallel JDBC read: ``parts`` equal strides over a numeric or date column.

    The bounds only determine the stride; rows outside them go to the first and last partitions.
    """

    column: str
    lower: int | str
    upper: int | str
    parts: int


@dataclass(frozen=True)
class Database:
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    rows_per_trip: int = 10_000

    def query_options(self, query: str, key_range: KeyRange) -> dict[str, str]:
        """Build options for a partitioned JDBC read; the database runs the query and Spark pushes down filters."""
        return {
            **self.properties,
            "url": self.url,
            "dbtable": f"({query.strip().rstrip(';')}) source",
            "fetchsize": str(self.rows_per_trip),
            "partitionColumn": key_range.column,
            "lowerBound": str(key_range.lower),
            "upperBound": str(key_range.upper),
            "numPartitions": str(key_range.parts),
        }

    def read_query(
        self, spark: SparkSession, query: str, key_range: KeyRange
    ) -> DataFrame:
        return (
            spark.read.format("jdbc")
            .options(**self.query_options(query, key_range))
            .load()
        )

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Overwrite ``table`` with the contents of ``df``."""
        properties = {**self.properties, "batchsize": str(self.rows_per_trip)}
        df.write.jdbc(self.url, table, mode="overwrite", properties=properties)
