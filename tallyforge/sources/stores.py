"""Append, overwrite and upsert support for plain Parquet tables, without data loss on interrupted writes."""

import hashlib
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.runtime import materialize
from tallyforge.sources.paths import exists, glob_paths


class LoadPartitionedTable:
    """A catalog table with an explicit schema, partitioned by ``load_id`` so each load adds its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._columns = StructType.fromDDL(schema).names
        table_prefix = re.sub(r"\W", "_", path.rsplit("/", 1)[-1])
        self.name = f"{table_prefix}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
        location = path.replace("'", r"\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}, load_id string) "
            f"USING parquet PARTITIONED BY (load_id) LOCATION '{location}'"
        )
        if glob_paths(spark, f"{path}/load_id=*"):
            spark.catalog.recoverPartitions(self.name)

    def insert(self, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` to the ``load_id`` partition and read that partition back."""
        df.select(*self._columns, F.lit(load_id)).write.insertInto(self.name)
        return (
            self._spark.table(self.name)
            .filter(F.col("load_id") == load_id)
            .drop("load_id")
        )


class VersionedTable:
    """A table that can be safely overwritten by a query that reads from it.

    Each write goes to a new ``version-N`` subdirectory, and reads use the latest version with a ``_SUCCESS``
    marker. Old versions are not cleaned up automatically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if the table has not been written yet."""
        markers = glob_paths(self._spark, f"{self.path}/version-*/_SUCCESS")
        return max(
            (
                int(re.search(r"version-(\d+)/_SUCCESS$", marker)[1])
                for marker in markers
            ),
            default=0,
        )

    def read(self) -> DataFrame:
        return self._spark.read.parquet(f"{self.path}/version-{self.version}")

    def replace(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/version-{self.version + 1}")


class UpsertTable:
    """A partitioned table for streaming upserts, with one current row per key.

    ``partition_col`` must depend only on the key. A merge reads and rewrites only the affected partitions. It
    stages them first to make retries idempotent: a batch replayed after a failure republishes the staged rows
    instead of merging with a partially written table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_col: str,
    ):
        self._spark = spark
        self.path = path
        self._staging = f"{path}_staging"
        self._schema = schema
        self._key = list(key)
        self._partition = partition_col

    def read(self) -> DataFrame:
        paths = [self.path] if exists(self._spark, self.path) else []
        return self._spark.read.schema(self._schema).parquet(*paths)

    def merge(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert ``changes`` into the table. Can be used as a ``foreachBatch`` callback."""
        # Even a replayed batch must be fully evaluated, or the streaming aggregation will not commit its state.
        materialized = materialize(changes)
        self.merge_computed(lambda: materialized, batch_id)

    def merge_computed(
        self, compute_changes: Callable[[], DataFrame], batch_id: int
    ) -> None:
        """Upsert changes derived from this table, computing them only before the batch has modified it."""
        staged_path = f"{self._staging}/batch={batch_id}"
        if not (
            exists(self._spark, staged_path)
            and exists(self._spark, f"{self._staging}/_SUCCESS")
        ):
            self._stage(compute_changes(), batch_id)
        if exists(self._spark, staged_path):
            staged = (
                self._spark.read.schema(self._schema)
                .parquet(staged_path)
                .hint("rebalance", self._partition)
            )
            writer = staged.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy(self._partition).parquet(self.path)

    def touched_by(self, changes: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions affected by ``changes``, pruning all other partitions."""
        partition = F.col(self._partition)
        values = {value for (value,) in changes.select(partition).distinct().collect()}
        return self.read().filter(
            partition.isin(values - {None})
            | (partition.isNull() & F.lit(None in values))
        )

    def _stage(self, changes: DataFrame, batch_id: int) -> None:
        merged = changes
        if exists(self._spark, self.path):
            merged = (
                self.touched_by(changes)
                .join(changes, self._key, "left_anti")
                .unionByName(changes)
            )
        writer = merged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy("batch").parquet(
            self._staging
        )
