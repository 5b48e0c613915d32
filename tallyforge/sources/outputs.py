"""Writers for job outputs: tables, reports and models."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tallyforge.runtime import run_concurrently, get_checkpoint_dir
from tallyforge.sources.files import write_csv

log = logging.getLogger(__name__)


class JobOutput:
    """Writer that stores each of a job's named outputs in its own subdirectory.

    Rerunning with the same ``output_dir`` overwrites each output. If it is omitted, the run writes to a new
    directory on shared storage.
    """

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self._spark = spark
        self.folder = (
            output_dir
            or f"{get_checkpoint_dir(spark)}/outputs/{job}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back so downstream steps do not recompute it."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return (
            self._spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def csv(self, name: str, df: DataFrame, **options) -> None:
        """Write CSV files with a header, for spreadsheets and human-readable reports."""
        write_csv(df, self.path(name), mode="overwrite", **options)

    def reports(self, **reports: DataFrame) -> None:
        """Write small CSV reports concurrently, rebalancing each to minimise the number of files."""
        run_concurrently(
            self._spark,
            lambda name: self.csv(name, reports[name].hint("rebalance")),
            reports,
        )

    def model(self, name: str, model: MLWritable) -> str:
        """Save a fitted model and return the path to load it from."""
        model.write().overwrite().save(self.path(name))
        return self.path(name)
