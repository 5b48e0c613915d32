"""Read-only path lookups on any file system that Spark is configured for."""

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories that match a glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in statuses or ()]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(glob_paths(spark, path))
