"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.stores import UpsertTable


def run_stream(
    writer: DataStreamWriter, output: JobOutput, interval: str | None
) -> None:
    """Process the available data and return, or keep running if given a trigger ``interval`` such as "10 seconds".

    Offsets and state are checkpointed in the output directory, so a later run with the same directory resumes.
    """
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", output.path("checkpoint")).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    df: DataFrame, output: JobOutput, table_name: str, interval: str | None
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    run_stream(
        df.writeStream.format("parquet").option("path", output.path(table_name)),
        output,
        interval,
    )
    return df.sparkSession.read.schema(df.schema).parquet(output.path(table_name))


def upsert_to_table(
    aggregates: DataFrame,
    key_cols: list[str],
    partition_col: str,
    output: JobOutput,
    table_name: str,
    interval: str | None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table after each micro-batch, and return the table."""
    table = UpsertTable(
        aggregates.sparkSession,
        output.path(table_name),
        aggregates.schema,
        key_cols,
        partition_col,
    )
    run_stream(
        aggregates.writeStream.outputMode("update").foreachBatch(table.merge),
        output,
        interval,
    )
    return table.read().drop(partition_col)
