"""Ingestion of JSON messages from a publish-subscribe feed."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.json import json_integer, with_json_fields
from tallyforge.sources.outputs import JobOutput
from tallyforge.streaming.runner import append_to_table

MESSAGE_SCHEMA = "event_id bigint, topic string, sent_at timestamp_ntz, payload string"
SUBSCRIPTION = "hello/#"


def topic_matches(subscription: str) -> Column:
    """Check whether ``topic`` matches a subscription, where '+' matches one level and '#' all remaining levels."""
    wildcards = {"+": "[^/]*", "#": ".*"}
    level_patterns = (
        wildcards.get(level) or re.escape(level) for level in subscription.split("/")
    )
    return F.col("topic").rlike(rf"(?s)\A{'/'.join(level_patterns)}\z")


def ingest_messages(
    messages: DataFrame,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    interval: str | None = None,
) -> DataFrame:
    """Append messages matching the subscription to the ``messages`` table, with the integer payload field ``k``.

    Messages whose ``payload`` is not a JSON object are dropped.
    """
    parsed = with_json_fields(
        messages.filter(topic_matches(subscription)), "payload", "k variant"
    )
    output = JobOutput(messages.sparkSession, "ingest_messages", output_dir)
    return append_to_table(
        parsed.withColumn("k", json_integer("k")), output, "messages", interval
    )


def follow_message_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    subscription: str = SUBSCRIPTION,
    interval: str | None = None,
) -> DataFrame:
    """Ingest valid messages from the Parquet files that a broker bridge writes to ``data_dir``."""
    return ingest_messages(
        spark.readStream.schema(MESSAGE_SCHEMA).parquet(data_dir),
        output_dir,
        subscription,
        interval,
    )
