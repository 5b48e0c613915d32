"""Incremental aggregation of a packet stream into network flows.

A late packet can merge two flows or shift every later active-timeout boundary in its conversation, so exact results
need more than a summary of each open flow, and a busy conversation's packets would not fit in one state record.
State is therefore stored as a log of packet timestamps on shared storage. Each micro-batch recomputes, in parallel,
only the flows that its packets can affect. The log and flow table are partitioned by hour and conversation hash bucket,
so a batch lists and reads only recent hours, and a late packet triggers reads of older ones only in its own bucket.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.calendar import MICROS_PER_MINUTE, from_epoch_micros
from tallyforge.functions.numeric import floor_divide
from tallyforge.operators.flows import (
    CONVERSATION,
    Timeouts,
    assign_flows,
    conversation_packets,
)
from tallyforge.operators.joins import skew_safe_join
from tallyforge.runtime import materialize
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.paths import exists, glob_paths
from tallyforge.sources.stores import UpsertTable
from tallyforge.sources.tables import stream_table
from tallyforge.streaming.runner import run_stream

MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Part of the on-disk partition layout: a job cannot be resumed with a different bucket count.
NUM_BUCKETS = 8

_ENDPOINT_TYPE = "struct<ip: string, port: int>"
FLOW_SCHEMA = f"""
    conversation_hash bigint, conversation struct<capture: string, ip_protocol: int, low: {_ENDPOINT_TYPE}, high: {_ENDPOINT_TYPE}>,
    flow_id bigint, first_micros bigint, last_micros bigint, packet_count bigint, byte_count bigint,
    src2dst_packets bigint, is_current boolean, slot bigint"""


def _bucket() -> Column:
    return F.pmod("conversation_hash", F.lit(NUM_BUCKETS))


def _partition_id(micros: Column | str) -> Column:
    """Encode the epoch hour and the conversation bucket as a single partition ID, ``slot``."""
    return (floor_divide(micros, MICROS_PER_HOUR) * NUM_BUCKETS + _bucket()).alias(
        "slot"
    )


def _read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    start_hour_by_bucket: Mapping[int, int],
) -> DataFrame:
    """Read each given bucket from its start hour onward, without listing files in other partitions."""

    def should_read_partition(partition_dir: str) -> bool:
        hour, bucket = divmod(int(partition_dir.rpartition("=")[2]), NUM_BUCKETS)
        return bucket in start_hour_by_bucket and hour >= start_hour_by_bucket[bucket]

    partition_dirs = list(
        filter(should_read_partition, glob_paths(spark, f"{path}/slot=*"))
    )
    reader = spark.read.schema(schema)
    return (
        reader.option("basePath", path).parquet(*partition_dirs)
        if partition_dirs
        else reader.parquet()
    )


def _aggregate_flows(packets: DataFrame, timeouts: Timeouts) -> DataFrame:
    return (
        assign_flows(packets, timeouts)
        .groupBy(*CONVERSATION, F.col("flow.packet_id").alias("flow_id"))
        .agg(
            F.min("micros").alias("first_micros"),
            F.max("micros").alias("last_micros"),
            F.count("*").alias("packet_count"),
            F.sum("frame_bytes").alias("byte_count"),
            F.count_if("is_forward").alias("src2dst_packets"),
            F.lit(True).alias("is_current"),
            _partition_id(F.min("micros")),
        )
    )


def _compute_flow_updates(
    new_packets: DataFrame, log_path: str, flows_path: str, timeouts: Timeouts
) -> DataFrame:
    """Return the flows created or changed by the new packets, plus superseded flows with ``is_current`` false."""
    earliest_times = materialize(
        new_packets.groupBy(*CONVERSATION).agg(F.min("micros").alias("since"))
    )
    lookback_start = F.min("since") - timeouts.idle - timeouts.active
    start_hour_by_bucket = dict(
        earliest_times.groupBy(_bucket())
        .agg(floor_divide(lookback_start, MICROS_PER_HOUR))
        .collect()
    )
    packet_log = _read_partitions(
        new_packets.sparkSession, log_path, new_packets.schema, start_hour_by_bucket
    )
    recent_flows = _read_partitions(
        new_packets.sparkSession, flows_path, FLOW_SCHEMA, start_hour_by_bucket
    ).join(earliest_times, CONVERSATION)
    stale_flows = materialize(
        recent_flows.filter(F.col("last_micros") > F.col("since") - timeouts.idle).drop(
            "since"
        )
    )
    recompute_starts = earliest_times.union(
        stale_flows.select(*CONVERSATION, "first_micros")
    ).groupBy(*CONVERSATION)
    packets = skew_safe_join(
        packet_log, recompute_starts.agg(F.min("since").alias("restart")), CONVERSATION
    )
    packets = materialize(
        packets.filter(F.col("micros") >= F.col("restart")).select(*new_packets.columns)
    )
    recomputed_flows = materialize(_aggregate_flows(packets, timeouts))
    return recomputed_flows.unionByName(
        stale_flows.join(recomputed_flows, "flow_id", "left_anti").withColumn(
            "is_current", F.lit(False)
        )
    )


def stream_flow_meter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    idle_seconds: float = Timeouts.idle_seconds,
    active_seconds: float = Timeouts.active_seconds,
) -> DataFrame:
    """Maintain an exact ``flows`` table over all packets so far, including open flows and arbitrarily late packets."""
    output = JobOutput(spark, "stream_flow_meter", output_dir)
    timeouts = Timeouts(idle_seconds, active_seconds)
    table = UpsertTable(spark, output.path("flows"), FLOW_SCHEMA, ["flow_id"], "slot")

    def log_packets_and_compute_updates(batch: DataFrame, batch_id: int) -> DataFrame:
        new_packets = materialize(batch)
        log_path = output.path("packet_log")
        log_entries = new_packets.withColumns(
            {"slot": _partition_id("micros"), "batch": F.lit(batch_id)}
        ).hint("rebalance", "slot")
        writer = log_entries.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("slot", "batch").parquet(log_path)
        if not exists(spark, table.path):
            return _aggregate_flows(new_packets, timeouts)
        return _compute_flow_updates(new_packets, log_path, table.path, timeouts)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge_computed(
            partial(log_packets_and_compute_updates, batch, batch_id), batch_id
        )

    run_stream(
        conversation_packets(
            stream_table(spark, data_dir, "packets")
        ).writeStream.foreachBatch(upsert_batch),
        output,
        interval,
    )
    return (
        table.read()
        .filter("is_current")
        .select(
            "flow_id",
            from_epoch_micros("first_micros").alias("first_at"),
            from_epoch_micros("last_micros").alias("last_at"),
            "packet_count",
            "byte_count",
            "src2dst_packets",
        )
    )
