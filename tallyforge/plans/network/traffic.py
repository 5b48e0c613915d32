"""Network traffic analysis by host, protocol and time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.calendar import epoch_minute, from_epoch_minute
from tallyforge.operators.graphs import node_degrees
from tallyforge.operators.joins import skew_safe_join
from tallyforge.operators.signals import detect_onsets
from tallyforge.runtime import materialize
from tallyforge.sources.tables import read_table

INTERNAL_PREFIX = "10."
FLAGGED_PROTOCOLS = ("TCP", "HTTP", "DNS", "SMB2")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%. Sketches stay sparse at low
# cardinality, so the many hosts with few peers need only a few bytes each.
SKETCH_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000


def traffic_by_minute_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packet and byte counts by minute and protocol, with per-minute and per-protocol totals."""
    packets = read_table(spark, data_dir, "packets").fillna({"protocol": "unknown"})
    traffic = packets.groupBy(epoch_minute("captured_at").alias("minute"), "protocol")
    traffic = traffic.agg(
        F.count("*").alias("packet_count"), F.sum("frame_bytes").alias("byte_count")
    )
    # Window partitions stay small because the input is already aggregated to one row per minute and protocol.
    minute_window = Window.partitionBy("minute")
    protocol_window = Window.partitionBy("protocol")
    return traffic.select(
        from_epoch_minute("minute").alias("minute_start"),
        "protocol",
        "packet_count",
        "byte_count",
        F.sum("packet_count").over(minute_window).alias("minute_packets"),
        F.sum("byte_count").over(minute_window).alias("minute_bytes"),
        F.sum("packet_count").over(protocol_window).alias("protocol_packets"),
    )


def internal_host_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an undirected edge list of traffic from internal addresses, with volumes, degrees and protocol flags."""
    is_internal = F.col("src_ip").startswith(INTERNAL_PREFIX)
    packets = read_table(spark, data_dir, "packets").filter(
        is_internal & F.isnotnull("dst_ip")
    )
    flags = {
        f"uses_{name.lower()}": F.bool_or(F.col("protocol").eqNullSafe(name))
        for name in FLAGGED_PROTOCOLS
    }
    edge_keys = F.least("src_ip", "dst_ip").alias("host_a"), F.greatest(
        "src_ip", "dst_ip"
    ).alias("host_b")
    edges = packets.groupBy(*edge_keys).agg(
        F.count("*").alias("packet_count"),
        F.sum("frame_bytes").alias("byte_count"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    edges = materialize(edges)
    degrees = node_degrees(edges, "host_a", "host_b")
    for suffix in "ab":
        edges = skew_safe_join(
            edges,
            degrees.toDF(f"host_{suffix}", f"degree_{suffix}"),
            [f"host_{suffix}"],
        )
    return edges.select(
        "host_a", "host_b", "packet_count", "byte_count", "degree_a", "degree_b", *flags
    )


def time_expanded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge list of a time-expanded graph with (hour, host) nodes, where each packet spans one hour."""
    packets = read_table(spark, data_dir, "packets").dropna(subset=["src_ip", "dst_ip"])
    return (
        packets.groupBy(F.hour("captured_at").alias("from_hour"), "src_ip", "dst_ip")
        .count()
        .select(
            "from_hour",
            F.col("src_ip").alias("from_host"),
            ((F.col("from_hour") + 1) % 24).alias("to_hour"),
            F.col("dst_ip").alias("to_host"),
            F.col("count").alias("hops"),
        )
    )


def aggregate_traffic_levels(packets: DataFrame) -> DataFrame:
    """Sum bytes (``level``) by source host (``signal``), minute (``frame``) and protocol (``band``)."""
    keys = (
        F.col("src_ip").alias("signal"),
        epoch_minute("captured_at").alias("frame"),
        F.col("protocol").alias("band"),
    )
    return (
        packets.dropna(subset=["src_ip", "protocol"])
        .groupBy(*keys)
        .agg(F.sum("frame_bytes").alias("level"))
    )


def traffic_burst_onsets(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    mean_minutes: int = 3,
    max_minutes: int = 3,
    min_gap: int = 2,
) -> DataFrame:
    """Detect each host's burst onsets: peaks in its per-minute increase in bytes, summed over protocols."""
    levels = aggregate_traffic_levels(read_table(spark, data_dir, "packets"))
    onsets = detect_onsets(levels, threshold, mean_minutes, max_minutes, min_gap)
    return onsets.select(
        F.col("signal").alias("src_ip"),
        from_epoch_minute("frame").alias("onset_minute"),
        "flux",
    )


def approx_distinct_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct destination addresses and ports per host, to help identify scanners and hubs."""
    packets = read_table(spark, data_dir, "packets").dropna(subset=["src_ip", "dst_ip"])
    return packets.groupBy("src_ip").agg(
        F.count("*").alias("packet_count"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64("dst_ip"), SKETCH_PRECISION)
        ).alias("peers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("dst_port", SKETCH_PRECISION)).alias(
            "ports"
        ),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate frame size quartiles and Tukey outlier fences (1.5 * IQR) for each protocol."""
    quartiles = F.percentile_approx(
        "frame_bytes", [0.25, 0.5, 0.75], RANK_ACCURACY
    ).alias("quartiles")
    by_protocol = (
        read_table(spark, data_dir, "packets")
        .filter(F.isnotnull("protocol"))
        .groupBy("protocol")
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    fence_offset = 1.5 * (q3.cast("double") - q1)
    return by_protocol.agg(F.count("*").alias("packet_count"), quartiles).select(
        "protocol",
        "packet_count",
        q1.alias("q1"),
        median.alias("median_bytes"),
        q3.alias("q3"),
        (q1 - fence_offset).alias("lower_fence"),
        (q3 + fence_offset).alias("upper_fence"),
    )
