"""Streaming aggregations for dashboard metrics.

By default there is no watermark, so late rows are always counted. State holds one small record per result row, so it
grows with the time range rather than the input volume. Long-running jobs should set ``lateness`` to a watermark delay
such as "1 hour": state for older windows is then evicted, and late rows for those windows are dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import (
    to_calendar_date,
    epoch_micros,
    from_epoch_micros,
)
from tallyforge.functions.numeric import finite_or_null
from tallyforge.plans.weather.readings import SCALE_FACTORS, replace_sentinels_with_null
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import stream_table
from tallyforge.streaming.runner import upsert_to_table

JOB_BUCKETS = 4


def stream_kpi_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the loan count, default count, mean tenure and mean amount per job group into the ``kpis`` table."""
    kpis = (
        stream_table(spark, data_dir, "loans")
        .filter(F.isnotnull("job"))
        .groupBy("job")
        .agg(
            F.count("*").alias("loan_count"),
            F.count_if(F.col("bad") == 1).alias("defaults"),
            F.avg(finite_or_null("yoj")).alias("mean_yoj"),
            F.avg(finite_or_null("loan_amount")).alias("mean_loan_amount"),
        )
    )
    kpis = kpis.withColumn("bucket", F.pmod(F.hash("job"), F.lit(JOB_BUCKETS)))
    return upsert_to_table(
        kpis,
        ["job"],
        "bucket",
        JobOutput(spark, "stream_kpi_dashboard", output_dir),
        "kpis",
        interval,
    )


def _with_event_time(
    df: DataFrame, timestamp_col: str, lateness: str | None
) -> DataFrame:
    """Add ``event_time`` and an optional watermark, treating ``timestamp_col`` as UTC as watermarks need an instant."""
    timestamped = df.withColumn(
        "event_time", F.timestamp_micros(epoch_micros(timestamp_col))
    )
    return (
        timestamped.withWatermark("event_time", lateness) if lateness else timestamped
    )


def _window_start() -> Column:
    return from_epoch_micros(F.unix_micros("window.start"))


def stream_traffic_minutes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Upsert the packet count, byte count and largest frame size per capture and event-time minute into ``minutes``."""
    packets = _with_event_time(
        stream_table(spark, data_dir, "packets"), "captured_at", lateness
    )
    aggregates = packets.groupBy("capture", F.window("event_time", "1 minute")).agg(
        F.count("*").alias("packet_count"),
        F.sum("frame_bytes").alias("byte_count"),
        F.max("frame_bytes").alias("largest_frame"),
    )
    minute_stats = aggregates.select(
        "capture",
        _window_start().alias("minute_start"),
        *aggregates.columns[2:],
        to_calendar_date(_window_start()).alias("day"),
    )
    output = JobOutput(spark, "stream_traffic_minutes", output_dir)
    return upsert_to_table(
        minute_stats, ["capture", "minute_start"], "day", output, "minutes", interval
    )


def stream_sliding_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    lateness: str | None = None,
    days: int = 12,
) -> DataFrame:
    """Upsert mean temperature per station and ``days``-day sliding window (starting each midnight) into ``windows``."""
    readings = replace_sentinels_with_null(
        stream_table(spark, data_dir, "weather_readings")
    ).dropna(subset="temperature")
    window = F.window("event_time", f"{days} days", "1 day")
    aggregates = (
        _with_event_time(readings, "observed_at", lateness)
        .groupBy("station_wban", window)
        .agg(
            F.count("*").alias("readings"),
            (F.avg("temperature") / SCALE_FACTORS["temperature"]).alias(
                "mean_temperature"
            ),
        )
    )
    start_date = to_calendar_date(_window_start())
    window_stats = aggregates.select(
        "station_wban",
        start_date.alias("window_start"),
        *aggregates.columns[2:],
        start_date.alias("day"),
    )
    output = JobOutput(spark, "stream_sliding_temperature", output_dir)
    return upsert_to_table(
        window_stats,
        ["station_wban", "window_start"],
        "day",
        output,
        "windows",
        interval,
    )
