"""Sessionization of long-running packet streams, a lightweight alternative to the exact flow meter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import from_epoch_micros
from tallyforge.operators.flows import CONVERSATION, Timeouts, conversation_packets
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import stream_table
from tallyforge.streaming.runner import append_to_table


def follow_closed_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    idle_seconds: float = Timeouts.idle_seconds,
    *,
    lateness: str,
) -> DataFrame:
    """Sessionize each conversation's packets by idle timeout and append closed sessions to the ``sessions`` table.

    State and storage stay bounded, with trade-offs: there is no active timeout, a session is emitted only after the
    watermark delay ``lateness``, and packets arriving later than that are dropped. The caller must therefore set
    ``lateness`` explicitly, for example to "1 hour".
    """
    packets = conversation_packets(stream_table(spark, data_dir, "packets"))
    watermarked = packets.withColumn(
        "event_time", F.timestamp_micros("micros")
    ).withWatermark("event_time", lateness)
    # Spark merges adjacent session windows, but a gap of exactly the idle timeout must start a new session.
    session_window = F.session_window(
        "event_time", f"{Timeouts(idle_seconds).idle - 1} microseconds"
    )
    sessions = watermarked.groupBy(*CONVERSATION, session_window).agg(
        from_epoch_micros(F.min("micros")).alias("first_at"),
        from_epoch_micros(F.max("micros")).alias("last_at"),
        F.count("*").alias("packet_count"),
        F.sum("frame_bytes").alias("byte_count"),
    )
    closed_sessions = sessions.select(
        "conversation.*", "first_at", "last_at", "packet_count", "byte_count"
    )
    return append_to_table(
        closed_sessions,
        JobOutput(spark, "follow_closed_sessions", output_dir),
        "sessions",
        interval,
    )
