"""Structured Streaming jobs.

Each job processes the available data and returns its output table, or keeps running if given an ``interval``.
Rerunning with the same ``output_dir`` resumes from the checkpoint without losing or duplicating rows.
"""

from tallyforge.streaming.dashboards import (
    stream_kpi_dashboard,
    stream_sliding_temperature,
    stream_traffic_minutes,
)
from tallyforge.streaming.flows import stream_flow_meter
from tallyforge.streaming.messages import follow_message_feed
from tallyforge.streaming.scoring import stream_score_and_reply
from tallyforge.streaming.sessions import follow_closed_sessions
from tallyforge.streaming.trades import follow_price_bars

__all__ = [
    "follow_closed_sessions",
    "follow_message_feed",
    "follow_price_bars",
    "stream_flow_meter",
    "stream_kpi_dashboard",
    "stream_score_and_reply",
    "stream_sliding_temperature",
    "stream_traffic_minutes",
]
