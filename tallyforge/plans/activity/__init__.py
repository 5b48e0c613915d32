"""Jobs that interpret a timestamped event log as calls, detections or price ticks."""

from tallyforge.plans.activity.calls import redial_counters
from tallyforge.plans.activity.detections import event_match_scores
from tallyforge.plans.activity.trades import trade_position_replay

__all__ = [
    "event_match_scores",
    "redial_counters",
    "trade_position_replay",
]
