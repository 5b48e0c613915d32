"""Packet capture analysis jobs."""

from tallyforge.plans.network.onsets import onset_parameter_search
from tallyforge.plans.network.traffic import (
    approx_distinct_peers,
    approx_length_quantiles,
    internal_host_graph,
    time_expanded_links,
    traffic_burst_onsets,
    traffic_by_minute_protocol,
)

__all__ = [
    "approx_distinct_peers",
    "approx_length_quantiles",
    "internal_host_graph",
    "onset_parameter_search",
    "time_expanded_links",
    "traffic_burst_onsets",
    "traffic_by_minute_protocol",
]
