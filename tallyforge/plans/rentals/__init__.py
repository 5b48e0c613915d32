"""Jobs for a rental car broker: bookings, marketing emails and web sessions."""

from tallyforge.plans.rentals.bookings import (
    booking_calendar_features,
    booking_economics,
)
from tallyforge.plans.rentals.campaigns import (
    campaign_funnel_attribution,
    campaign_report_load,
    customer_audience_overlap,
)
from tallyforge.plans.rentals.sessions import landing_page_markets

__all__ = [
    "booking_calendar_features",
    "booking_economics",
    "campaign_funnel_attribution",
    "campaign_report_load",
    "customer_audience_overlap",
    "landing_page_markets",
]
