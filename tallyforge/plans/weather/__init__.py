"""Jobs that process weather station readings."""

from tallyforge.plans.weather.climate import (
    hour_of_day_profile,
    weather_histogram_grid,
    weather_monthly_stats,
    weather_top_station_seasons,
)
from tallyforge.plans.weather.readings import (
    rolling_stats_and_changes,
    weather_clean_fill,
    weather_outlier_filter,
    weather_station_mean_fill,
)
from tallyforge.plans.weather.sky import (
    boosted_sky_classifier,
    sensor_condition_classifier,
)

__all__ = [
    "boosted_sky_classifier",
    "hour_of_day_profile",
    "rolling_stats_and_changes",
    "sensor_condition_classifier",
    "weather_clean_fill",
    "weather_histogram_grid",
    "weather_monthly_stats",
    "weather_outlier_filter",
    "weather_station_mean_fill",
    "weather_top_station_seasons",
]
