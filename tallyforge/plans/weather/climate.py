"""Monthly, seasonal and hourly weather statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import SEASONS, in_season, is_weekend
from tallyforge.operators.distributions import histogram_grid
from tallyforge.operators.ranking import top_rows
from tallyforge.plans.weather.readings import (
    MEASURES,
    STATION_KEY,
    to_physical_units,
    read_readings,
)


def weather_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each measure by month of year, across all stations."""
    aggregates = {
        "readings": F.count,
        "mean_value": F.avg,
        "min_value": F.min,
        "max_value": F.max,
    }
    measure_stats = (
        F.struct(
            F.lit(measure).alias("measure"),
            *(
                agg_fn(to_physical_units(measure)).alias(name)
                for name, agg_fn in aggregates.items()
            )
        )
        for measure in MEASURES
    )
    by_month = read_readings(spark, data_dir).groupBy(
        F.month("observed_at").alias("month_number")
    )
    month_name = F.monthname(F.make_date(F.lit(2000), "month_number", F.lit(1))).alias(
        "month_name"
    )
    return by_month.agg(F.array(*measure_stats).alias("measures")).select(
        "month_number", month_name, F.inline("measures")
    )


def weather_top_station_seasons(
    spark: SparkSession, data_dir: str, num_stations: int = 10
) -> DataFrame:
    """Compute the mean temperature per season for the stations with the most readings."""
    seasonal_means = (
        F.avg(
            F.when(in_season("observed_at", season), to_physical_units("temperature"))
        ).alias(season)
        for season in SEASONS
    )
    station_stats = (
        read_readings(spark, data_dir)
        .groupBy(*STATION_KEY)
        .agg(F.count("*").alias("readings"), *seasonal_means)
    )
    return top_rows(station_stats, [F.desc("readings"), *STATION_KEY], num_stations)


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature mean and standard deviation by hour of day, separately for weekdays and weekends."""
    readings = read_readings(spark, data_dir).dropna(subset="temperature")
    hourly = readings.groupBy(
        is_weekend("observed_at").alias("is_weekend"),
        F.hour("observed_at").alias("hour_of_day"),
    ).agg(
        F.count("*").alias("readings"),
        F.avg(to_physical_units("temperature")).alias("mean_temperature"),
        F.stddev_samp(to_physical_units("temperature")).alias("std_temperature"),
    )
    clock_label = F.format_string("%02d:00", "hour_of_day").alias("clock_label")
    return hourly.select(
        "is_weekend",
        "hour_of_day",
        clock_label,
        "readings",
        "mean_temperature",
        "std_temperature",
    )


def weather_histogram_grid(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute the joint and marginal histograms of temperature and dew point, in stored units."""
    return histogram_grid(
        read_readings(spark, data_dir), "temperature", "dew_point", bins
    ).select(
        "temperature_bin",
        "dew_point_bin",
        "temperature_from",
        "dew_point_from",
        F.col("rows").alias("readings"),
        F.col("temperature_rows").alias("temperature_readings"),
        F.col("dew_point_rows").alias("dew_point_readings"),
    )
