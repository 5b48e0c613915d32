"""Cleaning, imputation and rolling statistics for weather station readings."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from tallyforge.functions.numeric import count_true, safe_divide
from tallyforge.operators.cleaning import (
    forward_backward_fill,
    fill_with_group_means,
    within_outlier_fences,
    sequential_quartiles,
)
from tallyforge.operators.ordered import OrderedRows
from tallyforge.operators.quantiles import column_quartiles
from tallyforge.operators.reshape import map_columns
from tallyforge.sources.tables import read_table

# Sentinel values that stations report for missing measurements.
MISSING_SENTINELS = (999, -999, 9999, -9999)

# Divisors that convert each measure from stored units to physical units.
SCALE_FACTORS = {
    "temperature": 10,
    "dew_point": 10,
    "pressure": 10,
    "wind_direction": 1,
    "wind_speed": 10,
    "sky_condition": 1,
    "precipitation_1h": 10,
    "precipitation_6h": 10,
}
MEASURES = list(SCALE_FACTORS)
SENSORS = ["temperature", "dew_point", "pressure", "wind_speed"]

STATION_KEY = ["station_wban"]
TIME_ORDER = ["observed_at", "reading_id"]


def replace_sentinels_with_null(readings: DataFrame) -> DataFrame:
    return map_columns(
        readings,
        MEASURES,
        lambda name: F.when(~F.col(name).isin(*MISSING_SENTINELS), F.col(name)),
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings in stored units, replacing missing-value sentinels with null."""
    return replace_sentinels_with_null(read_table(spark, data_dir, "weather_readings"))


def to_physical_units(measure: str) -> Column:
    return F.col(measure) / SCALE_FACTORS[measure]


def weather_clean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing values per station and convert to physical units."""
    readings = read_readings(spark, data_dir).withColumn(
        "missing_count", count_true(map(F.isnull, MEASURES))
    )
    return map_columns(
        forward_backward_fill(readings, STATION_KEY, TIME_ORDER, MEASURES),
        MEASURES,
        to_physical_units,
    )


def weather_station_mean_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing continuous sensor values with the station mean and convert to physical units."""
    readings = read_readings(spark, data_dir).select(
        "reading_id", *STATION_KEY, *SENSORS
    )
    return map_columns(
        fill_with_group_means(readings, STATION_KEY, SENSORS),
        SENSORS,
        to_physical_units,
    )


def weather_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading passes the 1.5-IQR rule, applied to the sensors both jointly and sequentially.

    The sequential variant computes each sensor's quartiles from the readings that passed for all earlier sensors.
    """
    readings = read_readings(spark, data_dir)
    joint = column_quartiles(readings, SENSORS)
    first_sensor_quartiles = {
        name: joint[name] for name in SENSORS[:1] if name in joint
    }
    sequential = sequential_quartiles(
        readings, SENSORS[1:], known=first_sensor_quartiles
    )
    return readings.select(
        "reading_id",
        within_outlier_fences(joint).alias("kept_joint"),
        within_outlier_fences(sequential).alias("kept_sequential"),
    )


def rolling_stats_and_changes(
    spark: SparkSession, data_dir: str, window_size: int = 12
) -> DataFrame:
    """Compute consecutive changes and the rolling mean and standard deviation of pressure per station."""
    pressure = F.col("pressure").cast("bigint")

    def build_window_stats(window: WindowSpec) -> dict[str, Column]:
        previous = F.lag(pressure).over(window)
        rolling_window = window.rowsBetween(1 - window_size, 0)
        is_full_window = F.lag(pressure, window_size - 1).over(window).isNotNull()
        return {
            "difference": pressure - previous,
            "percent_change": 100 * safe_divide(pressure - previous, previous),
            "rolling_mean": F.when(
                is_full_window, F.avg(pressure).over(rolling_window)
            ),
            "rolling_std": F.when(
                is_full_window, F.stddev_samp(pressure).over(rolling_window)
            ),
        }

    readings = (
        read_readings(spark, data_dir)
        .select(*STATION_KEY, *TIME_ORDER, "pressure")
        .dropna(subset="pressure")
    )
    stats = (
        OrderedRows.of(readings, STATION_KEY, TIME_ORDER)
        .trailing(max(window_size - 1, 1), build_window_stats)
        .rows
    )
    return stats.select(
        "reading_id",
        *STATION_KEY,
        "difference",
        "percent_change",
        "rolling_mean",
        "rolling_std"
    )
