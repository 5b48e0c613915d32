"""Booking-level metrics and features for car rentals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import (
    decimal_hour,
    elapsed_seconds,
    inclusive_days,
    is_weekend,
    quarters_since,
)
from tallyforge.functions.numeric import safe_divide, total
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

PRICES = ("booking_price", "travel_insurance_price", "deductible_insurance_price")
COMMISSIONS = (
    "supplier_commission",
    "travel_insurance_commission",
    "deductible_insurance_commission",
)


def booking_economics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the price per day, total transaction value and broker's net revenue for each booking.

    Writes booking, departure and customer counts to ``booking_counts``.
    """
    bookings = read_table(spark, data_dir, "bookings")
    is_departure = F.col("booking_is_cancelled").eqNullSafe(False)
    counts = (
        bookings.select("booking_id", "customer_id", is_departure.alias("is_departure"))
        .distinct()
        .agg(
            F.count("*").alias("bookings"),
            F.count_if("is_departure").alias("departures"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    JobOutput(spark, "booking_economics", output_dir).csv("booking_counts", counts)

    trip_days = inclusive_days("booking_dep_date", "booking_dest_date")
    return bookings.select(
        "booking_id",
        trip_days.alias("trip_days"),
        safe_divide("booking_price", trip_days).alias("price_per_day"),
        total(map(F.col, PRICES)).alias("transaction_value"),
        total(map(F.col, COMMISSIONS)).alias("net_revenue"),
        is_departure.alias("is_departure"),
    ).dropDuplicates(["booking_id"])


def booking_calendar_features(
    spark: SparkSession, data_dir: str, first_year: int = 2023
) -> DataFrame:
    """Derive date and time features from each booking's creation timestamp, plus the lead time to departure."""
    created_at = F.col("booking_creation")
    bookings = (
        read_table(spark, data_dir, "bookings")
        .select("booking_id", created_at, "booking_dep_date")
        .distinct()
    )
    return bookings.select(
        "booking_id",
        F.year(created_at).alias("created_year"),
        F.month(created_at).alias("created_month"),
        F.dayofyear(created_at).alias("day_of_year"),
        F.weekday(created_at).alias("weekday_number"),
        is_weekend(created_at).alias("is_weekend"),
        F.date_format(created_at, "dd-MM-yyyy").alias("date_text"),
        F.substring(F.substring_index(created_at.cast("string"), " ", -1), 1, 8).alias(
            "time_text"
        ),
        decimal_hour(created_at).alias("decimal_hour"),
        quarters_since(created_at, first_year).alias("quarter_index"),
        elapsed_seconds(created_at, "booking_dep_date")
        .cast("bigint")
        .alias("lead_seconds"),
    )
