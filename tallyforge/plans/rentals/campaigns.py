"""Email campaign reporting and attribution."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.calendar import to_calendar_date
from tallyforge.operators.joins import with_global_aggregates
from tallyforge.operators.sets import count_occurrences_by_side
from tallyforge.runtime import materialize
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.stores import LoadPartitionedTable
from tallyforge.sources.tables import read_table

ATTRIBUTION_DAYS = 7
AUDIENCES = ("both", "booked_only", "mailed_only")

REPORT_SCHEMA = """
    campaign_id string, campaign_date date, bookings bigint, emails_sent bigint, emails_opened bigint,
    emails_clicked bigint, sessions bigint, transactions bigint, bookings_with_transactions bigint,
    transaction_value double, net_revenue double"""


def _get_departures(bookings: DataFrame) -> DataFrame:
    departures = bookings.filter(
        ~F.col("booking_is_cancelled") & F.isnotnull("customer_id")
    )
    return departures.withColumn("day", to_calendar_date("booking_creation"))


def _aggregate_web_totals(analytics: DataFrame) -> DataFrame:
    has_transactions = F.col("ga_transactions") > 0
    return analytics.groupBy(F.col("ga_campaigns").alias("campaign_id")).agg(
        F.count("*").alias("web_rows"),
        F.sum("ga_sessions").alias("sessions"),
        F.sum("ga_transactions").alias("transactions"),
        F.sum(F.when(has_transactions, F.col("ga_transactions"))).alias(
            "bookings_with_transactions"
        ),
        F.sum("ga_transactions_revenue").alias("transaction_value"),
        F.sum(F.when(has_transactions, F.col("ga_transactions_revenue"))).alias(
            "net_revenue"
        ),
    )


def build_fan_out_report(
    emails: DataFrame, bookings: DataFrame, analytics: DataFrame
) -> DataFrame:
    """Compute campaign totals over the fan-out join of emails to bookings (by customer) and analytics (by campaign).

    The full join is never materialized. An email matches all of its recipient's bookings from a start date onward,
    so its weight is a reverse running total of that recipient's daily bookings. Each web total is then multiplied
    by the campaign's sum of weights.
    """
    join_keys = ["customer_id", "day"]
    start_date = F.date_sub(
        to_calendar_date(F.least("email_open", "email_click")), ATTRIBUTION_DAYS - 1
    )
    engaged_emails = emails.withColumns(
        {"campaign_id": F.col("email_id"), "day": start_date}
    ).dropna(subset=join_keys)
    daily = _get_departures(bookings).select(*join_keys, "booking_id")
    daily = daily.unionByName(
        engaged_emails.select(*join_keys), allowMissingColumns=True
    ).groupBy(*join_keys)
    daily = daily.agg(
        F.count("booking_id").alias("pairs"),
        F.count_distinct("booking_id").alias("ids"),
    )
    window = Window.partitionBy("customer_id").orderBy(F.desc("day"))
    running_totals = daily.withColumns(
        {name: F.sum(name).over(window) for name in ("pairs", "ids")}
    )
    matched_emails = materialize(
        engaged_emails.join(running_totals.filter(F.col("pairs") > 0), join_keys)
    )
    email_totals = matched_emails.groupBy("campaign_id").agg(
        to_calendar_date(F.max("email_created")).alias("campaign_date"),
        F.sum("pairs").alias("pairs"),
        F.count_distinct("email_open").alias("emails_opened"),
        F.count_distinct("email_click").alias("emails_clicked"),
    )
    # A recipient's emails match nested sets of bookings, so the maximum count is the distinct count across them.
    booking_counts = matched_emails.groupBy("campaign_id", "customer_id").agg(
        F.max("ids").alias("ids")
    )
    booking_counts = booking_counts.groupBy("campaign_id").agg(
        F.sum("ids").alias("bookings")
    )
    web_totals = _aggregate_web_totals(analytics).withColumnRenamed(
        "web_rows", "emails_sent"
    )
    report = email_totals.join(booking_counts, "campaign_id").join(
        web_totals, "campaign_id"
    )
    return report.withColumns(
        {name: F.col(name) * F.col("pairs") for name in web_totals.columns[1:]}
    ).drop("pairs")


def build_attributed_funnel(
    emails: DataFrame, bookings: DataFrame, analytics: DataFrame
) -> DataFrame:
    """Compute campaign totals, counting each email, analytics row and booking once per campaign.

    Each open or click is exploded into one row per day of its attribution window, which turns a range join
    into an equi-join on customer and day.
    """
    deduped_emails = emails.distinct().withColumnRenamed("email_id", "campaign_id")
    email_totals = deduped_emails.groupBy("campaign_id").agg(
        F.count("*").alias("emails_sent"),
        F.count("email_open").alias("emails_opened"),
        F.count("email_click").alias("emails_clicked"),
    )
    event_dates = F.array_distinct(
        F.array_compact(
            F.array(to_calendar_date("email_open"), to_calendar_date("email_click"))
        )
    )
    attribution_dates = (
        emails.select(
            F.col("email_id").alias("campaign_id"),
            "customer_id",
            F.explode(event_dates).alias("day"),
        )
        .withColumn(
            "day", F.explode(F.sequence("day", F.date_add("day", ATTRIBUTION_DAYS - 1)))
        )
        .distinct()
    )
    daily_bookings = (
        _get_departures(bookings)
        .select("booking_id", "customer_id", "day", "booking_price")
        .distinct()
    )
    daily_bookings = daily_bookings.groupBy("customer_id", "day").agg(
        F.count("*").alias("count"), F.sum("booking_price").alias("value")
    )
    attributed = attribution_dates.join(daily_bookings, ["customer_id", "day"]).groupBy(
        "campaign_id"
    )
    attributed = attributed.agg(
        F.sum("count").alias("bookings"), F.sum("value").alias("booking_value")
    )
    funnel = email_totals.join(attributed, "campaign_id", "left").join(
        _aggregate_web_totals(analytics.distinct()), "campaign_id", "left"
    )
    nullable_cols = (
        "bookings",
        "booking_value",
        "sessions",
        "transactions",
        "transaction_value",
    )
    return funnel.select(
        *email_totals.columns,
        *(F.coalesce(name, F.lit(0)).alias(name) for name in nullable_cols)
    )


def _read_campaign_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("campaign_emails", "bookings", "web_analytics")
    ]


def campaign_report_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the legacy campaign report, whose sums are inflated by join fan-out across emails, bookings and analytics.

    Retained so that new loads stay comparable with past ones; use ``campaign_funnel_attribution`` for accurate totals.
    Inserts into the ``campaign_report`` table, creating it if needed, and returns the inserted rows.
    """
    table = LoadPartitionedTable(
        spark,
        JobOutput(spark, "campaign_report_load", output_dir).path("campaign_report"),
        REPORT_SCHEMA,
    )
    return table.insert(
        build_fan_out_report(*_read_campaign_tables(spark, data_dir)),
        load_id=uuid.uuid4().hex,
    )


def campaign_funnel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's email counts, web traffic and bookings made within seven days of an open or click."""
    return build_attributed_funnel(*_read_campaign_tables(spark, data_dir))


def customer_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by whether they booked, were emailed or both, to find gaps in mailing list coverage."""
    bookers, recipients = (
        read_table(spark, data_dir, name).select("customer_id").dropna()
        for name in ("bookings", "campaign_emails")
    )
    both, booked_only, mailed_only = AUDIENCES
    audience = (
        F.when(F.col("right_rows") == 0, booked_only)
        .when(F.col("left_rows") == 0, mailed_only)
        .otherwise(both)
    )
    customers = count_occurrences_by_side(bookers, recipients).select(
        "customer_id", audience.alias("audience")
    )
    counts = F.array(*(F.count_if(F.col("audience") == name) for name in AUDIENCES))
    return with_global_aggregates(
        customers, F.map_from_arrays(F.lit(list(AUDIENCES)), counts).alias("sizes")
    ).select(
        "customer_id",
        "audience",
        F.col("sizes")[F.col("audience")].alias("audience_size"),
        (F.col("sizes")[booked_only] == 0).alias("all_bookers_mailed"),
    )
