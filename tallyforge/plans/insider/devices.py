"""Insider threat detection on employee activity logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import period_index
from tallyforge.functions.numeric import floor_divide
from tallyforge.operators.joins import skew_safe_join
from tallyforge.runtime import materialize
from tallyforge.sources.tables import read_table

USB_INSERT = "usb_insert"

# Days are bucketed into periods so evidence can be matched to incidents with an equi-join.
DAYS_PER_PERIOD = 7


def _get_pc_assignments(activity: DataFrame) -> DataFrame:
    """Return the many-to-many mapping of users to their assigned PCs."""
    return (
        activity.filter(F.col("log_name") == "employee")
        .select("user_name", "pc")
        .dropna()
        .distinct()
    )


def _filter_unassigned_pc_usage(usage: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep rows where a user with at least one assigned PC used a PC not assigned to them."""
    unassigned_usage = usage.dropna(subset="pc").join(
        assignments, ["user_name", "pc"], "left_anti"
    )
    return unassigned_usage.join(assignments, "user_name", "left_semi")


def foreign_pc_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise employees' login and USB events on PCs not assigned to them, including each PC's owner."""
    activity = read_table(spark, data_dir, "staff_activity")
    assignments = materialize(_get_pc_assignments(activity))
    events = activity.filter(F.col("log_name").isin("login", "usb"))
    events = events.select(
        "event_id", "user_name", "pc", "log_name", "activity", "occurred_at"
    )
    # Aggregate before joining to avoid skew: a high-volume service account is reduced to a few rows per PC.
    usage = (
        events.distinct()
        .groupBy("user_name", "pc", "log_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.col("activity") == USB_INSERT).alias("usb_inserts"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
    )
    owners = assignments.groupBy("pc").agg(F.min("user_name").alias("pc_owner"))
    return skew_safe_join(
        _filter_unassigned_pc_usage(usage, assignments), owners, ["pc"], "left"
    )


def usb_incident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspect and owner file access, and the suspect's self-addressed emails, for USB use on others' PCs.

    Evidence covers the days from the first insertion to the last, inclusive. Owners' file events are aggregated
    per PC before the join to incidents, avoiding an owner-by-suspect fan-out on widely shared PCs.
    """
    activity = read_table(spark, data_dir, "staff_activity").withColumn(
        "day", period_index("occurred_at", "day")
    )
    assignments = materialize(_get_pc_assignments(activity))
    log_name = F.col("log_name")
    insertions = activity.filter(
        (log_name == "usb") & (F.col("activity") == USB_INSERT) & F.isnotnull("day")
    )
    spans = insertions.groupBy("user_name", "pc").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    periods = F.sequence(
        floor_divide("first_day", DAYS_PER_PERIOD),
        floor_divide("last_day", DAYS_PER_PERIOD),
    )
    incidents = materialize(
        _filter_unassigned_pc_usage(spans, assignments).withColumn(
            "stretch", F.explode(periods)
        )
    )

    is_file = log_name == "file"
    is_self_mail = (log_name == "email") & (F.col("sender") == F.col("recipient"))
    evidence = activity.filter(is_file | is_self_mail).select(
        "event_id",
        "user_name",
        floor_divide("day", DAYS_PER_PERIOD).alias("stretch"),
        "day",
        F.when(is_file, "file").otherwise("self_mail").alias("kind"),
        F.when(is_file, F.col("filename")).otherwise(F.col("recipient")).alias("item"),
    )
    evidence_keys = ["stretch", "day", "kind", "item"]
    user_counts = materialize(
        evidence.dropna()
        .groupBy("user_name", *evidence_keys)
        .agg(F.count_distinct("event_id").alias("events"))
    )
    owners = assignments.join(incidents, "pc", "left_semi")
    pc_counts = (
        user_counts.filter(F.col("kind") == "file")
        .join(owners, "user_name")
        .groupBy("pc", *evidence_keys)
    )
    pc_counts = pc_counts.agg(F.sum("events").alias("events"))

    suspect_evidence = incidents.join(user_counts, ["user_name", "stretch"]).withColumn(
        "own_events", F.col("events")
    )
    owner_evidence = skew_safe_join(incidents, pc_counts, ["pc", "stretch"]).withColumn(
        "own_events", F.lit(0)
    )
    return (
        suspect_evidence.unionByName(owner_evidence)
        .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy("user_name", "pc", "kind", "item")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("own_events").alias("by_suspect"),
        )
    )
