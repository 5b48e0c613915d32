"""Evaluation of an event detector against annotated events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import MICROS_PER_SECOND, epoch_micros
from tallyforge.operators.joins import with_global_aggregates
from tallyforge.operators.matching import match_scores
from tallyforge.runtime import materialize
from tallyforge.sources.tables import read_table


def event_match_scores(
    spark: SparkSession,
    data_dir: str,
    detection_type: str = "click",
    annotation_type: str = "purchase",
    tolerance_seconds: float = 3 * 3600,
) -> DataFrame:
    """Compute precision, recall and F-score per user by matching detections one-to-one with annotations.

    The means are macro averages, weighting all users equally.
    """
    event_type = F.col("event_type")
    events = (
        read_table(spark, data_dir, "events")
        .dropna(subset=["user_id", "ts"])
        .select(
            "user_id",
            epoch_micros("ts").alias("at"),
            F.when(
                event_type.isin(detection_type, annotation_type),
                event_type == detection_type,
            ).alias("is_detection"),
        )
    )
    scores = materialize(
        match_scores(events, ["user_id"], round(tolerance_seconds * MICROS_PER_SECOND))
    )
    return with_global_aggregates(
        scores,
        *(
            F.avg(f"{metric}_score").alias(f"mean_{metric}")
            for metric in ("precision", "recall", "f")
        ),
    )
