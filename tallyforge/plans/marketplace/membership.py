"""Supplier score comparison by membership status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.operators.profiling import pairwise_correlations
from tallyforge.operators.quantiles import group_quantiles
from tallyforge.plans.marketplace.scores import supplier_scorecard
from tallyforge.runtime import materialize
from tallyforge.sources.outputs import JobOutput

COMPARED_SCORES = ["product_density", "request_density"]
NUMERIC_SCORES = [
    "requests_per_product",
    "market_share",
    "offer_rate",
    *COMPARED_SCORES,
    "top30_count",
]


def supplier_membership_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean and exact median of both density scores by membership status (signed up, trial or neither).

    Writes the outputs of ``supplier_scorecard``, ``prospects`` (scorecard rows for companies that have not signed up)
    and ``correlations`` (pairwise correlations of the numeric scores).
    """
    output = JobOutput(spark, "supplier_membership_comparison", output_dir)
    scorecard = supplier_scorecard(spark, data_dir, output.folder)
    has_signed_up = F.col("has_signed_up") == "Yes"
    output.table("prospects", scorecard.filter(~has_signed_up))
    output.reports(correlations=pairwise_correlations(scorecard, NUMERIC_SCORES))

    status = (
        F.when(has_signed_up, "signed_up")
        .when(F.col("in_trial") == "Yes", "trial")
        .otherwise("neither")
    )
    scores = scorecard.withColumn("status", status)
    group_cols = ["status", "score_name"]
    scores = scores.unpivot("status", COMPARED_SCORES, "score_name", "value")
    value_counts = materialize(
        scores.dropna().groupBy(*group_cols, "value").agg(F.count("*").alias("rows"))
    )
    stats = scores.groupBy(*group_cols).agg(
        F.count("*").alias("company_count"),
        F.count("value").alias("scored_count"),
        F.avg("value").alias("mean_score"),
    )
    return stats.join(
        group_quantiles(value_counts, group_cols, {"median_score": 0.5}),
        group_cols,
        "left",
    )
