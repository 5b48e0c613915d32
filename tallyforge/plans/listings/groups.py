"""Clustering and cluster agreement metrics for car listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.models.agreement import AGREEMENT_SCHEMA, agreement
from tallyforge.models.prototypes import KPrototypes
from tallyforge.runtime import create_local_dataframe
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

FIELDS = ["brand", "model", "website", "owners"]


def kmodes_listing_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 3
) -> DataFrame:
    """Cluster listings by brand, model, website and owners using k-modes.

    Writes ``clustered_listings`` and ``cluster_sizes``. In the latter, the row with a null cluster is the grand total.
    """
    listings = (
        read_table(spark, data_dir, "car_listings")
        .select("listing_id", *FIELDS)
        .dropna()
    )
    clustered = (
        KPrototypes([], FIELDS, k)
        .cluster(listings)
        .withColumn("mismatches", F.col("cost").cast("int"))
    )
    output = JobOutput(spark, "kmodes_listing_clusters", output_dir)
    clustered = output.table("clustered_listings", clustered.drop("cost"))
    output.reports(
        cluster_sizes=clustered.rollup("cluster").agg(
            F.count("*").alias("listings"), F.sum("mismatches").alias("mismatches")
        )
    )
    return clustered.select(
        "listing_id", "cluster", "mismatches", *(f"mode_{name}" for name in FIELDS)
    )


def cluster_agreement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-adjusted agreement between brand and website to measure whether websites specialise in brands."""
    listings = read_table(spark, data_dir, "car_listings").filter(F.isnotnull("brand"))
    scores = create_local_dataframe(
        spark, [agreement(listings, "brand", "website")], AGREEMENT_SCHEMA
    )
    return scores.withColumnRenamed("rows", "listings")
