"""Merge the listing archive with the price and review count feeds into a master file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.strings import title_case
from tallyforge.runtime import materialize
from tallyforge.sources.files import read_csv, read_json_lines
from tallyforge.sources.outputs import JobOutput

ARCHIVE_SCHEMA = "listing_id bigint, model string, link string"
PRICES_SCHEMA = "listing_id bigint, price_text string"
COUNTS_SCHEMA = "listing_id bigint, reviews bigint"


def build_master_table(
    archive: DataFrame, prices: DataFrame, review_counts: DataFrame
) -> DataFrame:
    """Deduplicate listings by link and join their prices and review counts.

    Keeps the first listing per link, dropping it if it has no price record. ``reposts`` counts its duplicates.
    """
    # Group listings with a null link by ID so they are not treated as duplicates.
    link_groups = archive.groupBy(
        "link", F.when(F.isnull("link"), F.col("listing_id"))
    ).agg(
        F.min(F.struct("listing_id", "model")).alias("first"),
        (F.count("*") - 1).alias("reposts"),
    )
    deduplicated = link_groups.select(
        "first.listing_id",
        title_case(F.translate("first.model", "_", " ")).alias("model_name"),
        "reposts",
    )
    merged = deduplicated.join(prices, "listing_id").join(
        review_counts, "listing_id", "left"
    )
    return merged.select("listing_id", "model_name", "price_text", "reviews", "reposts")


def merge_listing_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge ``archive`` (CSV), ``prices`` (headerless TSV) and ``counts`` (JSON lines) from a feed directory.

    Writes the result as CSV to ``master``.
    """
    archive = read_csv(spark, f"{data_dir}/archive", ARCHIVE_SCHEMA, multiLine=True)
    prices = read_csv(
        spark,
        f"{data_dir}/prices",
        PRICES_SCHEMA,
        header=False,
        sep="\t",
        multiLine=True,
    )
    master = materialize(
        build_master_table(
            archive, prices, read_json_lines(spark, f"{data_dir}/counts", COUNTS_SCHEMA)
        )
    )
    JobOutput(spark, "merge_listing_feeds", output_dir).csv("master", master)
    return master
