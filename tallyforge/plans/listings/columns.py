"""Prepare the listings table for analysis by dropping sparse columns and encoding categorical columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyforge.operators.encoding import (
    codes_by_first_appearance,
    codes_in_sorted_order,
    with_codes,
    with_indicators,
)
from tallyforge.operators.reshape import columns_of_type
from tallyforge.runtime import run_concurrently, create_local_dataframe
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

PLACEHOLDER = "none"


def sparse_column_pruning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    placeholder_columns: int = 3,
) -> DataFrame:
    """Return null and placeholder counts for each string column, and whether to keep it.

    Columns that are more than 50% null are marked 'sparse'. Of the rest, up to ``placeholder_columns`` with the
    most placeholders are marked 'placeholder'. Drops both groups and writes the listings to ``pruned``.
    """
    listings = read_table(spark, data_dir, "car_listings")
    columns = columns_of_type(listings, StringType)
    count_exprs = (
        F.struct(F.count_if(F.isnull(name)), F.count_if(F.col(name) == PLACEHOLDER))
        for name in columns
    )
    total, *counts = listings.agg(F.count("*"), *count_exprs).first()
    nulls, placeholders = (dict(zip(columns, values)) for values in zip(*counts))

    statuses = {
        name: "sparse" if 2 * nulls[name] > total else "keep" for name in columns
    }
    ranked = sorted(
        (-placeholders[name], name)
        for name in columns
        if statuses[name] == "keep" and placeholders[name]
    )
    statuses |= {name: "placeholder" for _, name in ranked[:placeholder_columns]}
    pruned = listings.drop(*(name for name in columns if statuses[name] != "keep"))
    JobOutput(spark, "sparse_column_pruning", output_dir).table("pruned", pruned)
    return create_local_dataframe(
        spark,
        (
            (
                name,
                nulls[name],
                100 * nulls[name] / total if total else None,
                placeholders[name],
                statuses[name],
            )
            for name in columns
        ),
        "column_name string, null_count bigint, null_percent double, none_count bigint, verdict string",
    )


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode model and link (in first-seen or alphabetical order) and one-hot encode website."""
    listings = read_table(spark, data_dir, "car_listings").select(
        "listing_id", "model", "link", "website"
    )
    builders = {
        "model_first_seen": lambda: codes_by_first_appearance(
            listings, "model", "listing_id"
        ),
        "model_sorted": lambda: codes_in_sorted_order(listings, "model"),
        "link_first_seen": lambda: codes_by_first_appearance(
            listings, "link", "listing_id"
        ),
        "website_indicators": lambda: codes_in_sorted_order(listings, "website"),
    }
    encoded = listings
    for name, mapping in zip(
        builders, run_concurrently(spark, lambda build: build(), builders.values())
    ):
        encoded = (with_indicators if name.endswith("_indicators") else with_codes)(
            encoded, mapping, name
        )
    return encoded.select("listing_id", *builders)
