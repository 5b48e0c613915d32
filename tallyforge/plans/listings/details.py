"""Parse and analyse the catalogue metrics in each listing's ``details`` JSON column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.json import (
    json_integer,
    json_number,
    json_text,
    with_json_fields,
)
from tallyforge.functions.parsing import (
    parse_abbreviated_number,
    parse_unsigned_integer,
)
from tallyforge.functions.strings import (
    split_distinct,
    strip_characters,
    remove_substrings,
)
from tallyforge.operators.cleaning import any_equals
from tallyforge.operators.joins import with_global_aggregates
from tallyforge.operators.ranking import top_rows, top_rows_per_group
from tallyforge.runtime import materialize, spread
from tallyforge.sources.tables import read_table

# Sentinel value the catalogue uses for a missing metric.
PLACEHOLDER = "Varies with device"

# Unrated listings below both thresholds have too little engagement for mean imputation and are dropped.
LOW_REVIEWS_THRESHOLD = 100
LOW_SAVES_THRESHOLD = 50_000

SELECTED_BODY_TYPES = ("Saloon", "Estate", "Van", "Roadster")


def _details(
    spark: SparkSession, data_dir: str, fields_schema: str, *extra_cols: str
) -> DataFrame:
    """Parse ``reviews`` and the fields in ``fields_schema`` from listings with valid ``details`` JSON."""
    listings = spread(
        read_table(spark, data_dir, "car_listings").select(
            "listing_id", *extra_cols, "details"
        ),
        "listing_id",
    )
    parsed = with_json_fields(listings, "details", f"reviews variant, {fields_schema}")
    return parsed.withColumn("reviews", json_integer("reviews"))


def _order_by_reviews_desc() -> list[Column]:
    return [F.desc_nulls_last("reviews"), F.asc("listing_id")]


def listing_details_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse views, saves, reviews and rating as numbers, and impute missing ratings with the mean.

    Drops listings with placeholder views or saves, and unrated listings with low engagement.
    """
    details = _details(spark, data_dir, "views variant, saves variant, rating variant")
    views = json_text("views")
    saves = json_text("saves")
    metrics = details.filter(~any_equals([views, saves], PLACEHOLDER)).select(
        "listing_id",
        parse_abbreviated_number(views).alias("views"),
        parse_unsigned_integer(
            strip_characters(remove_substrings(saves, ","), trailing="+")
        ).alias("saves"),
        "reviews",
        json_number("rating").alias("rating"),
    )
    is_unrated = F.isnull("rating")
    should_drop = (
        is_unrated
        & (F.col("reviews") < LOW_REVIEWS_THRESHOLD)
        & (F.col("saves") < LOW_SAVES_THRESHOLD)
    )
    filtered = materialize(metrics).filter(~should_drop.eqNullSafe(True))
    with_mean = with_global_aggregates(
        filtered, F.round(F.avg("rating"), 2).alias("mean_rating")
    )
    rating = F.coalesce("rating", "mean_rating")
    return with_mean.withColumns({"rating": rating, "rating_filled": is_unrated}).drop(
        "mean_rating"
    )


def listing_feature_leaders(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the listing count and the ``top_n`` most reviewed listings for each equipment feature."""
    feature = F.explode(split_distinct(json_text("features"), ";")).alias("feature")
    features = materialize(
        _details(spark, data_dir, "features variant").select(
            feature, "listing_id", "reviews"
        )
    )
    counts = features.groupBy("feature").agg(F.count("*").alias("feature_listings"))
    top_listings = top_rows_per_group(
        features, ["feature"], _order_by_reviews_desc(), top_n
    )
    return top_listings.join(counts, "feature").select(
        "feature", "place", "listing_id", "reviews", "feature_listings"
    )


def top_listings_of_chosen_types(
    spark: SparkSession, data_dir: str, top_n: int = 150
) -> DataFrame:
    """Return the most reviewed listings of the selected body types, using the first tag as the body type."""
    body_type = json_text(F.get(F.map_values("tags"), 0)).alias("body_type")
    listings = _details(spark, data_dir, "tags map<string, variant>").select(
        "listing_id", body_type, "reviews"
    )
    return top_rows(
        listings.filter(F.col("body_type").isin(*SELECTED_BODY_TYPES)),
        _order_by_reviews_desc(),
        top_n,
    )


def top_rated_models(
    spark: SparkSession, data_dir: str, top_n: int = 10, min_ratings: int = 1
) -> DataFrame:
    """Return the car models with the highest mean listing rating, along with their mean review count.

    Models with fewer than ``min_ratings`` rated listings are excluded.
    """
    listings = _details(spark, data_dir, "rating variant", "model").withColumn(
        "rating", json_number("rating")
    )
    model_stats = (
        listings.dropna(subset=["model", "rating"])
        .groupBy("model")
        .agg(
            F.count("*").alias("ratings"),
            F.round(F.avg("rating"), 9).alias("mean_rating"),
            F.avg("reviews").alias("mean_reviews"),
        )
    )
    return top_rows(
        model_stats.filter(F.col("ratings") >= min_ratings),
        [F.desc("mean_rating"), "model"],
        top_n,
    )
