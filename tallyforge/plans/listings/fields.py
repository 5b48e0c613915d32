"""Clean and aggregate the plain text fields of scraped car listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import age_in_years
from tallyforge.functions.parsing import (
    parse_compact_date,
    parse_duration_years,
    full_match_or_null,
    parse_unsigned_number,
)
from tallyforge.functions.strings import (
    extract_first_match,
    case_when,
    remove_substrings,
)
from tallyforge.operators.joins import range_lookup, skew_safe_join
from tallyforge.runtime import materialize
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.stores import VersionedTable
from tallyforge.sources.tables import read_table

UNCHANGED_FIELDS = ("brand", "model", "website", "coe_left", "link")

# Inclusive upper bound of each age band, in years. Older cars fall into OLDEST_BAND.
AGE_BANDS = {"age_to_2": 2, "age_3_to_5": 5, "age_6_to_9": 9}
OLDEST_BAND = "age_from_10"


def _parse_amount(column: str, *labels: str) -> Column:
    return parse_unsigned_number(remove_substrings(column, " ", "$", ",", *labels))


def _parse_registration_date() -> Column:
    """Parse the leading date from a ``coe_left`` value such as ``24May21 (7yrs 3mths left)``."""
    return parse_compact_date(
        F.substring_index(remove_substrings("coe_left", " "), "(", 1)
    )


def parse_fields(listings: DataFrame) -> DataFrame:
    """Parse numbers and dates from the scraped text. Unparseable mileage and null owner counts default to 0."""
    owners = extract_first_match(
        remove_substrings("owners", " "), r"\A([0-9]{1,9})Owners?\z"
    ).cast("int")
    return listings.select(
        "listing_id",
        _parse_amount("price").alias("price"),
        F.coalesce(
            parse_unsigned_number(remove_substrings("mileage", " ")), F.lit(0.0)
        ).alias("mileage"),
        F.when(F.isnull("owners"), 0).otherwise(owners).alias("owners"),
        _parse_amount("depreciation", "PaperValue:", "/yr").alias("depreciation"),
        _parse_registration_date().alias("reg_date"),
        parse_duration_years(
            extract_first_match(remove_substrings("coe_left", " "), r"(?s)\((.*)")
        ).alias("years_left"),
        *UNCHANGED_FIELDS,
    )


def car_listings_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the ``adverts`` working table with cleaned data and return the parsed fields.

    The table is initialised from the raw listings. The overwrite is atomic and idempotent: an interrupted run
    leaves the table unchanged, and an already cleaned table is not rewritten.
    """
    table = VersionedTable(
        spark, JobOutput(spark, "car_listings_clean", output_dir).path("adverts")
    )
    if table.version == 0:
        table.replace(
            read_table(spark, data_dir, "car_listings").drop("page_html", "details")
        )
    if "reg_date" not in (snapshot := table.read()).columns:
        table.replace(parse_fields(snapshot))
    return table.read().drop(*UNCHANGED_FIELDS)


def car_mileage_pivot(
    spark: SparkSession, data_dir: str, as_of_year: int = 2023
) -> DataFrame:
    """Return the mean mileage per brand, pivoted by age band."""
    cars = read_table(spark, data_dir, "car_listings").select(
        "brand",
        full_match_or_null(remove_substrings("mileage", " "), "[0-9]+")
        .cast("double")
        .alias("mileage"),
        age_in_years(_parse_registration_date(), as_of_year).alias("age"),
    )
    band = case_when(
        ((F.col("age") <= max_age, name) for name, max_age in AGE_BANDS.items()),
        OLDEST_BAND,
    )
    means = (
        F.avg(F.when(band == name, F.col("mileage"))).alias(name)
        for name in (*AGE_BANDS, OLDEST_BAND)
    )
    return cars.dropna().groupBy("brand").agg(F.count("*").alias("listings"), *means)


def band_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices with the brand mean, and missing brands with the first brand whose price range matches."""
    listings = read_table(spark, data_dir, "car_listings").select(
        "listing_id", "brand", _parse_amount("price").alias("price")
    )
    has_brand = F.isnotnull("brand")
    has_price = F.isnotnull("price")
    brand_stats = listings.filter(has_brand & has_price).groupBy("brand")
    brand_stats = materialize(
        brand_stats.agg(
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.avg("price").alias("mean"),
        )
    )

    missing_price = skew_safe_join(
        listings.filter(has_brand & ~has_price), brand_stats, ["brand"], "left"
    )
    missing_brand = listings.filter(~has_brand & has_price).withColumnRenamed(
        "price", "value"
    )
    inferred_brands = range_lookup(
        missing_brand, brand_stats.withColumnRenamed("brand", "label")
    )
    missing_brand = skew_safe_join(missing_brand, inferred_brands, ["value"], "left")
    return (
        listings.filter(has_brand & has_price)
        .withColumn("was_missing", F.lit("nothing"))
        .union(missing_price.select("listing_id", "brand", "mean", F.lit("price")))
        .union(missing_brand.select("listing_id", "label", "value", F.lit("brand")))
    )


def listing_repost_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag listings with a previously scraped link and compute the price change since its first occurrence."""
    listings = read_table(spark, data_dir, "car_listings").select(
        "listing_id", "link", _parse_amount("price").alias("price")
    )
    first_listings = (
        listings.dropna(subset="link")
        .groupBy("link")
        .agg(
            F.min("listing_id").alias("first_id"),
            F.min_by("price", "listing_id").alias("first_price"),
        )
    )
    first_id = F.coalesce("first_id", "listing_id")
    is_repost = first_id != F.col("listing_id")
    return skew_safe_join(listings, first_listings, ["link"], "left").select(
        "listing_id",
        is_repost.alias("is_repost"),
        first_id.alias("first_listing_id"),
        F.when(is_repost, F.col("price") - F.col("first_price")).alias("price_change"),
    )
