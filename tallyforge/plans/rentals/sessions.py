"""Market and language classification for web sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.strings import case_when, url_section
from tallyforge.sources.tables import read_table

# Site prefix, country section codes in order of precedence, and the default market for traffic predating the sections.
SITE = "cars.example/"
SECTION_CODES = ("es", "it", "nl")
FIRST_MARKET = "es"

# The tracker that records the country sections, and their launch date.
MAIN_TRACKER = "analytics_main"
SECTIONS_START_DATE = "2023-03-27"


def landing_page_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each analytics row's market and language from its landing page section, falling back to app values."""
    section_code = case_when(
        (F.col("section").contains(code), code) for code in SECTION_CODES
    )
    has_sections = (F.col("dataset") == MAIN_TRACKER) & (
        F.col("event_date") >= SECTIONS_START_DATE
    )
    code = F.when(has_sections, section_code).otherwise(FIRST_MARKET)
    return (
        read_table(spark, data_dir, "web_analytics")
        .withColumn("section", url_section("landing_page"))
        .select(
            "event_date",
            "dataset",
            "landing_page",
            F.coalesce(F.concat(F.lit(SITE), code), "app_market").alias("market"),
            F.coalesce(code, "app_language").alias("page_language"),
        )
    )
