"""Extract structured fields from the stored HTML of listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.html import (
    extract_attribute,
    extract_inner_html,
    decode_entities,
    extract_labelled_value,
    html_to_text,
    strip_hidden_markup,
)
from tallyforge.functions.parsing import full_match_or_null
from tallyforge.functions.strings import recode
from tallyforge.runtime import spread
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

# Page grades for each condition label. Any other grade maps to UNGRADED.
CONDITION_GRADES = {
    "Like New": ("10", "9.9", "9.75", "9.5"),
    "Excellent": ("9.25", "9"),
    "Good": ("8.75", "8.5", "8"),
    "Fair": ("8.25", "7.75"),
    "New": (".",),
}
UNGRADED = "Sealed"

# Maps each output column to its label on the page.
SPECIFICATIONS = {"colour": "Colour:", "gearbox": "Gearbox:"}


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse title, price, specifications and condition from ``page_html``. Missing or malformed values are null."""
    raw_fields = pages.withColumn("page", strip_hidden_markup("page_html")).select(
        "listing_id",
        extract_attribute("page", "meta", "content", property="og:title").alias(
            "title"
        ),
        extract_attribute("page", "span", "content", itemprop="price").alias("price"),
        *(
            extract_labelled_value("page", label).alias(name)
            for name, label in SPECIFICATIONS.items()
        ),
        extract_inner_html("page", "a").alias("posted_via"),
        extract_inner_html("page", "span", class_="condition").alias("condition"),
    )
    grade = F.substring_index(
        F.substring_index(html_to_text("condition"), "/", 1), "(", -1
    )
    parsed = raw_fields.select(
        "listing_id",
        decode_entities("title").alias("title"),
        full_match_or_null(
            F.substring_index(decode_entities("price"), ".", 1), "[0-9]{1,18}"
        )
        .cast("bigint")
        .alias("price"),
        *(html_to_text(name).alias(name) for name in (*SPECIFICATIONS, "posted_via")),
        grade.alias("grade"),
    )
    return parsed.withColumn(
        "condition_label", recode("grade", CONDITION_GRADES, UNGRADED)
    ).drop("grade")


def listing_page_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract fields from every stored listing page and write them to ``extracted``."""
    pages = read_table(spark, data_dir, "car_listings").filter(F.isnotnull("page_html"))
    extracted = parse_pages(
        spread(pages.select("listing_id", "page_html"), "listing_id")
    )
    return JobOutput(spark, "listing_page_extract", output_dir).table(
        "extracted", extracted
    )
