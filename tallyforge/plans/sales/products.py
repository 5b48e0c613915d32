"""Product sales by country, year and category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import sum_or_zero
from tallyforge.functions.numeric import apply_discount, finite_or_null
from tallyforge.functions.strings import recode_by_prefix
from tallyforge.plans.sales.kpi import read_orders_with_customers
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

# Maps brand code prefixes to product categories.
BRAND_CATEGORIES = {
    "Brand#1": "Mix",
    "Brand#2": "Rural",
    "Brand#3": "Urban",
    "Brand#4": "Urban",
    "Brand#5": "Youth",
}


def read_line_items_with_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = read_table(spark, data_dir, "part")
    return read_table(spark, data_dir, "lineitem").join(
        parts, F.col("l_partkey") == F.col("p_partkey")
    )


def best_seller_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounted sales per country and year, with the top part by revenue and its average sale amount."""
    orders = read_orders_with_customers(spark, data_dir)
    line_items = (
        read_table(spark, data_dir, "lineitem")
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .select(
            F.col("c_nationkey").alias("country"),
            F.year("o_orderdate").alias("order_year"),
            F.col("l_partkey").alias("best_part"),
            finite_or_null(apply_discount("l_extendedprice", "l_discount")).alias(
                "amount"
            ),
        )
    )
    part_sales = line_items.dropna().groupBy("country", "order_year", "best_part")
    part_sales = part_sales.agg(
        F.sum("amount").alias("best_part_sales"),
        F.avg("amount").alias("best_part_average"),
    )
    best_seller = F.min(
        F.struct(
            -F.rint(F.col("best_part_sales") * 10_000),
            "best_part",
            "best_part_sales",
            "best_part_average",
        )
    )
    yearly_sales = part_sales.groupBy("country", "order_year").agg(
        F.sum("best_part_sales").alias("total_sales"), best_seller.alias("best")
    )
    return yearly_sales.select(
        "country",
        "order_year",
        "total_sales",
        "best.best_part",
        "best.best_part_sales",
        "best.best_part_average",
    )


def product_category_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up line counts and list value by category and product type (level 0), category (1) and grand total (2).

    Writes the categorised line items to ``categorised_sales``.
    """
    line_items = read_line_items_with_parts(spark, data_dir).select(
        "l_orderkey",
        "l_linenumber",
        "l_partkey",
        "l_quantity",
        "p_retailprice",
        recode_by_prefix("p_brand", BRAND_CATEGORIES, "Other").alias("category"),
        F.coalesce("p_type", F.lit("unknown")).alias("product_type"),
    )
    line_items = JobOutput(spark, "product_category_rollup", output_dir).table(
        "categorised_sales", line_items
    )
    type_totals = line_items.groupBy("category", "product_type").agg(
        F.count("*").alias("line_count"),
        sum_or_zero(finite_or_null(F.col("l_quantity") * F.col("p_retailprice"))).alias(
            "list_value"
        ),
    )
    totals = type_totals.rollup("category", "product_type").agg(
        F.bit_count(F.grouping_id()).alias("level"),
        F.sum("line_count").alias("line_count"),
        F.sum("list_value").alias("list_value"),
    )
    return totals.fillna("All").select("level", *type_totals.columns)
