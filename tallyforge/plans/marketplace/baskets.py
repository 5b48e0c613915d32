"""Market basket analysis of substances sold together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.strings import case_when
from tallyforge.operators.itemsets import association_rules, frequent_itemsets
from tallyforge.operators.sets import have_same_rows
from tallyforge.plans.marketplace.scores import cas_numbers
from tallyforge.runtime import materialize
from tallyforge.sources.files import read_baskets
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

# Support thresholds in percent. Mining once at the lowest threshold covers all of them.
SUPPORT_LEVELS = (1, 5, 10, 25, 50, 90)


def _read_product_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products").select(cas_numbers().alias("items"))


def frequent_substance_sets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    basket_path: str | None = None,
) -> DataFrame:
    """Return substance itemsets with at least 1% support across products, and the highest threshold each meets.

    If ``basket_path`` is set, mines text files with one space-separated basket per line instead. Writes the
    itemsets as text to ``itemsets`` and validates the written files against the result.
    """
    baskets = (
        read_baskets(spark, basket_path)
        if basket_path
        else _read_product_baskets(spark, data_dir)
    )
    count = F.col("basket_count")
    total = F.col("baskets")
    itemsets = materialize(frequent_itemsets(baskets, SUPPORT_LEVELS[0])).select(
        F.array_join("items", " ").alias("itemset"),
        F.size("items").alias("set_size"),
        "basket_count",
        (count / total).alias("support"),
        case_when(
            (100 * count >= level * total, level) for level in reversed(SUPPORT_LEVELS)
        ).alias("highest_level"),
    )
    path = JobOutput(spark, "frequent_substance_sets", output_dir).path("itemsets")
    lines = itemsets.select(F.col("itemset").alias("value"))
    lines.write.mode("overwrite").text(path)
    if not have_same_rows(spark.read.text(path, lineSep="\n"), lines):
        raise OSError(f"The item sets written to {path} differ from those found.")
    return itemsets


def substance_association_rules(
    spark: SparkSession, data_dir: str, min_confidence: float = 0.2
) -> DataFrame:
    """Return association rules with a single-substance consequent and confidence of at least ``min_confidence``.

    Rules are generated from itemsets with at least 1% support. Set ``min_confidence`` to 0 to return all of them.
    """
    itemsets = materialize(
        frequent_itemsets(_read_product_baskets(spark, data_dir), SUPPORT_LEVELS[0])
    )
    return association_rules(itemsets, min_confidence).withColumn(
        "antecedent", F.array_join("antecedent", " ")
    )
