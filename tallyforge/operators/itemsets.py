"""Frequent itemset mining with parallel FP-growth."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.joins import skew_safe_join
from tallyforge.runtime import materialize, create_local_dataframe, get_parallelism


def frequent_itemsets(baskets: DataFrame, min_support_percent: int) -> DataFrame:
    """Find the itemsets contained in at least ``min_support_percent`` percent of the non-empty baskets.

    Returns the sorted ``items``, their ``basket_count`` and the total number of non-empty baskets (``baskets``).
    """
    baskets = materialize(baskets.select("items").filter(F.size("items") > 0))
    total = baskets.count()
    if total == 0:
        return create_local_dataframe(
            baskets.sparkSession,
            [],
            "items array<string>, basket_count bigint, baskets bigint",
        )
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the threshold.
    support = (-(-min_support_percent * total // 100) - 0.5) / total
    itemsets = (
        FPGrowth(
            minSupport=support, numPartitions=get_parallelism(baskets.sparkSession)
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("basket_count"),
        F.lit(total).cast("bigint").alias("baskets"),
    )


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive ``antecedent`` -> ``consequent`` association rules, with confidence and lift, from frequent itemsets."""
    rules = itemsets.filter(F.size("items") > 1).withColumn(
        "consequent", F.explode("items")
    )
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    itemset_counts = itemsets.select("items", "basket_count")
    item_counts = itemset_counts.filter(F.size("items") == 1).withColumn(
        "items", F.col("items")[0]
    )
    rules = skew_safe_join(
        rules, itemset_counts.toDF("antecedent", "antecedent_count"), ["antecedent"]
    )
    rules = skew_safe_join(
        rules, item_counts.toDF("consequent", "consequent_count"), ["consequent"]
    )
    confidence = F.col("basket_count") / F.col("antecedent_count")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "basket_count",
        confidence.alias("confidence"),
        (confidence * F.col("baskets") / F.col("consequent_count")).alias("lift"),
    )
