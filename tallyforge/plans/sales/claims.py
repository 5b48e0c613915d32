"""Detection of suspicious patterns in member visits to providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import period_end, period_index
from tallyforge.functions.numeric import finite_or_null
from tallyforge.operators.joins import range_semi_join
from tallyforge.sources.tables import read_table

# Inclusive nation key range that identifies specialists, and the divisor that converts prices to charge units.
SPECIALIST_NATIONS = (0, 8)
PRICE_PER_CHARGE = 10_000


def two_provider_members(
    spark: SparkSession, data_dir: str, within_days: int = 60
) -> DataFrame:
    """Find members with a paid specialist visit up to ``within_days`` before or after a low-charge non-specialist visit.

    Line items represent visits, customers represent members and suppliers represent providers.
    """
    orders = read_table(spark, data_dir, "orders")
    providers = read_table(spark, data_dir, "supplier")
    line_items = read_table(spark, data_dir, "lineitem").join(
        providers, F.col("l_suppkey") == F.col("s_suppkey")
    )
    visits = line_items.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.col("o_custkey").alias("member_id"),
        F.col("l_suppkey").alias("provider_id"),
        period_index("l_shipdate", "day").alias("day"),
        (finite_or_null("l_extendedprice") / PRICE_PER_CHARGE).alias("charge"),
        F.col("s_nationkey")
        .between(*SPECIALIST_NATIONS)
        .eqNullSafe(True)
        .alias("is_specialist"),
    )
    paid_specialist_visits = visits.filter(
        F.col("is_specialist") & (F.col("charge") > 1)
    )
    low_charge_visits = visits.filter(~F.col("is_specialist") & (F.col("charge") < 1))
    return (
        range_semi_join(
            paid_specialist_visits, low_charge_visits, ["member_id"], "day", within_days
        )
        .groupBy("member_id", "provider_id")
        .agg(
            F.count("*").alias("visits"),
            period_end(F.min("day"), "day").alias("first_visit"),
        )
    )
