"""Profile the loan dataset: distributions, missing values and correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numeric import safe_divide
from tallyforge.operators.distributions import (
    empirical_distribution,
    kernel_density,
    compute_normality_stats,
)
from tallyforge.operators.joins import with_global_aggregates
from tallyforge.operators.profiling import (
    describe_categories,
    describe_values,
    missing_patterns,
    pairwise_null_correlations,
    pairwise_correlations,
    value_counts,
)
from tallyforge.operators.reshape import melt
from tallyforge.plans.loans.book import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    is_settled,
    read_loans,
)
from tallyforge.runtime import spread

STRONG_CORRELATION = 0.5

# Aggregation levels of the cube over job and reason, indexed by grouping ID.
CROSSTAB_LEVELS = ["cell", "job", "reason", "total"]


def numeric_profile_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive and box-plot statistics for each numeric column, overall and by ``job``."""
    groups = F.array_compact(F.array(F.lit("all"), F.concat(F.lit("job="), "job")))
    loans = spread(read_loans(spark, data_dir), "loan_id").withColumn(
        "group_name", F.explode(groups)
    )
    return describe_values(
        melt(loans, NUMERIC_COLUMNS, ["group_name"]), ["group_name", "column_name"]
    )


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's count and proportion. ``balance`` is 1 when a column's classes are equally frequent."""
    return value_counts(
        read_loans(spark, data_dir), [*CATEGORICAL_COLUMNS, "bad"]
    ).select(
        "column_name",
        F.col("value").alias("category"),
        F.col("rows").alias("loan_count"),
        "share",
        "distinct_values",
        (F.col("share") * F.col("distinct_values")).alias("balance"),
        (F.col("value") == F.col("mode_value")).alias("is_mode"),
    )


def categorical_profile_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each categorical column for repaid and defaulted loans."""
    return describe_categories(
        read_loans(spark, data_dir).filter(is_settled()),
        CATEGORICAL_COLUMNS,
        by=["bad"],
    )


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the columns' null indicators."""
    return pairwise_null_correlations(read_loans(spark, data_dir))


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of loans for each observed combination of null columns."""
    patterns = with_global_aggregates(
        missing_patterns(read_loans(spark, data_dir)), F.sum("rows").alias("total")
    )
    return patterns.select(
        "missing_columns",
        F.col("rows").alias("loan_count"),
        safe_divide("rows", "total").alias("share"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation of numeric columns, and flag strongly correlated pairs."""
    pairs = pairwise_correlations(
        spread(read_loans(spark, data_dir), "loan_id"), NUMERIC_COLUMNS
    )
    return pairs.withColumn(
        "is_strong", (F.abs("correlation") > STRONG_CORRELATION).eqNullSafe(True)
    )


def default_crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate repaid and defaulted loans by job and reason, with marginal and grand totals."""
    loans = (
        read_loans(spark, data_dir)
        .filter(is_settled())
        .dropna(subset=CATEGORICAL_COLUMNS)
    )
    counts = loans.groupBy("job", "reason").agg(
        F.count("*").alias("loans"), F.sum("bad").alias("defaults")
    )
    totals = counts.cube("job", "reason").agg(
        F.lit(CROSSTAB_LEVELS)[F.grouping_id()].alias("level"),
        (F.sum("loans") - F.sum("defaults")).alias("repaid"),
        F.sum("defaults").alias("defaulted"),
        F.sum("loans").alias("loan_count"),
        (F.sum("defaults") / F.sum("loans")).alias("default_share"),
    )
    return totals.fillna("All").select(
        "level", "job", "reason", "repaid", "defaulted", "loan_count", "default_share"
    )


def kernel_density_curve(
    spark: SparkSession, data_dir: str, num_points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of the loan amount for each outcome."""
    amounts = (
        read_loans(spark, data_dir)
        .select("bad", F.col("loan_amount").alias("value"))
        .dropna()
    )
    return kernel_density(amounts, ["bad"], num_points).withColumnRenamed(
        "at", "amount"
    )


def ecdf_quantile_points(
    spark: SparkSession, data_dir: str, column: str = "clage"
) -> DataFrame:
    """Compute a column's empirical CDF and normal Q-Q plot points."""
    values = read_loans(spark, data_dir).select(F.col(column).alias("value")).dropna()
    return empirical_distribution(values).withColumnsRenamed(
        {"value": column, "rows": "loan_count"}
    )


def normality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normality statistics for each numeric column from its skewness, kurtosis and empirical CDF."""
    return compute_normality_stats(
        melt(spread(read_loans(spark, data_dir), "loan_id"), NUMERIC_COLUMNS),
        ["column_name"],
    )
