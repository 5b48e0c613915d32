"""Preprocess loans for modelling: cleaning, feature scaling and selection, splitting and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.numeric import safe_divide, row_l2_norm, row_mean, row_range
from tallyforge.operators.cleaning import (
    MISSING_FLAG_SUFFIX,
    clip_and_fill,
    fill_with_modes,
    replace_outliers_with_median,
    with_missing_flags,
)
from tallyforge.operators.profiling import correlations_with
from tallyforge.operators.ranking import top_rows
from tallyforge.operators.sampling import sample_rows, stratified_split, undersample
from tallyforge.operators.scaling import Scaler, column_moments
from tallyforge.plans.loans.book import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, read_loans
from tallyforge.runtime import create_local_dataframe
from tallyforge.sources.outputs import JobOutput

AMOUNTS = ["loan_amount", "mortdue", "home_value"]


def loan_data_treatment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clip outliers to the IQR fences and impute nulls with medians and modes, recording which values were missing.

    Writes ``treated``, which includes the label and one missing-value flag per column.
    """
    columns = [*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS]
    loans = with_missing_flags(read_loans(spark, data_dir), columns)
    cleaned = fill_with_modes(
        clip_and_fill(loans, NUMERIC_COLUMNS), CATEGORICAL_COLUMNS, default="unknown"
    )
    cleaned = JobOutput(spark, "loan_data_treatment", output_dir).table(
        "treated", cleaned
    )
    missing = F.array_compact(
        F.array(
            *(
                F.when(F.col(name + MISSING_FLAG_SUFFIX), name)
                for name in sorted(columns)
            )
        )
    )
    return cleaned.select("loan_id", *columns, missing.alias("missing_columns"))


def outliers_to_median(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Replace values more than ``num_stddevs`` standard deviations from the column median with that median."""
    return replace_outliers_with_median(
        read_loans(spark, data_dir).select("loan_id", *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        num_stddevs,
    )


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, min-max, robust and unit-norm scaling to the amount columns, and add the row mean and range."""
    loans = read_loans(spark, data_dir)
    moments = column_moments(loans, AMOUNTS)
    scalers = {
        "standard": Scaler.standard(moments),
        "minmax": Scaler.min_max(moments),
        "robust": Scaler.robust(loans, AMOUNTS),
    }
    scaled_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            *(
                scaler.scaled(name).alias(f"{method}_value")
                for method, scaler in scalers.items()
            ),
            F.coalesce(safe_divide(name, "length"), name).alias("unit_value"),
        )
        for name in AMOUNTS
    )
    row_stats = loans.withColumns(
        {
            "length": row_l2_norm(AMOUNTS),
            "row_mean": row_mean(AMOUNTS),
            "row_range": row_range(AMOUNTS),
        }
    )
    return row_stats.select(
        "loan_id", F.inline(F.array(*scaled_structs)), "row_mean", "row_range"
    ).filter(F.isnotnull("unit_value"))


def feature_screening(
    spark: SparkSession,
    data_dir: str,
    min_variance: float = 0.05,
    min_correlation: float = 0.21,
) -> DataFrame:
    """Rank numeric features by absolute correlation with default, marking those above both thresholds as selected."""
    feature_names = create_local_dataframe(
        spark, zip(NUMERIC_COLUMNS), "column_name string"
    )
    stats = feature_names.join(
        correlations_with(read_loans(spark, data_dir), NUMERIC_COLUMNS, "bad"),
        "column_name",
        "left",
    )
    abs_corr = F.abs("correlation")
    return top_rows(
        stats, [abs_corr.desc_nulls_last(), "column_name"], len(NUMERIC_COLUMNS)
    ).select(
        "column_name",
        F.coalesce("pair_count", F.lit(0)).alias("loan_count"),
        "variance_value",
        F.col("correlation").alias("target_correlation"),
        "place",
        ((F.col("variance_value") > min_variance) & (abs_corr > min_correlation))
        .eqNullSafe(True)
        .alias("is_selected"),
    )


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_loans(spark, data_dir).select("loan_id", "bad").filter(F.isnotnull("bad"))
    )


def stratified_three_way_split(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 60/20/20 train/validation/test split with exact stratification by class."""
    return stratified_split(
        _read_outcomes(spark, data_dir),
        "loan_id",
        "bad",
        {"test": 20, "validation": 20},
        "train",
        seed,
    )


def majority_undersample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Reproducibly undersample each class to the size of the minority class."""
    return undersample(_read_outcomes(spark, data_dir), "loan_id", "bad", seed)


def loan_audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of all loans for manual review."""
    return sample_rows(read_loans(spark, data_dir), "loan_id", sample_size, seed)
