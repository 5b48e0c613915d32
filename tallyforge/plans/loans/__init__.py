"""Profiling, preprocessing and modelling jobs for the home equity loan dataset."""

from tallyforge.plans.loans.defaults import (
    classification_report,
    gaussian_bayes_classifier,
    loan_default_models,
    roc_curve_auc,
    voting_ensemble,
)
from tallyforge.plans.loans.preparation import (
    feature_scaling,
    feature_screening,
    loan_audit_sample,
    loan_data_treatment,
    majority_undersample,
    outliers_to_median,
    stratified_three_way_split,
)
from tallyforge.plans.loans.profile import (
    categorical_profile_by_outcome,
    categorical_value_counts,
    correlation_matrix,
    default_crosstab_margins,
    ecdf_quantile_points,
    kernel_density_curve,
    missingness_correlation,
    missingness_patterns,
    normality_tests,
    numeric_profile_by_group,
)
from tallyforge.plans.loans.valuation import (
    home_value_tree_regressors,
    linear_regression_diagnostics,
)

__all__ = [
    "categorical_profile_by_outcome",
    "categorical_value_counts",
    "classification_report",
    "correlation_matrix",
    "default_crosstab_margins",
    "ecdf_quantile_points",
    "feature_scaling",
    "feature_screening",
    "gaussian_bayes_classifier",
    "home_value_tree_regressors",
    "kernel_density_curve",
    "linear_regression_diagnostics",
    "loan_audit_sample",
    "loan_data_treatment",
    "loan_default_models",
    "majority_undersample",
    "missingness_correlation",
    "missingness_patterns",
    "normality_tests",
    "numeric_profile_by_group",
    "outliers_to_median",
    "roc_curve_auc",
    "stratified_three_way_split",
    "voting_ensemble",
]
