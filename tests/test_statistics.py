"""Check loan distribution statistics, sampling and closed-form models against NumPy references."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallyforge.plans import loans
from tallyforge.plans.loans.book import NUMERIC_COLUMNS
from tests.support import assert_same_rows, to_pandas, load, load_csv, write_table


def test_empirical_distribution(spark, data):
    counts = load(data, "loans")["clage"].value_counts().sort_index()
    ecdf = counts.cumsum() / counts.sum()
    midpoints = (counts.cumsum() - counts / 2) / counts.sum()
    assert_same_rows(
        loans.ecdf_quantile_points(spark, data),
        zip(counts.index, counts, ecdf, midpoints.map(NormalDist().inv_cdf)),
    )


def k_squared(n, skewness, kurtosis):
    y = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    w2 = (
        math.sqrt(
            2
            * (
                3
                * (n * n + 27 * n - 70)
                * (n + 1)
                * (n + 3)
                / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
                - 1
            )
        )
        - 1
    )
    x = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(
        24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    )
    b = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / b * (2 / b + math.sqrt(1 + 4 / b**2))
    kurtosis_term = (
        (1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4)))))
        ** 2
        * 9
        * a
        / 2
    )
    return (
        math.asinh(y / math.sqrt(2 / (w2 - 1))) ** 2 / math.log(math.sqrt(w2))
        + kurtosis_term
    )


def test_normality(spark, data):
    grid, expected = np.linspace(-4, 4, 1000), []
    for column in NUMERIC_COLUMNS:
        values = np.sort(load(data, "loans")[column].dropna())
        skewness, kurtosis = (
            np.mean(((values - values.mean()) / values.std()) ** power)
            for power in (3, 4)
        )
        ecdf = np.searchsorted(
            (values - values.mean()) / values.std(ddof=1), grid, side="right"
        ) / len(values)
        ks_distance = np.abs(ecdf - [NormalDist().cdf(point) for point in grid]).max()
        expected.append(
            (
                column,
                len(values),
                skewness,
                kurtosis - 3,
                k_squared(len(values), skewness, kurtosis),
                ks_distance,
            )
        )
    assert_same_rows(loans.normality_tests(spark, data), expected)


def _lower_half_fraction(sample, population):
    return (sample["loan_id"] <= population["loan_id"].median()).mean()


def test_stratified_split_preserves_class_proportions_and_ignores_row_order(
    spark, medium, tmp_path
):
    result = to_pandas(loans.stratified_three_way_split(spark, medium))
    assert len(result) == load(medium, "loans")["bad"].count()
    for _, class_df in result.groupby("bad"):
        holdout_size = len(class_df) // 5
        assert class_df["split"].value_counts().to_dict() == {
            "test": holdout_size,
            "validation": holdout_size,
            "train": len(class_df) - 2 * holdout_size,
        }
        assert all(
            0.35 < _lower_half_fraction(split_df, class_df) < 0.65
            for _, split_df in class_df.groupby("split")
        )
    shuffled_dir = write_table(
        tmp_path, "loans", result.sample(frac=1, random_state=0).to_dict("records")
    )
    assert_same_rows(
        loans.stratified_three_way_split(spark, shuffled_dir), result.values.tolist()
    )


def test_undersampling_balances_classes(spark, medium):
    result = to_pandas(loans.majority_undersample(spark, medium))
    for _, class_df in result.groupby("bad"):
        assert (
            class_df["kept"].sum() == result["class_size"].min()
            and (class_df["class_size"] == len(class_df)).all()
        )
        assert 0.35 < _lower_half_fraction(class_df[class_df["kept"]], class_df) < 0.65


def test_audit_samples_are_spread_across_loan_ids_and_differ_by_seed(spark, medium):
    first, second = (
        to_pandas(loans.loan_audit_sample(spark, medium, seed=seed))
        for seed in range(2)
    )
    assert (
        first["loan_id"].nunique() == 100
        and 0.35 < _lower_half_fraction(first, load(medium, "loans")) < 0.65
    )
    assert first["loan_id"].isin(second["loan_id"]).sum() < 10


def test_linear_regression(spark, data, tmp_path):
    features = ["loan_amount", "mortdue", "yoj", "clage"]
    complete_df = (
        load(data, "loans")
        .dropna(subset=["home_value", *features])
        .assign(one=1.0, is_test=lambda df: df["loan_id"] % 5 == 0)
    )
    train_df = complete_df[~complete_df["is_test"]]
    weights = np.linalg.lstsq(train_df[["one", *features]], train_df["home_value"])[0]
    expected = []
    for is_test, split_df in complete_df.groupby("is_test"):
        fitted = split_df[["one", *features]] @ weights
        residual = split_df["home_value"] - fitted
        metrics = (
            np.sqrt(np.mean(residual**2)),
            residual.abs().mean(),
            1 - np.mean(residual**2) / split_df["home_value"].var(ddof=0),
        )
        expected += [
            (loan_id, is_test, *row, *metrics)
            for loan_id, *row in zip(split_df["loan_id"], fitted, residual)
        ]
    assert_same_rows(
        loans.linear_regression_diagnostics(spark, data, str(tmp_path)),
        expected,
        tolerance=1e-6,
    )
    assert sorted(load_csv(tmp_path / "coefficients")["coefficient"]) == pytest.approx(
        sorted(weights)
    )


def test_linear_regression_returns_empty_for_collinear_features(spark, tmp_path):
    rows = [
        {
            "loan_id": n,
            "home_value": n % 7,
            "loan_amount": n,
            "mortdue": 0.1 * n,
            "yoj": n * n,
            "clage": n % 3,
        }
        for n in range(40)
    ]
    assert loans.linear_regression_diagnostics(
        spark, write_table(tmp_path, "loans", rows)
    ).isEmpty()
