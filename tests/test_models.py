"""Tests for model training and evaluation on held-out data."""

import numpy as np
import pandas as pd
import pytest
from tallyforge.models import boosting
from tallyforge.models.boosting import fit_boosted_trees
from tallyforge.plans import loans, weather
from tests.support import area_under_roc, to_pandas, load, load_csv, write_table


@pytest.fixture(scope="module")
def outcomes(medium):
    return load(medium, "loans").set_index("loan_id")["bad"]


def majority_class_share(labels):
    return labels.value_counts(normalize=True).max()


def test_loan_default_models(spark, medium, outcomes, tmp_path):
    result = to_pandas(loans.loan_default_models(spark, medium, str(tmp_path))).join(
        outcomes, on="loan_id"
    )
    assert (
        len(result) == 3 * len(outcomes)
        and (result["predicted"] == (result["score"] > 0.5)).all()
    )
    assert (
        result["split"]
        == np.select(
            [result["bad"].isna(), result["loan_id"] % 10 < 3],
            ["open", "test"],
            "train",
        )
    ).all()
    accuracy = (
        load_csv(tmp_path / "evaluation").groupby(["model", "split"])["accuracy"].max()
    )
    for model, test_df in result[result["split"] == "test"].groupby("model"):
        assert area_under_roc(test_df["bad"], test_df["score"]) >= (
            0.6 if model == "tree" else 0.7
        )
        assert accuracy[model, "test"] == pytest.approx(
            (test_df["bad"] == test_df["predicted"]).mean()
        )
    assert (
        load_csv(tmp_path / "logistic_coefficients").set_index("feature")[
            "coefficient"
        ]["delinq"]
        > 0
    )
    assert load_csv(tmp_path / "tree_rules")["rule"].str.contains("debtinc").any()


def test_loan_default_models_score_dirty_data(spark, rough):
    assert to_pandas(loans.loan_default_models(spark, rough))["score"].between(
        0, 1
    ).sum() == 3 * len(load(rough, "loans"))


def test_loan_default_models_handle_rare_and_unseen_job_categories(spark, tmp_path):
    common = [{"job": f"common {i % 32}", "bad": i // 32 % 2} for i in range(1280)]
    rare = [{"job": f"rare {i // 10}", "bad": i // 10 % 2} for i in range(3000)]
    rows = [
        {"loan_id": i, "loan_amount": 1.0, **row}
        for i, row in enumerate([*common, *rare, {"job": "unseen"}])
    ]
    result = to_pandas(
        loans.loan_default_models(
            spark, write_table(tmp_path, "loans", rows), str(tmp_path)
        )
    )
    test_df = result.merge(pd.DataFrame(rows)).query(
        "split == 'test' and model == 'logistic'"
    )
    assert area_under_roc(test_df["bad"], test_df["score"]) >= 0.9 and result[
        "score"
    ].count() == 3 * len(rows)
    coefficients = load_csv(tmp_path / "logistic_coefficients").set_index("feature")[
        "coefficient"
    ]
    assert coefficients["job=rare 299"] > 1 and coefficients["job=rare 298"] < -1


def test_voting_ensemble(spark, medium, outcomes, tmp_path):
    result = to_pandas(loans.voting_ensemble(spark, medium, str(tmp_path))).join(
        outcomes, on="loan_id"
    )
    scores = result[["tree_score", "forest_score"]]
    test_df = result[result["split"] == "test"]
    assert (
        result["hard_vote"] == (result["svm_vote"] + (scores > 0.5).sum(axis=1) >= 2)
    ).all()
    assert (result["soft_vote"] == (scores.mean(axis=1) > 0.5)).all()
    accuracy = load_csv(tmp_path / "accuracy").set_index("voter")["accuracy"]
    assert len(accuracy) == 5 and accuracy["hard_vote"] == pytest.approx(
        (test_df["hard_vote"] == test_df["bad"]).mean()
    )
    assert accuracy["hard_vote"] > majority_class_share(test_df["bad"])


def test_home_value_regressors(spark, medium):
    result = to_pandas(loans.home_value_tree_regressors(spark, medium))
    assert np.isfinite(result["predicted"]).all() and result["model"].nunique() == 3
    for _, test_df in result[result["split"] == "test"].groupby("model"):
        r2 = 1 - np.mean((test_df["actual"] - test_df["predicted"]) ** 2) / test_df[
            "actual"
        ].var(ddof=0)
        assert test_df["test_r2"].iloc[0] == pytest.approx(r2) and r2 >= 0.4


def test_sky_classifiers(spark, medium, tmp_path):
    result = to_pandas(
        weather.sensor_condition_classifier(spark, medium, str(tmp_path))
    )
    assert (result["confidence"].isna() == (result["model"] == "svm")).all() and result[
        "confidence"
    ].dropna().between(0.2, 1).all()
    for _, test_df in result[result["is_test"]].groupby("model"):
        assert (
            test_df["label"] == test_df["predicted"]
        ).mean() >= majority_class_share(test_df["label"]) + 0.1
    assert load_csv(tmp_path / "evaluation")["rows"].sum() == result["is_test"].sum()
    assert load_csv(tmp_path / "class_balance")["count"].sum() == len(result) / 3


def test_boosted_sky_classifier(spark, medium, tmp_path):
    result = to_pandas(weather.boosted_sky_classifier(spark, medium, str(tmp_path)))
    test_df = result[result["is_test"]]
    stages = load_csv(tmp_path / "stages")
    assert (test_df["label"] == test_df["predicted"]).mean() >= majority_class_share(
        test_df["label"]
    ) + 0.1
    assert result["vote_share"].between(0.2, 1).all()
    np.testing.assert_allclose(
        stages["alpha"], np.log(1 / stages["weighted_error"] - 1) + np.log(4)
    )


def test_binned_boosting_matches_row_level_boosting_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(3000, 2)), columns=["x", "y"])
    pdf["target"] = np.digitize(
        pdf["x"] * pdf["y"] + rng.normal(size=3000) / 3, [-0.3, 0.3]
    )
    baseline_model = fit_boosted_trees(spark.createDataFrame(pdf), ["x", "y"], 3, 3, 2)
    monkeypatch.setattr(boosting, "CELLS_PER_TASK", 100)
    distributed_model = fit_boosted_trees(
        spark.createDataFrame(pdf), ["x", "y"], 3, 3, 2
    )
    bins = np.column_stack(
        [
            np.searchsorted(edges, pdf[name])
            for name, edges in zip("xy", baseline_model.edges)
        ]
    )
    weights = np.ones(3000)
    for stage, distributed_stage in zip(
        baseline_model.stages, distributed_model.stages, strict=True
    ):
        misclassified = stage.leaf_classes[stage.nodes(bins)] != pdf["target"]
        assert [stage.error, distributed_stage.error] == pytest.approx(
            [np.average(misclassified, weights=weights)] * 2
        )
        weights = weights * np.exp(stage.alpha * misclassified)


def test_boosting_collects_at_most_histogram_sized_results(spark, monkeypatch):
    points = pd.DataFrame(
        np.random.default_rng(0).normal(size=(3000, 4)), columns=list("wxyz")
    )
    df = spark.createDataFrame(
        points.assign(target=(points.sum(axis=1) > 0).astype(int))
    )
    collected_sizes = []

    def track_result_size(action):
        def wrapper(self):
            collected_sizes.append(len(result := action(self)))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(df), name, track_result_size(getattr(type(df), name)))
    assert (
        len(fit_boosted_trees(df, list("wxyz"), classes=2, stages=2, depth=1).stages)
        == 2
    )
    assert max(collected_sizes) <= 4 * boosting.DEFAULT_NUM_BINS * 2


def test_boosting_stops_early_on_zero_training_error(spark):
    df = spark.range(100).selectExpr("double(id % 2) AS x", "id % 2 AS target")
    assert len(fit_boosted_trees(df, ["x"], 2, 10, 3).stages) == 1
