"""Regression models for the value of the home securing each loan."""

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import mae, r_squared, rmse
from tallyforge.functions.numeric import linear_combination
from tallyforge.models.features import fit_all, gap_filling_assembler, with_output
from tallyforge.models.linear import fit_least_squares
from tallyforge.operators.quantiles import column_medians
from tallyforge.operators.reshape import melt
from tallyforge.operators.sampling import every_nth
from tallyforge.plans.loans.book import NUMERIC_COLUMNS, read_loans
from tallyforge.runtime import materialize, create_local_dataframe, spread
from tallyforge.sources.outputs import JobOutput

LINEAR_FEATURES = ["loan_amount", "mortdue", "yoj", "clage"]
TREE_FEATURES = [name for name in NUMERIC_COLUMNS if name != "home_value"]


def linear_regression_diagnostics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear regression for home value and return fitted values, residuals and train/test metrics.

    Writes ``coefficients``. Both outputs are empty if the training data has no unique least-squares solution.
    """
    loans = read_loans(spark, data_dir).dropna(subset=["home_value", *LINEAR_FEATURES])
    loans = loans.withColumn("is_test", every_nth("loan_id", 5))
    solution = fit_least_squares(
        loans.filter(~F.col("is_test")), LINEAR_FEATURES, "home_value"
    )
    weights, intercept = solution or (np.zeros(len(LINEAR_FEATURES)), 0.0)
    terms = zip(["intercept", *LINEAR_FEATURES], [intercept, *weights.tolist()])
    coefficients = create_local_dataframe(
        spark, terms if solution else [], "feature string, coefficient double"
    )
    JobOutput(spark, "linear_regression_diagnostics", output_dir).reports(
        coefficients=coefficients
    )

    loans_to_score = loans if solution else loans.limit(0)
    fitted = loans_to_score.withColumn(
        "fitted", linear_combination(LINEAR_FEATURES, weights, intercept)
    )
    metric_fns = {"rmse": rmse, "mae": mae, "r2": r_squared}
    metrics = fitted.groupBy("is_test").agg(
        *(fn("home_value", "fitted").alias(name) for name, fn in metric_fns.items())
    )
    residual = (F.col("home_value") - F.col("fitted")).alias("residual")
    return fitted.join(F.broadcast(metrics), "is_test").select(
        "loan_id", "is_test", "fitted", residual, *metric_fns
    )


def home_value_tree_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home value predictions and test metrics for a decision tree, random forest and gradient-boosted trees."""
    split = (
        F.when(F.isnull("actual"), "open")
        .when(every_nth("loan_id", 5), "test")
        .otherwise("train")
    )
    loans = (
        read_loans(spark, data_dir)
        .withColumnRenamed("home_value", "actual")
        .withColumn("split", split)
    )
    is_training = F.col("split") == "train"
    assembler = gap_filling_assembler(
        TREE_FEATURES, column_medians(loans.filter(is_training), TREE_FEATURES)
    )
    loans = assembler.transform(spread(loans, "loan_id")).select(
        "loan_id", "split", "actual", "features"
    )
    common_params = {
        "labelCol": "actual",
        "minInstancesPerNode": 5,
        "maxBins": 64,
        "seed": 0,
    }
    models = fit_all(
        loans.filter(is_training),
        "loan_id",
        {
            "tree": DecisionTreeRegressor(maxDepth=5, **common_params),
            "forest": RandomForestRegressor(
                numTrees=20, maxDepth=6, featureSubsetStrategy="0.6", **common_params
            ),
            "boosted": GBTRegressor(
                maxIter=10, maxDepth=4, stepSize=0.2, **common_params
            ),
        },
    )
    for name, model in models.items():
        loans = with_output(loans, model, name, F.col("prediction"))
    predictions = melt(
        materialize(loans.drop("features")),
        list(models),
        ["loan_id", "split", "actual"],
        into=("model", "predicted"),
    )
    test_metrics = (
        predictions.filter(F.col("split") == "test")
        .groupBy("model")
        .agg(
            rmse("actual", "predicted").alias("test_rmse"),
            r_squared("actual", "predicted").alias("test_r2"),
        )
    )
    scored = predictions.join(F.broadcast(test_metrics), "model", "left")
    return scored.select(
        "loan_id", "model", "split", "actual", "predicted", "test_rmse", "test_r2"
    )
