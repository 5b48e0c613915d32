"""Train and evaluate loan default classifiers."""

from functools import partial

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import accuracy
from tallyforge.models.bayes import gaussian_log_odds
from tallyforge.models.features import (
    fit_all,
    gap_filling_assembler,
    probabilities,
    tree_rules,
    with_category_features,
    with_class_index,
    with_output,
)
from tallyforge.models.forests import ForestSetting
from tallyforge.models.metrics import confusion_report, roc_curve
from tallyforge.operators.cleaning import top_frequent_values
from tallyforge.operators.quantiles import column_medians
from tallyforge.operators.reshape import melt
from tallyforge.operators.sampling import every_nth, last_digit_below
from tallyforge.plans.loans.book import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    is_settled,
    read_loans,
)
from tallyforge.runtime import (
    run_concurrently,
    materialize,
    create_local_dataframe,
    spread,
)
from tallyforge.sources.outputs import JobOutput

# Decision tree class weights for [repaid, defaulted]: a false negative costs more than a false positive.
CLASS_WEIGHTS = [0.2, 0.8]
TREE_DEPTH = 8
MAX_ITERATIONS = 50

# The underwriting heuristic flags loans with at least this many delinquent lines, or above this debt-to-income ratio.
DELINQUENCY_THRESHOLD = 1
DEBT_RATIO_THRESHOLD = 44


def _split_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read loans and assign a ``split``: 70/30 train/test for settled loans, and 'open' for the rest."""
    split = F.when(
        is_settled(), F.when(last_digit_below("loan_id", 3), "test").otherwise("train")
    ).otherwise("open")
    return with_class_index(read_loans(spark, data_dir), "bad", [0, 1]).withColumn(
        "split", split
    )


def _filter_training_set(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("split") == "train")


def _with_features(loans: DataFrame) -> DataFrame:
    assembler = gap_filling_assembler(
        NUMERIC_COLUMNS, column_medians(_filter_training_set(loans), NUMERIC_COLUMNS)
    )
    assembled = assembler.transform(spread(loans, "loan_id"))
    return assembled.select(
        "loan_id", "bad", "target", "split", *CATEGORICAL_COLUMNS, "features"
    )


def _with_all_features(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assemble numeric features and one-hot encode the reason and job values seen in training.

    Returns the encoded loans and the feature names.
    """
    train_df = _filter_training_set(loans)
    tasks = partial(_with_features, loans), partial(
        top_frequent_values, train_df, CATEGORICAL_COLUMNS, 1
    )
    assembled, modes = run_concurrently(loans.sparkSession, lambda task: task(), tasks)
    imputed = assembled.withColumns(
        {
            name: F.coalesce(name, *map(F.lit, modes[name]))
            for name in CATEGORICAL_COLUMNS
        }
    )
    encoded, feature_names = with_category_features(
        imputed, train_df, NUMERIC_COLUMNS, CATEGORICAL_COLUMNS
    )
    return materialize(encoded.drop(*CATEGORICAL_COLUMNS)), feature_names


def _predict_label(score: Column) -> Column:
    return (score > 0.5).cast("int")


def loan_default_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict default probabilities with logistic regression, a class-weighted decision tree and a random forest.

    Writes ``evaluation`` (confusion matrices and metrics per model for the training and test sets),
    ``logistic_coefficients`` and ``tree_rules``.
    """
    loans, feature_names = _with_all_features(_split_loans(spark, data_dir))
    train_df = _filter_training_set(loans).withColumn(
        "weight", F.lit(CLASS_WEIGHTS)[F.col("bad")]
    )
    models = fit_all(
        train_df,
        "loan_id",
        {
            "logistic": LogisticRegression(
                labelCol="target", maxIter=MAX_ITERATIONS, regParam=1e-4, tol=1e-5
            ),
            "tree": DecisionTreeClassifier(
                labelCol="target",
                weightCol="weight",
                maxDepth=TREE_DEPTH,
                minInstancesPerNode=10,
                seed=0,
            ),
            "forest": ForestSetting().estimator(),
        },
    )
    for name, model in models.items():
        loans = with_output(loans, model, name, probabilities()[1])
    scores = melt(
        materialize(loans.drop("features")),
        list(models),
        ["loan_id", "bad", "split"],
        into=("model", "score"),
    )
    scores = scores.withColumn("predicted", _predict_label(F.col("score")))

    logistic = models["logistic"]
    weights = enumerate(
        [logistic.intercept, *logistic.coefficients.toArray().tolist()], start=-1
    )
    coefficients = create_local_dataframe(
        spark, weights, "index bigint, coefficient double"
    ).join(feature_names, "index", "left")
    JobOutput(spark, "loan_default_models", output_dir).reports(
        evaluation=confusion_report(
            scores.filter(is_settled()), "bad", by=["model", "split"]
        ),
        logistic_coefficients=coefficients.fillna({"feature": "intercept"}).select(
            "feature", "coefficient"
        ),
        tree_rules=create_local_dataframe(
            spark,
            enumerate(tree_rules(models["tree"], feature_names), start=1),
            "line int, rule string",
        ),
    )
    return scores.select("loan_id", "model", "split", "score", "predicted")


def voting_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine a linear SVM, a decision tree and a random forest by hard voting, and the latter two by soft voting.

    Writes the test accuracy of each base model and both ensembles to ``accuracy``.
    """
    loans = _with_features(_split_loans(spark, data_dir)).drop(*CATEGORICAL_COLUMNS)
    models = fit_all(
        _filter_training_set(loans),
        "loan_id",
        {
            "svm": LinearSVC(labelCol="target", maxIter=20, regParam=0.01, tol=1e-4),
            "tree": DecisionTreeClassifier(
                labelCol="target", maxDepth=TREE_DEPTH, minInstancesPerNode=10, seed=0
            ),
            "forest": ForestSetting().estimator(),
        },
    )
    loans = with_output(
        loans, models["svm"], "svm_vote", F.col("prediction").cast("int")
    )
    for name in ("tree", "forest"):
        loans = with_output(loans, models[name], f"{name}_score", probabilities()[1])
    tree_score = F.col("tree_score")
    forest_score = F.col("forest_score")
    votes = {
        "tree_vote": _predict_label(tree_score),
        "forest_vote": _predict_label(forest_score),
        "hard_vote": _predict_label(
            (
                F.col("svm_vote")
                + _predict_label(tree_score)
                + _predict_label(forest_score)
            )
            / 3
        ),
        "soft_vote": _predict_label((tree_score + forest_score) / 2),
    }
    loans = materialize(loans.drop("features")).withColumns(votes)
    test_votes = melt(
        loans.filter(F.col("split") == "test"),
        ["svm_vote", *votes],
        ["bad"],
        into=("voter", "vote"),
    )
    JobOutput(spark, "voting_ensemble", output_dir).reports(
        accuracy=test_votes.groupBy("voter").agg(
            accuracy("bad", "vote").alias("accuracy")
        )
    )
    return loans.select(
        "loan_id",
        "split",
        "svm_vote",
        "tree_score",
        "forest_score",
        "hard_vote",
        "soft_vote",
    )


def gaussian_bayes_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gaussian naive Bayes log odds of default for settled loans with no missing numeric features."""
    complete_cases = (
        read_loans(spark, data_dir).filter(is_settled()).dropna(subset=NUMERIC_COLUMNS)
    )
    loans = complete_cases.withColumn("is_test", every_nth("loan_id", 5))
    log_odds = gaussian_log_odds(
        loans.filter(~F.col("is_test")), NUMERIC_COLUMNS, "bad"
    )
    if log_odds is None:
        loans, log_odds = loans.limit(0), F.lit(0.0)
    scored = loans.select("loan_id", "is_test", log_odds.alias("log_odds"))
    return scored.withColumn("predicted", (F.col("log_odds") > 0).cast("int"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix and metrics of the rule-based baseline for predicting default."""
    is_flagged = (F.col("delinq") >= DELINQUENCY_THRESHOLD) | (
        F.col("debtinc") > DEBT_RATIO_THRESHOLD
    )
    loans = (
        read_loans(spark, data_dir)
        .filter(is_settled())
        .withColumn("predicted", F.when(is_flagged, 1).otherwise(0))
    )
    return confusion_report(loans, "bad", classes=[0, 1]).withColumnRenamed(
        "rows", "loan_count"
    )


def roc_curve_auc(
    spark: SparkSession, data_dir: str, score_col: str = "debtinc"
) -> DataFrame:
    """Compute the full ROC curve and exact AUC using ``score_col`` as the risk score."""
    return roc_curve(
        read_loans(spark, data_dir).filter(is_settled()).dropna(subset=score_col),
        "bad",
        score_col,
    )
