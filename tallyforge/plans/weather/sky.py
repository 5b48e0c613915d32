"""Classifiers that predict sky condition from a station's other sensors."""

from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyforge.functions.numeric import linear_combination, array_argmax
from tallyforge.models.boosting import DEFAULT_NUM_BINS, fit_boosted_trees
from tallyforge.models.features import (
    MAX_CLASSES,
    assembled,
    class_at,
    distinct_classes,
    fit_all,
    probabilities,
    with_class_index,
    with_output,
)
from tallyforge.models.metrics import confusion_report
from tallyforge.operators.reshape import melt
from tallyforge.operators.sampling import every_nth, last_digit_below
from tallyforge.operators.scaling import standardise
from tallyforge.plans.weather.readings import SENSORS, read_readings
from tallyforge.runtime import (
    MAX_CONCURRENT_JOBS,
    materialize,
    create_local_dataframe,
    spread,
)
from tallyforge.sources.outputs import JobOutput

HIDDEN_UNITS = 8


def _load_examples(
    spark: SparkSession, data_dir: str, is_test: Column, max_classes: int
) -> tuple[DataFrame, list[int]]:
    """Return the labelled readings with no missing sensor values, and the classes in the training split."""
    readings = read_readings(spark, data_dir).withColumnRenamed(
        "sky_condition", "label"
    )
    readings = readings.select(
        "reading_id", is_test.alias("is_test"), "label", *SENSORS
    ).dropna()
    readings = materialize(spread(readings, "reading_id"))
    classes = distinct_classes(readings.filter(~F.col("is_test")), "label", max_classes)
    return with_class_index(readings, "label", classes), classes


def sensor_condition_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each reading's sky condition with logistic regression, a linear SVM and a multilayer perceptron.

    Writes ``class_balance``, and ``evaluation`` with each model's test confusion matrix and accuracy. One-vs-rest
    fits one model per class, so data with more than ``max_classes`` classes is rejected.
    """
    readings, classes = _load_examples(
        spark, data_dir, every_nth("reading_id", 5), max_classes
    )
    is_training = ~F.col("is_test")
    readings = assembled(
        standardise(readings, SENSORS, fit_on=readings.filter(is_training)), SENSORS
    )
    layers = [len(SENSORS), HIDDEN_UNITS, len(classes)]
    linear_svc = LinearSVC(maxIter=15, regParam=0.01, tol=1e-3)
    models = fit_all(
        readings.filter(is_training).select("reading_id", "features", "target"),
        "reading_id",
        {
            "logistic": LogisticRegression(
                labelCol="target", family="multinomial", maxIter=50, tol=1e-4
            ),
            "svm": OneVsRest(
                classifier=linear_svc,
                labelCol="target",
                parallelism=MAX_CONCURRENT_JOBS,
            ),
            "network": MultilayerPerceptronClassifier(
                labelCol="target", layers=layers, maxIter=30, tol=1e-4, seed=0
            ),
        },
    )

    def build_prediction(scores: Column, confidence: Column) -> Column:
        return F.struct(
            class_at(array_argmax(scores), classes).alias("predicted"),
            confidence.alias("confidence"),
        )

    # OneVsRestModel scores with row-wise Python UDFs, so compute its linear margins as native expressions instead.
    margins = F.array(
        *(
            linear_combination(SENSORS, model.coefficients.toArray(), model.intercept)
            for model in models["svm"].models
        )
    )
    scored = readings.withColumn(
        "svm", build_prediction(margins, F.lit(None).cast("double"))
    )
    for name in ("logistic", "network"):
        scored = with_output(
            scored,
            models[name],
            name,
            build_prediction(probabilities(), F.array_max(probabilities())),
        )
    id_cols = ["reading_id", "is_test", "label"]
    predictions = melt(
        materialize(scored.select(*id_cols, *models)),
        list(models),
        id_cols,
        into=("model", "verdict"),
    )
    predictions = predictions.select(
        "reading_id", "model", "is_test", "label", "verdict.*"
    )

    share = F.col("count") / F.sum("count").over(Window.partitionBy("is_test"))
    JobOutput(spark, "sensor_condition_classifier", output_dir).reports(
        class_balance=readings.groupBy("is_test", "label")
        .count()
        .withColumn("share", share),
        evaluation=confusion_report(
            predictions.filter("is_test"), "label", by=["model"]
        ),
    )
    return predictions


def boosted_sky_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: int = 100,
    depth: int = 3,
    bins: int = DEFAULT_NUM_BINS,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict each reading's sky condition with an AdaBoost ensemble of shallow decision trees.

    Split candidates are ``bins`` quantiles per sensor. Histogram size grows with the class count, so data with more
    than ``max_classes`` classes is rejected. Writes each stage's weighted error and vote weight to ``stages``.
    """
    readings, classes = _load_examples(
        spark, data_dir, last_digit_below("reading_id", 3), max_classes
    )
    model = fit_boosted_trees(
        readings.filter(~F.col("is_test")),
        SENSORS,
        len(classes),
        stages,
        depth,
        bins=bins,
    )
    history = (
        (number, stage.error, stage.alpha)
        for number, stage in enumerate(model.stages, start=1)
    )
    JobOutput(spark, "boosted_sky_classifier", output_dir).reports(
        stages=create_local_dataframe(
            spark, history, "stage int, weighted_error double, alpha double"
        )
    )
    return readings.withColumn("votes", model.vote_shares()).select(
        "reading_id",
        "is_test",
        "label",
        class_at(array_argmax("votes"), classes).alias("predicted"),
        F.array_max("votes").alias("vote_share"),
    )
