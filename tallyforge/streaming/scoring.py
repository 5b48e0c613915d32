"""Streaming inference with a saved model."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.models.features import (
    dealt_by_id,
    gap_filling_assembler,
    probabilities,
    with_class_index,
)
from tallyforge.operators.quantiles import column_medians
from tallyforge.plans.loans.book import NUMERIC_COLUMNS, is_settled, read_loans
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.paths import exists
from tallyforge.sources.tables import stream_table
from tallyforge.streaming.runner import append_to_table


def train_default_model(loans: DataFrame) -> PipelineModel:
    """Fit a logistic regression pipeline for loan default that imputes missing values with settled-loan medians."""
    training_data = with_class_index(loans.filter(is_settled()), "bad", [0, 1])
    assembler = gap_filling_assembler(
        NUMERIC_COLUMNS, column_medians(training_data, NUMERIC_COLUMNS)
    )
    classifier = LogisticRegression(labelCol="target", regParam=1e-4, tol=1e-5)
    return Pipeline(stages=[*assembler.stages, classifier]).fit(
        dealt_by_id(training_data, "loan_id")
    )


def score_requests(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each request's score and prediction, also serialized as JSON in the ``reply`` column."""
    scored = model.transform(requests).select(
        "loan_id", probabilities()[1].alias("score")
    )
    predictions = scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    return predictions.withColumn(
        "reply", F.to_json(F.struct("loan_id", "prediction", "score"))
    )


def stream_score_and_reply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score each incoming loan with its probability of default.

    The first run trains and saves ``model``; resumed runs reuse it, so all predictions come from the same model.
    Results are appended to the ``replies`` table, which downstream jobs can read as a stream.
    """
    output = JobOutput(spark, "stream_score_and_reply", output_dir)
    if not exists(spark, output.path("replies")):
        output.model("model", train_default_model(read_loans(spark, data_dir)))
    requests = stream_table(spark, data_dir, "loans").drop("bad")
    return append_to_table(
        score_requests(requests, PipelineModel.load(output.path("model"))),
        output,
        "replies",
        interval,
    )
