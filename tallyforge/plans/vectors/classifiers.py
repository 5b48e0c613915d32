"""K-nearest-neighbour and nearest-centroid vector classifiers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import accuracy
from tallyforge.functions.numeric import is_finite
from tallyforge.operators.joins import with_global_aggregates
from tallyforge.operators.neighbours import find_nearest_neighbours
from tallyforge.operators.scaling import standardise_vectors
from tallyforge.runtime import materialize, spread
from tallyforge.sources.files import read_fixed_width_vectors
from tallyforge.sources.tables import SCHEMAS, read_table

DIMENSIONS = 64


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Keep embeddings of length ``dimensions`` with only finite values, cast to doubles as ``position``."""
    is_valid = (F.size("embedding") == dimensions) & F.forall("embedding", is_finite)
    return vectors.filter(is_valid).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("position")
    )


def predict_knn(
    training: DataFrame, test: DataFrame, dimensions: int, k_values: Sequence[int]
) -> DataFrame:
    """Predict each test vector's label by plurality vote of its k nearest training vectors, for each k.

    Each dataset is standardised using its own statistics. Ties resolve to the smallest label. A correct prediction
    among t tied labels gets a ``credit`` of 1/t, the expected score of a random tie-break, and ``accuracy`` is the
    mean credit per k.
    """
    training, test = (
        standardise_vectors(
            _filter_valid_vectors(df.dropna(subset="label"), dimensions), "position"
        )
        for df in (training, test)
    )
    neighbours = find_nearest_neighbours(
        spread(test, "vec_id"),
        training.select("position", "label", "vec_id"),
        dimensions,
        max(k_values),
    )
    neighbours = materialize(
        neighbours.select("vec_id", "label", F.col("neighbours.label").alias("voters"))
    )
    votes = neighbours.withColumn("k", F.explode(F.lit(list(k_values)))).withColumn(
        "voters", F.slice("voters", 1, F.col("k"))
    )

    def count_votes(label: Column) -> Column:
        return F.size(
            F.filter("voters", lambda neighbour_label: neighbour_label == label)
        )

    votes = votes.withColumn("most", F.array_max(F.transform("voters", count_votes)))
    votes = votes.withColumn(
        "winners",
        F.filter(
            F.array_distinct("voters"),
            lambda label: count_votes(label) == F.col("most"),
        ),
    )
    predicted = F.array_min("winners")
    credit = F.when(predicted == F.col("label"), 1 / F.size("winners")).otherwise(0.0)
    predictions = votes.select(
        "vec_id", "k", predicted.alias("predicted"), credit.alias("credit")
    )
    accuracies = predictions.groupBy("k").agg(F.avg("credit").alias("accuracy"))
    return predictions.join(F.broadcast(accuracies), "k").select(
        *predictions.columns, "accuracy"
    )


def nearest_neighbour_classifier(
    spark: SparkSession, data_dir: str, max_k: int = 8
) -> DataFrame:
    """Hold out every fifth embedding and classify it with exact k-NN for each k up to ``max_k``."""
    vectors = read_table(spark, data_dir, "embeddings")
    is_test = F.col("vec_id") % 5 == 0
    return predict_knn(
        vectors.filter(~is_test),
        vectors.filter(is_test),
        DIMENSIONS,
        range(1, max_k + 1),
    )


def _read_vectors(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["embeddings"]).parquet(path)
    return materialize(
        read_fixed_width_vectors(spark, path).withColumn(
            "vec_id", F.monotonically_increasing_id()
        )
    )


def classify_vector_files(
    spark: SparkSession, training_path: str, test_path: str, k: int = 1
) -> DataFrame:
    """Classify the vectors in a test file by their k nearest neighbours in a training file.

    Each file is either ``.parquet`` with the embeddings schema or headerless fixed-width text with the label in
    the last column. The dimension is inferred from the most frequent training vector length.
    """
    training = _read_vectors(spark, training_path)
    test = _read_vectors(spark, test_path)
    dimensions = training.agg(F.mode(F.size("embedding"), deterministic=True)).first()[
        0
    ]
    return predict_knn(training, test, dimensions or DIMENSIONS, [k])


def nearest_centroid_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding, labelled or not, to the class with the nearest centroid."""
    vectors = _filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), DIMENSIONS
    )
    mean = F.expr(
        f"array({', '.join(f'avg(position[{i}])' for i in range(DIMENSIONS))})"
    )
    centroids = (
        vectors.dropna(subset="label")
        .groupBy(F.col("label").alias("predicted"))
        .agg(mean.alias("position"))
    )
    predictions = find_nearest_neighbours(
        vectors, materialize(centroids), DIMENSIONS, k=1
    )
    predictions = materialize(
        predictions.select("vec_id", "label", F.inline("neighbours"))
    )
    scored = with_global_aggregates(
        predictions, accuracy("label", "predicted").alias("accuracy")
    )
    return scored.select("vec_id", "predicted", "distance", "accuracy")
