"""Naive Bayes classifiers, each trained with a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.numeric import total
from tallyforge.operators.joins import skew_safe_join
from tallyforge.runtime import materialize

# Fraction of the largest feature variance added to every variance, to handle features that are constant in a class.
VARIANCE_SMOOTHING = 1e-9


def gaussian_log_odds(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column | None:
    """Return an expression for the log odds of label 1 vs. 0, or None if a class is missing or no feature varies."""
    aggregates = {"means": F.avg, "variances": F.var_pop, "lows": F.min, "highs": F.max}
    agg_exprs = (
        F.array(*map(aggregate, features)).alias(name)
        for name, aggregate in aggregates.items()
    )
    stats_df = (
        train_df.filter(F.col(label).isin(0, 1))
        .groupBy(label)
        .agg(F.count("*").alias("rows"), *agg_exprs)
    )
    class_stats = sorted(stats_df.collect())
    if len(class_stats) < 2:
        return None
    counts, means, variances, mins, maxs = (
        np.array([row[name] for row in class_stats]) for name in ("rows", *aggregates)
    )
    if (mins.min(axis=0) == maxs.max(axis=0)).all():
        return None

    priors = counts / counts.sum()
    overall_variances = priors @ (variances + (means - priors @ means) ** 2)
    variances += VARIANCE_SMOOTHING * overall_variances.max()

    def log_posterior(class_index: int) -> Column:
        feature_params = zip(
            features, means[class_index].tolist(), variances[class_index].tolist()
        )
        quadratic_term = total(
            F.pow(F.col(name) - mean, 2) / (2 * variance)
            for name, mean, variance in feature_params
        )
        return (
            float(
                np.log(priors[class_index]) - np.log(variances[class_index]).sum() / 2
            )
            - quadratic_term
        )

    return log_posterior(1) - log_posterior(0)


def _label_score_struct(label: Column, log_score: Column) -> Column:
    """Build a struct that sorts by descending score, then by label, so that the minimum is the best prediction."""
    return F.struct(
        F.round(-log_score, 9).alias("rank"),
        label.alias("predicted"),
        log_score.alias("log_score"),
    )


def _baseline_log_score(label_stats: Column, length: Column) -> Column:
    """Return a label's log score for ``length`` in-vocabulary tokens, none of which occurred with it in training."""
    return label_stats["log_prior"] - length * label_stats["log_tokens"]


def _find_best_baselines(lengths: DataFrame, label_stats: DataFrame) -> DataFrame:
    """For each distinct ``length``, return the label with the best baseline score as the ``fallback`` struct.

    Among labels with the same document count, only the one with the fewest tokens can rank first (or the smallest
    label if the length is 0). Since n documents allow fewer than sqrt(2n) distinct class sizes, the candidate set
    stays small regardless of the number of labels.
    """
    label_struct = F.struct("label", "log_prior", "log_tokens")
    candidate_pair = F.array(
        F.min_by(label_struct, F.struct("log_tokens", "label")), F.min(label_struct)
    )
    candidates_by_prior = label_stats.groupBy("log_prior").agg(
        candidate_pair.alias("two")
    )
    candidates = candidates_by_prior.agg(F.flatten(F.collect_list("two")))
    scores = F.transform(
        "contenders",
        lambda x: _label_score_struct(
            x["label"], _baseline_log_score(x, F.col("length"))
        ),
    )
    lengths = lengths.distinct().withColumn("contenders", candidates.scalar())
    return lengths.select("length", F.array_min(scores).alias("fallback"))


def predict_multinomial_nb(documents: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Add ``predicted`` and its ``log_score`` to documents with ``doc_id``, ``label`` and ``is_test`` columns.

    ``term_counts`` holds the materialized term counts with the same three columns. The model uses Laplace smoothing
    and is stored as a DataFrame with one row per (term, label) pair seen in training, so it scales to any number of
    terms or labels. Each document is joined only to labels it shares a term with; the rest use their baseline score.
    """
    train_df = documents.filter(~F.col("is_test"))
    if (train_size := train_df.count()) == 0:
        return documents.limit(0).withColumns(
            {"predicted": F.col("label"), "log_score": F.lit(0.0)}
        )

    model = (
        term_counts.filter(~F.col("is_test"))
        .groupBy("term", "label")
        .agg(F.sum("occurrences").alias("seen"))
    )
    # Flag one row per term so that the scoring join can also count each document's in-vocabulary tokens.
    model = skew_safe_join(
        model, model.groupBy("term").agg(F.min("label").alias("first")), ["term"]
    )
    model = materialize(
        model.select(
            "term",
            "label",
            "seen",
            (F.col("label") == F.col("first")).alias("is_first"),
        )
    )
    token_counts = model.groupBy("label").agg(F.sum("seen").alias("tokens"))
    label_stats = train_df.groupBy("label").agg(
        F.log(F.count("*") / train_size).alias("log_prior")
    )
    log_tokens = F.log(
        F.greatest(
            F.coalesce("tokens", F.lit(0)) + model.filter("is_first").count(), F.lit(1)
        )
    )
    label_stats = materialize(
        label_stats.join(token_counts, "label", "left").withColumn(
            "log_tokens", log_tokens
        )
    )

    matches = (
        term_counts.select("doc_id", "term", "occurrences")
        .join(model, "term")
        .groupBy("doc_id", "label")
    )
    matches = matches.agg(
        F.sum(F.col("occurrences") * F.log1p("seen")).alias("evidence"),
        F.sum(F.when(F.col("is_first"), F.col("occurrences"))).alias("tokens"),
    )
    matches = matches.withColumn(
        "length", F.sum("tokens").over(Window.partitionBy("doc_id"))
    )
    score = _baseline_log_score(
        F.struct("log_prior", "log_tokens"), F.col("length")
    ) + F.col("evidence")
    best_matches = matches.join(label_stats, "label").groupBy("doc_id", "length")
    best_matches = best_matches.agg(
        F.min(_label_score_struct(F.col("label"), score)).alias("best")
    )
    scored = materialize(
        documents.join(best_matches, "doc_id", "left").fillna({"length": 0})
    )
    scored = skew_safe_join(
        scored, _find_best_baselines(scored.select("length"), label_stats), ["length"]
    )
    predictions = scored.withColumn("winner", F.least("best", "fallback"))
    return predictions.select(
        *documents.columns, "winner.predicted", "winner.log_score"
    )
