"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.frames import (
    checkpoint_with_shuffle_cleanup,
    text_udf,
    sanitised_text,
)
from tallyforge.llm.ftrl import FtrlOptimizer, sigmoid
from tallyforge.llm.words import ROLLING_HASH_BASE, Words, mix64, split_batches
from tallyforge.runtime import broadcast_model

HASH_BITS = 22
NUM_BUCKETS = 1 << HASH_BITS
INTERCEPT_INDEX = NUM_BUCKETS
MAX_SKIP = 2
STEM_BYTES = (4, 5, 6)

# The prior toxic rate used without labels, and the pseudo-count that smooths per-feature rates towards the base rate.
DEFAULT_TOXIC_RATE = 0.1
SMOOTHING = 10

# Features that shift the log odds of the label by less than this are dropped.
MIN_LOG_ODDS_SHIFT = 0.6


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, buckets) per feature type: words, stems, and word pairs that skip 0 to ``MAX_SKIP`` words."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - HASH_BITS)).view(np.int64)

    yield words.owners, to_buckets(words.hashes)
    for size in STEM_BYTES:
        yield words.owners, to_buckets(mix64(words.stems(size)))
    for distance in range(1, MAX_SKIP + 2):
        pairs = (
            words.hashes[:-distance] * ROLLING_HASH_BASE
            + words.hashes[distance:]
            + np.uint64(distance)
        ) * ROLLING_HASH_BASE
        starts = words.window_starts(distance + 1)
        yield words.owners[starts], to_buckets(pairs[starts])


def _deduplicate_features(
    features: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, bucket) pairs. Features are binary, so padding cannot dilute toxic terms."""
    keys = np.sort(
        np.concatenate(
            [row_indices << HASH_BITS | buckets for row_indices, buckets in features]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> HASH_BITS, (keys & (NUM_BUCKETS - 1)).astype(np.int32)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


@dataclass
class ToxicityModel:
    """Stores the non-zero ``weights`` sorted by hash bucket: usually a few hundred, and at most ``NUM_BUCKETS``."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _has_weight(self) -> np.ndarray:
        mask = np.zeros(NUM_BUCKETS, bool)
        mask[self.buckets] = True
        return mask

    def scores(self, texts: pa.Array) -> pa.Array:
        active_features = []
        for row_indices, buckets in _extract_features(Words.folded(texts)):
            hits = np.flatnonzero(self._has_weight[buckets])
            active_features.append((row_indices[hits], buckets[hits]))
        row_indices, buckets = _deduplicate_features(active_features)
        margins = np.bincount(
            row_indices,
            self.weights[np.searchsorted(self.buckets, buckets)],
            len(texts),
        )
        return pa.array(sigmoid(self.intercept + margins))


def _compute_log_odds_shifts(counts: np.ndarray, base_rate: float) -> np.ndarray:
    """Return each feature's absolute shift in smoothed label log odds (Wang and Manning, 2012), or 0 if negligible.

    Without this scaling, the thousands of neutral features in a long text would absorb the signal of its one toxic
    term. Features that occur in only one text cannot generalise, so they are also set to 0.
    """
    clean, toxic = counts
    shifts = np.abs(
        _log_odds((toxic + SMOOTHING * base_rate) / (clean + toxic + SMOOTHING))
        - _log_odds(base_rate)
    )
    return np.where(
        (clean + toxic > 1) & (shifts >= MIN_LOG_ODDS_SHIFT), shifts, 0
    ).astype(np.float32)


def _fit_shard(shard: pa.Table, optimizer: FtrlOptimizer) -> pa.Table:
    """Train on one shard of labelled texts and return the non-zero weights and the intercept."""
    examples, counts = [], np.zeros((2, NUM_BUCKETS), np.int32)
    for batch in split_batches(shard.to_batches()):
        row_indices, buckets = _deduplicate_features(
            list(_extract_features(Words.folded(batch["text"])))
        )
        examples += np.split(
            buckets, np.searchsorted(row_indices, np.arange(1, len(batch)))
        )
    order = pc.sort_indices(
        shard, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    examples, labels = [examples[row] for row in order], shard["toxic"].to_numpy()[
        order
    ]
    for example, label in zip(examples, labels):
        counts[label, example] += 1

    base_rate = (labels.sum() + DEFAULT_TOXIC_RATE) / (len(labels) + 1)
    scales = np.concatenate(
        [
            _compute_log_odds_shifts(chunk, base_rate)
            for chunk in np.split(counts, 64, axis=1)
        ]
    )
    # Remap the selected features (non-zero scale) to contiguous indices, with the intercept last.
    selected = np.flatnonzero(scales)
    index_map = np.cumsum(scales > 0, dtype=np.int32)
    examples = [
        np.append(
            index_map[features[scales[features] > 0]] - 1, np.int32(len(selected))
        )
        for features in examples
    ]
    scales = np.append(scales[selected], 1.0)
    weights = optimizer.fit(examples, labels, scales, _log_odds(base_rate)) * scales
    weights[-1] += _log_odds(base_rate)
    output_indices = np.append(np.flatnonzero(weights[:-1]), len(selected))
    return pa.table(
        {
            "bucket": np.append(selected, INTERCEPT_INDEX)[output_indices],
            "weight": weights[output_indices],
        }
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 25_000,
    shard_bytes: int = 32 << 20,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Train a model on the full texts of the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_labelled`` documents are sampled by id hash. They are hash-partitioned into shards of about
    ``shard_bytes`` of text, one task runs the ``optimizer`` on each, and the weights are averaged across shards.

    Null ids and labels are ignored, and a document with conflicting labels is treated as toxic. Identical texts are
    deduplicated by majority label, with ties counted as toxic. Without labels, the model scores every text as
    ``DEFAULT_TOXIC_RATE``.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic")
    )
    sampled_labels = (
        doc_labels.join(docs, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    sample = (
        docs.select("doc_id", sanitised_text())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
    )
    majority_label = F.round(F.avg("toxic")).cast("int").alias("toxic")
    sample = checkpoint_with_shuffle_cleanup(
        sample.agg(F.min("doc_id").alias("doc_id"), majority_label)
    )
    total_bytes = sample.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    if total_bytes is None:
        return ToxicityModel(
            np.zeros(0, np.int64), np.zeros(0), float(_log_odds(DEFAULT_TOXIC_RATE))
        )

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(shard, optimizer)

    shards = sample.withColumn(
        "shard", F.pmod(F.hash("doc_id"), math.ceil(total_bytes / shard_bytes))
    ).groupBy("shard")
    totals = shards.applyInArrow(fit, "bucket bigint, weight double").groupBy("bucket")
    totals = (
        totals.agg(F.sum("weight").alias("weight"), F.count("*").alias("shards"))
        .toArrow()
        .sort_by("bucket")
    )
    weights = totals["weight"].to_numpy() / totals["shards"][-1].as_py()
    return ToxicityModel(
        totals["bucket"].to_numpy()[:-1], weights[:-1], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is toxic. Requires no shuffle.

    Null and empty texts are scored from the intercept alone. An existing ``score`` column is replaced.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return docs.withColumn(
        "score", text_udf(lambda texts: model_broadcast.value.scores(texts), "double")
    )
