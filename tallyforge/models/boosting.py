"""Multi-class AdaBoost with shallow decision trees (SAMME; Zhu, Zou, Rosset and Hastie, 2009).

Trees split on quantile bins. Rows with the same label and bins get the same prediction from every tree, so their
weights stay equal throughout training. The training rows are therefore pre-aggregated once into weighted cells,
and the hundreds of histogram passes scan those instead of the raw data. The cells stay on the executors; only
the histograms are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numeric import bin_index
from tallyforge.runtime import materialize

DEFAULT_NUM_BINS = 16
CELLS_PER_TASK = 50_000

# Lower bound on the error used to weight a tree. A perfect tree is clamped to it and stops boosting early.
MIN_ERROR = 1e-10


@dataclass
class BoostingStage:
    """A decision tree, stored by level, and its vote weight. Bins above a node's split threshold go to the right."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    leaf_classes: np.ndarray | None = None
    error: float = 0.0
    alpha: float = 0.0

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), int)
        row_indices = np.arange(len(bins))
        for feature, threshold in self.levels:
            node = 2 * node + (bins[row_indices, feature[node]] > threshold[node])
        return node

    def node_column(self) -> Column:
        node = F.lit(0)
        for feature, threshold in self.levels:
            node = 2 * node + (
                F.col("bins")[F.lit(feature.tolist())[node]]
                > F.lit(threshold.tolist())[node]
            ).cast("int")
        return node


class _DistributedCells:
    """Weighted training cells whose histograms are computed with Spark aggregations."""

    def __init__(self, cells: DataFrame):
        self._tasks = cells.count() // CELLS_PER_TASK + 1
        self._cells = materialize(cells.repartition(self._tasks))

    def histogram(self, stage: BoostingStage, shape: tuple[int, ...]) -> np.ndarray:
        # An explicit partition count lets Spark skip the shuffle when there is only one partition.
        cells = self._cells.coalesce(self._tasks)
        exploded = cells.select(
            stage.node_column().alias("node"), "target", "weight", F.posexplode("bins")
        )
        weight_sums = np.zeros(shape)
        for *index, weight in (
            exploded.groupBy("pos", "node", "col", "target").sum("weight").collect()
        ):
            weight_sums[*index] = weight
        return weight_sums

    def reweigh(
        self, stage: BoostingStage, correct_factor: float, incorrect_factor: float
    ) -> None:
        is_correct = F.lit(stage.leaf_classes.tolist())[stage.node_column()] == F.col(
            "target"
        )
        factor = F.when(is_correct, correct_factor).otherwise(incorrect_factor)
        self._cells = materialize(
            self._cells.withColumn("weight", F.col("weight") * factor)
        )


def _grow_tree(
    cells: _DistributedCells, num_features: int, bins: int, classes: int, depth: int
) -> BoostingStage:
    """Grow a tree by minimising weighted Gini impurity, using one (feature, node, bin, class) histogram per level."""
    stage = BoostingStage([])
    for level in range(depth):
        left_weights = cells.histogram(
            stage, (num_features, 2**level, bins, classes)
        ).cumsum(axis=2)
        child_weights = np.stack(
            [left_weights, left_weights[:, :, -1:] - left_weights], axis=3
        )
        purity = (
            (child_weights**2).sum(axis=4) / child_weights.sum(axis=4).clip(1e-300)
        ).sum(axis=3)
        feature, threshold = np.divmod(
            purity.transpose(1, 0, 2).reshape(2**level, -1).argmax(axis=1), bins
        )
        stage.levels.append((feature, threshold))
        leaf_weights = child_weights[feature, np.arange(2**level), threshold].reshape(
            -1, classes
        )
    stage.leaf_classes = leaf_weights.argmax(axis=1)
    stage.error = max(
        float(1 - leaf_weights.max(axis=1).sum() / leaf_weights.sum()), MIN_ERROR
    )
    stage.alpha = math.log((1 - stage.error) / stage.error * max(classes - 1, 1))
    return stage


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble of boosting stages, with the bin ``edges`` for each feature in ``columns``."""

    columns: Sequence[str]
    edges: Sequence[Sequence[float]]
    classes: int
    stages: Sequence[BoostingStage]

    def vote_shares(self) -> Column:
        """Return an array column with each class's fraction of the total weighted vote."""

        @F.pandas_udf("array<double>")
        def vote(features: pd.DataFrame) -> pd.Series:
            bins = np.column_stack(
                [
                    np.searchsorted(edges, features[name])
                    for name, edges in zip(self.columns, self.edges)
                ]
            )
            votes = np.zeros((len(bins), self.classes))
            row_indices = np.arange(len(bins))
            for stage in self.stages:
                votes[row_indices, stage.leaf_classes[stage.nodes(bins)]] += stage.alpha
            return pd.Series(list(votes / votes.sum(axis=1, keepdims=True)))

        return vote(F.struct(*self.columns))


def fit_boosted_trees(
    train_df: DataFrame,
    columns: Sequence[str],
    classes: int,
    stages: int,
    depth: int,
    *,
    bins: int = DEFAULT_NUM_BINS,
) -> BoostedTrees:
    """Fit up to ``stages`` trees to the class index in ``target``, stopping early on a perfect or chance-level tree."""
    bin_edges = train_df.approxQuantile(
        list(columns), [step / bins for step in range(1, bins)], 0.001
    )
    binned_features = F.array(
        *(bin_index(name, edges) for name, edges in zip(columns, bin_edges))
    )
    cell_weights = train_df.groupBy(
        binned_features.alias("bins"), F.col("target").cast("int").alias("target")
    )
    cell_weights = materialize(
        cell_weights.agg(F.count("*").cast("double").alias("weight"))
    )
    cells = _DistributedCells(cell_weights)

    fitted_stages = []
    while len(fitted_stages) < stages:
        stage = _grow_tree(cells, len(columns), bins, classes, depth)
        if stage.alpha < MIN_ERROR:
            # The tree is no better than chance. Keep it only if the ensemble would otherwise be empty.
            fitted_stages = fitted_stages or [replace(stage, alpha=MIN_ERROR)]
            break
        fitted_stages.append(stage)
        if stage.error == MIN_ERROR:
            break
        # Upweight misclassified cells by exp(alpha), then normalise to preserve the total weight.
        scale = 1 - stage.error + stage.error * math.exp(stage.alpha)
        cells.reweigh(stage, 1 / scale, math.exp(stage.alpha) / scale)
    return BoostedTrees(columns, bin_edges, classes, fitted_stages)
