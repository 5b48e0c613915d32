"""K-prototypes clustering for mixed-type data (Huang, 1998). Reduces to k-modes when there are no numeric columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import weighted_mode
from tallyforge.functions.numeric import count_true, array_argmin, squared_distance
from tallyforge.models.kmeans import fit_kmeans
from tallyforge.runtime import materialize

MAX_ITERATIONS = 500


class Prototype(NamedTuple):
    means: tuple[float, ...]
    modes: tuple[str | None, ...]


@dataclass(frozen=True)
class KPrototypes:
    """K-prototypes estimator. The cost is squared distance plus ``mismatch_cost`` per mismatched category.

    Converges when the fraction of records changing cluster is at most ``tolerance``. Duplicate records are
    pre-aggregated into counts, and each iteration is a single aggregation over those counts.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    k: int
    mismatch_cost: float = 1.0
    tolerance: float = 0.0

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster``, that cluster's ``mode_<category>`` values and the row's ``cost`` to its prototype."""
        records = materialize(rows.groupBy(*self.numbers, *self.categories).count())
        assignment_prototypes, prototypes = self._iterate(records)
        cluster = F.col("cluster")
        modes = {
            f"mode_{name}": F.lit(
                [prototype.modes[i] for prototype in prototypes]
            ).cast("array<string>")[cluster]
            for i, name in enumerate(self.categories)
        }
        assigned = rows.withColumn(
            "cluster", array_argmin(self._costs(assignment_prototypes))
        )
        return assigned.withColumns({**modes, "cost": self._costs(prototypes)[cluster]})

    def _costs(self, prototypes: Sequence[Prototype]) -> Column:
        def compute_cost(prototype: Prototype) -> Column:
            mismatches = (
                ~F.col(name).eqNullSafe(mode)
                for name, mode in zip(self.categories, prototype.modes)
            )
            return squared_distance(
                self.numbers, prototype.means
            ) + self.mismatch_cost * count_true(mismatches)

        return F.array(*map(compute_cost, prototypes)).cast("array<double>")

    def _iterate(self, records: DataFrame) -> tuple[list[Prototype], list[Prototype]]:
        """Iterate to convergence. Return the prototypes used for cluster assignment and those recomputed from it."""
        if records.isEmpty():
            return [], []
        before = None
        current = self._topped_up(records, self._seeds(records))
        for _ in range(MAX_ITERATIONS):
            updated, reassigned_fraction = self._update(
                records, current, before or current
            )
            if before and reassigned_fraction <= self.tolerance:
                return before, current
            assignment_prototypes = current
            current = self._topped_up(records, updated)
            # If a cluster becomes empty, the old and new prototypes no longer share the same cluster indices.
            before = (
                assignment_prototypes
                if len(assignment_prototypes) == len(updated) == len(current)
                else None
            )
            if assignment_prototypes == current:
                return assignment_prototypes, current
        raise RuntimeError(
            f"The clusters still change after {MAX_ITERATIONS} iterations; allow a larger tolerance."
        )

    def _seeds(self, records: DataFrame) -> list[Prototype]:
        if not self.numbers:
            return []
        centres = fit_kmeans(records, self.numbers, [self.k], tolerance=0.1)[
            self.k
        ].centres
        return [
            Prototype(tuple(centre.tolist()), (None,) * len(self.categories))
            for centre in centres
        ]

    def _topped_up(
        self, records: DataFrame, prototypes: Sequence[Prototype]
    ) -> list[Prototype]:
        """Add the record with the highest weighted cost as a prototype until there are k or all costs are zero."""
        prototypes = list(prototypes)
        while len(prototypes) < self.k:
            weighted_cost = F.col("count") * F.coalesce(
                F.array_min(self._costs(prototypes)), F.lit(1.0)
            )
            candidate = (
                records.filter(weighted_cost > 0)
                .orderBy(weighted_cost.desc(), *self.numbers, *self.categories)
                .first()
            )
            if candidate is None:
                break
            means, modes = (
                tuple(candidate[name] for name in names)
                for names in (self.numbers, self.categories)
            )
            prototypes.append(Prototype(means, modes))
        return prototypes

    def _update(
        self,
        records: DataFrame,
        current: Sequence[Prototype],
        before: Sequence[Prototype],
    ) -> tuple[list[Prototype], float]:
        """Assign records to ``current``. Return the non-empty clusters' prototypes and the fraction reassigned."""
        assigned = records.withColumn("cluster", array_argmin(self._costs(current)))
        is_reassigned = (F.col("cluster") != array_argmin(self._costs(before))).cast(
            "int"
        )
        sum_cols = ["moved", *self.numbers]
        value_stats = (
            assigned.withColumn("moved", is_reassigned)
            .select(
                "*", F.posexplode(F.array(*self.categories)).alias("field", "value")
            )
            .groupBy("cluster", "field", "value")
            .agg(
                F.sum("count").alias("rows"),
                *(F.sum(F.col("count") * F.col(name)).alias(name) for name in sum_cols),
            )
        )
        # Each (cluster, field) row holds that field's mode; the sums are identical across a cluster's rows.
        field_stats = value_stats.groupBy("cluster", "field").agg(
            weighted_mode("value", "rows").alias("mode"),
            *(F.sum(name).alias(name) for name in ("rows", *sum_cols)),
        )
        field_stats, prototypes = sorted(field_stats.collect()), []
        for _, cluster_stats in groupby(field_stats, key=lambda row: row.cluster):
            cluster_stats = list(cluster_stats)
            means = tuple(
                cluster_stats[0][name] / cluster_stats[0].rows for name in self.numbers
            )
            prototypes.append(
                Prototype(means, tuple(row.mode for row in cluster_stats))
            )
        return prototypes, sum(row.moved for row in field_stats) / sum(
            row.rows for row in field_stats
        )
