"""Join operators that Spark does not provide directly. All of them avoid a full Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from tallyforge.functions.numeric import floor_divide
from tallyforge.operators.ordered import OrderedRows
from tallyforge.runtime import materialize, partition_by

MAX_BROADCAST_KEYS = 200_000


def with_global_aggregates(
    df: DataFrame, *aggregates: Column, of: DataFrame | None = None
) -> DataFrame:
    """Add global aggregates over ``df`` (or ``of``, if given) to every row using a scalar subquery."""
    subquery = (df if of is None else of).agg(F.struct(*aggregates)).scalar()
    return df.withColumn("_overall", subquery).select(*df.columns, "_overall.*")


def skew_safe_join(
    facts: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to fact rows with potentially skewed keys, using null-safe equality.

    Spark would normally reuse the aggregate's partitioning for the join, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. A null-safe join gives each side its own shuffle, which AQE can split.
    A small enough summary is still broadcast.
    """
    key_aliases = {name: f"_{name}_of_summary" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return facts.join(summary.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def skew_safe_join_broadcast(
    facts: DataFrame, summary: DataFrame, on: Sequence[str], limit: int | None = None
) -> DataFrame:
    """Run an inner ``skew_safe_join`` for facts that are cheap to recompute but too large to shuffle or persist.

    ``summary`` must hold each key's fact count in ``rows``. Roughly the ``limit`` most frequent keys are broadcast,
    and only the facts for the remaining keys are shuffled and materialized. The result can therefore be read
    repeatedly without a shuffle.
    """
    summary, limit = materialize(summary), limit or MAX_BROADCAST_KEYS
    if (num_keys := summary.count()) <= limit:
        return skew_safe_join(facts, F.broadcast(summary.drop("rows")), on)
    cutoff = summary.agg(
        F.percentile_approx("rows", 1 - limit / num_keys, 100 * num_keys // limit)
    ).first()[0]
    hot_df, cold_df = (
        summary.where(cond).drop("rows")
        for cond in (F.col("rows") > cutoff, F.col("rows") <= cutoff)
    )
    shuffled = materialize(
        skew_safe_join(
            skew_safe_join(facts, F.broadcast(hot_df), on, "left_anti"), cold_df, on
        )
    )
    return skew_safe_join(facts, F.broadcast(hot_df), on).unionByName(shuffled)


def explode_range(count: Column | int) -> Column:
    """Explode each row into one row per integer from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))


def tiles(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``. Each group goes to one task, so the caller must bound its size.

    Columns are re-aliased to avoid ambiguous references when both sides derive from the same DataFrame.
    """
    left, right = (
        partition_by(df, *keys).toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left.cogroup(right)


def range_semi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], col: str, radius: int
) -> DataFrame:
    """Return the ``left`` rows that have a ``right`` row with the same keys and an integer ``col`` within ``radius``.

    The right side is aggregated to one interval per key and bucket of width ``radius`` + 1, so each left row is
    compared with at most three intervals regardless of how many right rows are in range.
    """
    bucket = floor_divide(col, radius + 1).alias("_stretch")
    intervals = right.groupBy(*on, bucket).agg(
        (F.min(col) - radius).alias("_from"), (F.max(col) + radius).alias("_to")
    )
    intervals = intervals.withColumn(
        "_stretch", F.explode(F.sequence(F.col("_stretch") - 1, F.col("_stretch") + 1))
    )
    keys_match = [
        F.col(f"row.{name}") == F.col(f"span.{name}") for name in (*on, "_stretch")
    ]
    in_range = F.col(f"row.{col}").between(F.col("_from"), F.col("_to"))
    matched = (
        left.select("*", bucket)
        .alias("row")
        .join(intervals.alias("span"), [*keys_match, in_range], "left_semi")
    )
    return matched.drop("_stretch")


def range_lookup(values: DataFrame, intervals: DataFrame) -> DataFrame:
    """For each distinct ``value``, return the smallest ``label`` among intervals with ``low`` <= value <= ``high``.

    Intervals may overlap. Values and interval bounds are ranked together, and each interval is decomposed into
    dyadic ranges of 1, 2, 4, ... ranks, at most two per level. Each value falls in one range per level, so an
    equi-join on the range finds its intervals using O(n log n) rows. Unmatched values are dropped.
    """
    points = values.select("value", F.lit(True).alias("is_asked")).unionByName(
        intervals.select(
            F.explode(F.array("low", "high")).alias("value"),
            F.lit(False).alias("is_asked"),
        )
    )
    points = materialize(
        points.groupBy("value").agg(F.bool_or("is_asked").alias("is_asked"))
    )
    ranks = materialize(OrderedRows.of(points, [], ["value"]).numbered("rank").rows)
    level = F.explode(F.sequence(F.lit(0), F.lit(ranks.count().bit_length()))).alias(
        "level"
    )
    for bound in ("low", "high"):
        intervals = intervals.join(
            ranks.select(
                F.col("value").alias(bound), F.col("rank").alias(f"{bound}_rank")
            ),
            bound,
        )

    first = F.expr("shiftright(low_rank - 1, level) + 1")
    last = F.expr("shiftright(high_rank + 1, level) - 1")
    ranges = (
        intervals.select("*", level)
        .where(first <= last)
        .withColumn("range", F.explode(F.array(first, last)))
    )
    labels = ranges.groupBy("level", "range").agg(F.min("label").alias("label"))
    queries = ranks.where("is_asked").select("value", "rank", level)
    queries = queries.withColumn("range", F.expr("shiftright(rank, level)"))
    return (
        skew_safe_join(queries, labels, ["level", "range"])
        .groupBy("value")
        .agg(F.min("label").alias("label"))
    )
