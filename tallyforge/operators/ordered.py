"""Skew-safe window calculations that spread hot keys across multiple tasks.

A regular window sorts each key in a single task, and an unpartitioned window does so for the whole table.
``OrderedRows`` samples the table, range-partitions hot keys into blocks of consecutive rows, evaluates the window
within each block, and carries over only the state needed from other blocks: a running total, the last value or
the last few rows. Sampling only affects the block boundaries; results are exact for any boundaries.
Without hot keys, nothing is split and the plan is the same as for a regular window.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyforge.runtime import materialize, get_parallelism

BLOCK_COLUMN = "_block"
BLOCKS_PER_TASK = 4
MAX_BLOCKS = 16_384
SAMPLE_ROWS_PER_BLOCK = 32


@dataclass(frozen=True)
class OrderedRows:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``. Null keys form their own group.

    Chained operations share one shuffle. Rows with equal keys and sort values stay in the same block, so ``order``
    should end with a unique column. The input is read more than once: materialize it first if it is expensive.
    """

    blocks: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        sort_key = F.struct(
            _key_struct(keys).alias("key"), F.struct(*order).alias("at")
        )
        bounds = _get_hot_key_boundaries(df.select(sort_key.alias("position")))
        return cls(
            _assign_blocks(df, sort_key, bounds) if bounds else df,
            tuple(keys),
            tuple(order),
            bool(bounds),
        )

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with all computed columns added."""
        return self.blocks.drop(BLOCK_COLUMN, "_hot")

    def running_totals(self, **amounts: Column) -> Self:
        """Add the cumulative sum of each non-null amount, up to and including the current row."""
        window = self._window().rowsBetween(Window.unboundedPreceding, 0)
        local_exprs = {
            name: F.sum(amount).over(window) for name, amount in amounts.items()
        }
        block_aggs = {name: F.sum(amount) for name, amount in amounts.items()}
        return self._step(
            local_exprs,
            block_aggs,
            F.sum,
            lambda local, carry: local + F.coalesce(carry, F.lit(0)),
        )

    def numbered(self, name: str) -> Self:
        """Add a 1-based, 64-bit row number within each key."""
        return self.running_totals(**{name: F.lit(1)})

    def previous(self, **values: Column) -> Self:
        """Add the last non-null value before the current row, with unbounded lookback."""
        return self._nearest(values, F.asc, F.max_by)

    def following(self, **values: Column) -> Self:
        """Add the first non-null value after the current row, with unbounded lookahead."""
        return self._nearest(values, F.desc, F.min_by)

    def trailing(
        self, lookback: int, build_exprs: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> Self:
        """Add the window expressions from ``build_exprs``, which may read at most ``lookback`` preceding rows."""
        if not self.is_cut:
            return replace(
                self, blocks=self.blocks.withColumns(build_exprs(self._window()))
            )
        reverse_rank = F.row_number().over(self._window(F.desc))
        tails = (
            self.blocks.filter("_hot")
            .withColumn("_from_end", reverse_rank)
            .filter(F.col("_from_end") <= lookback)
        )
        # Replicate each row to every later block starting within the lookback distance, even across very short blocks.
        lookahead = (
            Window.partitionBy(_key_struct(self.keys))
            .orderBy(*self.order)
            .rowsBetween(1, lookback)
        )
        tails = tails.withColumn(
            "_borrowers",
            F.array_remove(
                F.collect_set(BLOCK_COLUMN).over(lookahead), F.col(BLOCK_COLUMN)
            ),
        )
        overlap = tails.withColumn(BLOCK_COLUMN, F.explode("_borrowers")).select(
            *self.blocks.columns
        )
        padded = self.blocks.withColumn("_own", F.lit(True)).unionByName(
            overlap.withColumn("_own", F.lit(False))
        )
        return replace(
            self,
            blocks=padded.withColumns(build_exprs(self._window()))
            .filter("_own")
            .drop("_own"),
        )

    def _window(self, direction: Callable[[str], Column] = F.asc) -> WindowSpec:
        # Partitioning by _hot lets the hot-key filter of a later step's summaries be pushed below this window.
        block_keys = (*self.keys, BLOCK_COLUMN, "_hot") if self.is_cut else self.keys
        return Window.partitionBy(*block_keys).orderBy(*map(direction, self.order))

    def _nearest(
        self, values: Mapping[str, Column], direction: Callable, agg_func: Callable
    ) -> Self:
        window = self._window(direction).rowsBetween(Window.unboundedPreceding, -1)
        local_exprs = {
            name: F.last(value, ignorenulls=True).over(window)
            for name, value in values.items()
        }
        sort_key = F.struct(*self.order)
        block_aggs = {
            name: agg_func(value, F.when(value.isNotNull(), sort_key))
            for name, value in values.items()
        }
        return self._step(
            local_exprs,
            block_aggs,
            lambda name: F.last(name, ignorenulls=True),
            F.coalesce,
            direction,
        )

    def _step(
        self,
        local_exprs: Mapping[str, Column],
        block_aggs: Mapping[str, Column],
        merge_blocks: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column] = F.asc,
    ) -> Self:
        """Evaluate ``local_exprs`` within each block and combine them with the ``block_aggs`` of preceding blocks."""
        if not self.is_cut:
            return replace(self, blocks=self.blocks.withColumns(local_exprs))
        key = _key_struct(self.keys)
        summaries = self.blocks.filter("_hot").groupBy(key.alias("_key"), BLOCK_COLUMN)
        summaries = summaries.agg(
            *(expr.alias(name) for name, expr in block_aggs.items())
        )
        window = (
            Window.partitionBy("_key")
            .orderBy(direction(BLOCK_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.struct(
            *(merge_blocks(name).over(window).alias(name) for name in block_aggs)
        )
        # Safe to broadcast: there is one row per hot key and block it spans, so fewer than 2 * MAX_BLOCKS rows.
        carry_df = F.broadcast(
            materialize(summaries.select("_key", BLOCK_COLUMN, carry.alias("_carried")))
        )
        joined = self.blocks.withColumn("_key", key).join(
            carry_df, ["_key", BLOCK_COLUMN], "left"
        )
        results = {
            name: combine(local, F.col("_carried")[name])
            for name, local in local_exprs.items()
        }
        return replace(
            self, blocks=joined.withColumns(results).drop("_key", "_carried")
        )


def _key_struct(keys: Sequence[str]) -> Column:
    """Pack the keys into a single struct for null-safe comparison."""
    return F.struct(*keys) if keys else F.struct(F.lit(0).alias("all"))


def _get_hot_key_boundaries(df: DataFrame) -> list[Row]:
    """Sample evenly spaced block boundaries and return those of hot keys, i.e. keys with more than one boundary.

    Each returned row holds the key's hash and the boundary position as JSON.
    """
    sample_size = (
        min(BLOCKS_PER_TASK * get_parallelism(df.sparkSession), MAX_BLOCKS)
        * SAMPLE_ROWS_PER_BLOCK
    )
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    ranked = sample.agg(
        F.sort_array(F.collect_list("position")).alias("sorted")
    ).select(F.posexplode("sorted"))
    bounds = ranked.filter(F.col("pos") % SAMPLE_ROWS_PER_BLOCK == 0)
    bounds = bounds.select(
        F.xxhash64("col.key").alias("key"), F.to_json("col").alias("position")
    ).collect()
    bounds_per_key = Counter(bound.key for bound in bounds)
    return [bound for bound in bounds if bounds_per_key[bound.key] > 1]


def _assign_blocks(df: DataFrame, sort_key: Column, bounds: Sequence[Row]) -> DataFrame:
    """Flag rows with hot keys and assign their block IDs by binary search.

    A row's block ID is the number of boundaries at or before it.
    """
    sort_key_type = df.select(sort_key).schema[0].dataType.toNullable()
    block_id = F.col(BLOCK_COLUMN)
    # Unlike from_json, this expression is constant-folded instead of being parsed again for every row.
    bounds_array = F.parse_json(
        F.lit(f"[{','.join(bound.position for bound in bounds)}]")
    ).cast(ArrayType(sort_key_type))
    is_hot = F.xxhash64(sort_key["key"]).isin({bound.key for bound in bounds})
    blocks = df.withColumns({"_hot": is_hot, BLOCK_COLUMN: F.lit(0)})
    blocks = blocks.withColumn(
        "_position", F.when(F.col("_hot"), sort_key.cast(sort_key_type))
    )
    for power in reversed(range(len(bounds).bit_length())):
        is_at_or_after = F.col("_position") >= F.get(
            bounds_array, block_id + (2**power - 1)
        )
        blocks = blocks.withColumn(
            BLOCK_COLUMN, block_id + F.when(is_at_or_after, 2**power).otherwise(0)
        )
    return blocks.drop("_position")
