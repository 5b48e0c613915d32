"""Handling of missing values, placeholders and outliers.

Column-level statistics are computed up front and embedded in the plan as literals, so applying them needs no shuffle.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions import as_column
from tallyforge.functions.numeric import clip, count_true
from tallyforge.operators.joins import skew_safe_join
from tallyforge.operators.ordered import OrderedRows
from tallyforge.operators.quantiles import Quartiles, column_medians, column_quartiles
from tallyforge.operators.ranking import top_rows_per_group
from tallyforge.operators.reshape import map_columns, melt

MISSING_FLAG_SUFFIX = "_missing"


def any_equals(values: Sequence[Column | str], placeholder: object) -> Column:
    """Check whether any of ``values`` equals the placeholder. The comparison is null-safe and never returns null."""
    return reduce(
        operator.or_, (as_column(value).eqNullSafe(placeholder) for value in values)
    )


def with_missing_flags(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.withColumns(
        {name + MISSING_FLAG_SUFFIX: F.isnull(name) for name in columns}
    )


def top_frequent_values(
    rows: DataFrame, columns: Sequence[str], count: int
) -> dict[str, list]:
    """Return each column's top ``count`` values by descending frequency, breaking ties by ascending value."""
    value_counts = melt(rows, columns).groupBy("column_name", "value").count()
    top_values = top_rows_per_group(
        value_counts, ["column_name"], [F.desc("count"), "value"], count
    ).collect()
    ranked = sorted(top_values, key=lambda row: row.place)
    return {
        name: [row.value for row in ranked if row.column_name == name]
        for name in columns
    }


def fill_with_modes(rows: DataFrame, columns: Sequence[str], default: str) -> DataFrame:
    """Fill nulls in each string column with its mode, or with ``default`` if the column is entirely null."""
    return rows.fillna(
        {
            name: (*modes, default)[0]
            for name, modes in top_frequent_values(rows, columns, 1).items()
        }
    )


def clip_and_fill(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Clip each column to its outlier fences and fill nulls with the median, or with 0 if it is entirely null."""
    quartiles = column_quartiles(rows, columns)

    def clean_column(name: str) -> Column:
        stats = quartiles.get(name, Quartiles(0.0, 0.0, 0.0))
        return F.coalesce(clip(name, *stats.fences()), F.lit(stats.median))

    return map_columns(rows, columns, clean_column)


def forward_backward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Forward-fill nulls within each group, then backward-fill any that remain."""
    previous_cols, next_cols = (
        {f"_{side}_{name}": F.col(name) for name in columns}
        for side in ("earlier", "later")
    )
    with_fill_values = (
        OrderedRows.of(rows, keys, order_by)
        .previous(**previous_cols)
        .following(**next_cols)
        .rows
    )
    filled = map_columns(
        with_fill_values,
        columns,
        lambda name: F.coalesce(name, f"_earlier_{name}", f"_later_{name}"),
    )
    return filled.select(*rows.columns)


def fill_with_group_means(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the group mean. Groups that are entirely null stay null."""
    means = rows.groupBy(*keys).agg(
        *(F.avg(name).alias(f"_mean_{name}") for name in columns)
    )
    filled = map_columns(
        skew_safe_join(rows, means, keys),
        columns,
        lambda name: F.coalesce(name, f"_mean_{name}"),
    )
    return filled.select(*rows.columns)


def within_outlier_fences(quartiles: Mapping[str, Quartiles]) -> Column:
    """Check whether every column in ``quartiles`` is within its outlier fences. Nulls are not outliers."""
    conditions = (
        F.isnull(name) | F.col(name).between(*stats.fences())
        for name, stats in quartiles.items()
    )
    return reduce(operator.and_, conditions, F.lit(True))


def sequential_quartiles(
    rows: DataFrame,
    columns: Sequence[str],
    known: Mapping[str, Quartiles] | None = None,
) -> dict[str, Quartiles]:
    """Compute quartiles column by column, excluding rows with an outlier in an earlier or ``known`` column."""
    quartiles = dict(known or {})
    for name in columns:
        quartiles |= column_quartiles(
            rows.filter(within_outlier_fences(quartiles)), [name]
        )
    return quartiles


def replace_outliers_with_median(
    rows: DataFrame, columns: Sequence[str], max_stddevs: float
) -> DataFrame:
    """Replace values more than ``max_stddevs`` sample standard deviations from the median with the median.

    Adds ``replaced_count``, the number of values replaced in each row.
    """
    medians = column_medians(rows, columns)
    stddevs = rows.agg(*(F.stddev_samp(name).alias(name) for name in columns)).first()
    outlier_conditions = {
        name: F.abs(F.col(name) - medians[name]) > max_stddevs * stddevs[name]
        for name in columns
        if stddevs[name] is not None
    }
    cleaned_cols = {
        name: F.when(is_outlier, medians[name]).otherwise(F.col(name))
        for name, is_outlier in outlier_conditions.items()
    }
    return rows.withColumn(
        "replaced_count", count_true([F.lit(False), *outlier_conditions.values()])
    ).withColumns(cleaned_cols)
