"""Reshaping between long and wide formats, and column selection by name or type."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    into: tuple[str, str] = ("column_name", "value"),
) -> DataFrame:
    """Unpivot ``columns`` into one (column name, value) row per non-null value, keeping ``id_cols``."""
    stack_args = [arg for name in columns for arg in (F.lit(name), F.col(name))]
    return df.select(
        *id_cols, F.stack(F.lit(len(columns)), *stack_args).alias(*into)
    ).filter(F.isnotnull(into[1]))


def explode_column_pairs(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    *,
    diagonal: bool = False
) -> DataFrame:
    """Explode each row into one row per pair of ``columns``, with indices ``a`` <= ``b`` and values ``x`` and ``y``.

    A narrow aggregation over these rows stays within codegen limits, which one aggregate per pair would exceed.
    """
    array_df = df.select(*id_cols, F.array(*columns).alias("values"))
    exploded = array_df.select("*", F.posexplode_outer("values").alias("a", "x"))
    pairs = exploded.select(
        *id_cols, "a", "x", F.posexplode_outer("values").alias("b", "y")
    )
    return pairs.filter(
        F.col("a") <= F.col("b") if diagonal else F.col("a") < F.col("b")
    )


def pivot_wider(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    values: Sequence,
    agg_expr: Column,
) -> DataFrame:
    """Pivot to one row per key and one column per value. Explicit values save a scan and bound the column count."""
    return df.groupBy(*keys).pivot(pivot_col, list(values)).agg(agg_expr)


def transpose(
    df: DataFrame, keys: Sequence[str], pivot_col: str, values: Sequence
) -> DataFrame:
    """For each key, unpivot the other columns into rows (``column_name``) and pivot ``pivot_col`` into columns."""
    measures = [name for name in df.columns if name not in (*keys, pivot_col)]
    return pivot_wider(
        melt(df, measures, [*keys, pivot_col]),
        [*keys, "column_name"],
        pivot_col,
        values,
        F.max("value"),
    )


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, storing each one's dictionary key in ``label_col``."""
    labelled = (df.withColumn(label_col, F.lit(label)) for label, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def map_columns(
    df: DataFrame, columns: Sequence[str], func: Callable[[str], Column]
) -> DataFrame:
    """Replace each of ``columns`` with ``func(name)`` in a single projection."""
    return df.withColumns({name: func(name) for name in columns})


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Replace dots in flattened column names with underscores, since Spark parses dots as struct field access."""
    return df.toDF(*(name.replace(".", "_") for name in df.columns))


def drop_columns_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))
