"""Pseudo-random samples and splits that depend only on row ids and a seed.

Results are deterministic across runs and independent of partitioning, so task retries are safe.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.numeric import floor_divide
from tallyforge.functions.strings import case_when
from tallyforge.operators.joins import skew_safe_join, with_global_aggregates
from tallyforge.operators.ordered import OrderedRows
from tallyforge.runtime import get_parallelism


def every_nth(id_col: str, n: int) -> Column:
    """Return a holdout predicate that selects ids divisible by ``n``."""
    return F.col(id_col) % n == 0


def last_digit_below(id_col: str, digit: int) -> Column:
    """Return a holdout predicate that selects ids whose last digit is less than ``digit``."""
    return F.abs(F.col(id_col) % 10) < digit


def random_hash(id_col: str, seed: Column | int) -> Column:
    """Return a seeded 64-bit hash of the row id."""
    return F.xxhash64(F.lit(seed), id_col)


def random_fold(id_col: str, num_folds: int, seed: int = 0) -> Column:
    return F.pmod(random_hash(id_col, seed), F.lit(num_folds)).cast("int")


def sample_rows(df: DataFrame, id_col: str, size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``size`` rows, or return all rows if there are fewer."""
    return df.orderBy(random_hash(id_col, seed), id_col).limit(size)


def with_random_rank(
    df: DataFrame, id_col: str, by: Sequence[str], seed: Column | int = 0
) -> DataFrame:
    """Add ``draw``, each row's 1-based pseudo-random rank within its group."""
    hashed = df.withColumn("_lot", random_hash(id_col, seed))
    return (
        OrderedRows.of(hashed, by, ["_lot", id_col]).numbered("draw").rows.drop("_lot")
    )


def random_holdouts(
    df: DataFrame, id_col: str, size: int, num_repeats: int
) -> dict[int, Column]:
    """Map each repetition, numbered from 1, to a predicate that selects exactly ``size`` pseudo-random rows."""
    seeded = df.select(
        id_col, F.explode(F.sequence(F.lit(1), F.lit(num_repeats))).alias("seed")
    )
    cutoffs = with_random_rank(seeded, id_col, ["seed"], F.col("seed")).filter(
        F.col("draw") == size
    )
    holdouts = dict.fromkeys(range(1, num_repeats + 1), F.lit(False))
    for seed, cutoff_hash, cutoff_id in cutoffs.select(
        "seed", random_hash(id_col, F.col("seed")), id_col
    ).collect():
        row_hash = random_hash(id_col, seed)
        holdouts[seed] = (row_hash < cutoff_hash) | (
            (row_hash == cutoff_hash) & (F.col(id_col) <= cutoff_id)
        )
    return holdouts


def _class_sizes(df: DataFrame, label_col: str) -> DataFrame:
    return df.groupBy(label_col).agg(F.count("*").alias("class_size"))


def stratified_split(
    df: DataFrame,
    id_col: str,
    label_col: str,
    percentages: Mapping[str, int],
    default_split: str,
    seed: int = 0,
) -> DataFrame:
    """Add ``split``. Each split gets its percentage of every class, rounded down; ``default_split`` gets the rest."""
    ranked = skew_safe_join(
        with_random_rank(df, id_col, [label_col], seed),
        _class_sizes(df, label_col),
        [label_col],
    )
    cases, cutoff = [], F.lit(0)
    for name, percent in percentages.items():
        cutoff = cutoff + floor_divide(F.col("class_size") * percent, 100)
        cases.append((F.col("draw") <= cutoff, name))
    return ranked.select(*df.columns, case_when(cases, default_split).alias("split"))


def undersample(df: DataFrame, id_col: str, label_col: str, seed: int = 0) -> DataFrame:
    """Add ``class_size`` and a ``kept`` flag marking a sample of each class the size of the minority class."""
    sizes = with_global_aggregates(
        _class_sizes(df, label_col), F.min("class_size").alias("smallest")
    )
    ranked = skew_safe_join(
        with_random_rank(df, id_col, [label_col], seed), sizes, [label_col]
    )
    return ranked.select(
        *df.columns, "class_size", (F.col("draw") <= F.col("smallest")).alias("kept")
    )


def with_permuted_column(
    df: DataFrame, id_col: str, input_col: str, output_col: str, num_repeats: int
) -> DataFrame:
    """Replicate the rows, adding a new pseudo-random permutation of ``input_col`` as ``output_col`` per ``repeat``.

    Rows are hashed into buckets, and values are cyclically shifted by one row within each bucket. Any row can
    therefore receive any other row's value without a global sort.
    """
    repeated = df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.lit(num_repeats)))
    )
    repeated = repeated.withColumn("_lot", random_hash(id_col, F.col("repeat")))
    window = Window.partitionBy(
        "repeat", F.pmod("_lot", F.lit(get_parallelism(df.sparkSession)))
    ).orderBy("_lot", id_col)
    value_struct = F.struct(input_col)
    shifted = F.coalesce(
        F.lead(value_struct).over(window), F.first(value_struct).over(window)
    )
    return repeated.withColumn(output_col, shifted[input_col]).drop("_lot")
