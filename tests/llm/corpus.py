"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "solo",
    "Ünï\N{NO-BREAK SPACE}côde 日本語 😀",
    "x" * 200_000,
]

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = """
    base blob block bucket buckets component component_id count coverage dim doc end first group host ids item item_id
    key length line lines n_removed n_shingles n_words offset original path position rank rule score seed seeds
    sequence_id shard shingles site size spans start tokens toxic verdict weight words _key _result""".split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame, adding a dummy column for each conflicting name not in the schema."""
    df = create_local_dataframe(spark, rows, schema)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    ).repartition(3)


def read_parquet_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, length: int, vocabulary: int = 50_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(3)
        )
    return words
