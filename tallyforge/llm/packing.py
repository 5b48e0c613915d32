"""Pack document chunks into as few training sequences as possible.

Chunks of equal length are interchangeable, so the bin packing is planned once for the whole corpus from a histogram of
chunk lengths. Each chunk is then assigned a slot based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.bins import Pattern, pack_histogram
from tallyforge.llm.frames import checkpoint_with_shuffle_cleanup
from tallyforge.operators.ordered import OrderedRows
from tallyforge.runtime import collect_bounded, create_local_dataframe

_SLOTS_SCHEMA = "length bigint, first_rank bigint, pieces bigint, each bigint, first_sequence bigint, first_offset bigint"


def _generate_slots(packing: Mapping[Pattern, int]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and chunk length, with its rank range and its starting sequence and offset."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(packing.items(), reverse=True):
        offset = 0
        for length, chunks_per_sequence in Counter(pattern).items():
            yield length, assigned_counts[
                length
            ] + 1, chunks_per_sequence * num_sequences, chunks_per_sequence, first_sequence, offset
            assigned_counts[length] += chunks_per_sequence * num_sequences
            offset += chunks_per_sequence * length
        first_sequence += num_sequences


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and ``offset``, contiguous from 0.

    Chunk combinations that are provably part of an optimal packing are placed first, and the rest by best fit. Chunks
    of equal length are assigned in ``doc_id``, ``piece`` order. Duplicate rows and null ids are packed like any other
    row. Existing ``sequence_id`` and ``offset`` columns are replaced and all other columns are preserved. Empty input
    produces an empty result. A length outside 1 to ``capacity`` raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")
    checkpointed = checkpoint_with_shuffle_cleanup(
        chunks.select("doc_id", "piece", "length", F.struct("*").alias("original"))
    )
    histogram = dict(
        collect_bounded(
            checkpointed.groupBy("length").count(), capacity, "distinct lengths"
        )
    )
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    # Safe to broadcast: there are only a few patterns per distinct length, so capacity alone bounds the table size.
    slots = F.broadcast(
        create_local_dataframe(
            chunks.sparkSession,
            _generate_slots(pack_histogram(histogram, capacity)),
            _SLOTS_SCHEMA,
        )
    )

    ranked = (
        OrderedRows.of(checkpointed, ["length"], ["doc_id", "piece"])
        .numbered("rank")
        .rows
    )
    with_slots = ranked.join(slots, "length").withColumn(
        "turn", F.col("rank") - F.col("first_rank")
    )
    return with_slots.filter(F.col("turn").between(0, F.col("pieces") - 1)).select(
        "original.*",
        F.expr("first_sequence + turn div each").alias("sequence_id"),
        F.expr("first_offset + turn % each * length").alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and attention mask ``boundaries``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("pieces.offset").alias("boundaries"),
        F.col("pieces.doc_id").alias("doc_ids"),
    )
