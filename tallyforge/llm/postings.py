"""Find hashed keys that occur more than once in a corpus, shuffling the full set of occurrences only once."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.frames import checkpoint_with_shuffle_cleanup, sanitised_text
from tallyforge.llm.words import split_batches
from tallyforge.operators.joins import skew_safe_join

# Keys with more occurrences than this in one batch of documents are pre-aggregated before the shuffle.
HOT_KEY_THRESHOLD = 4
ROWS_PER_BATCH = 1 << 17

# Parallel arrays with one entry per key occurrence in a slice of texts: text index, key and position in the text.
type Occurrences = tuple[np.ndarray, np.ndarray, np.ndarray]


def _weights(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return row weights: a hot key's count on its first occurrence, 0 on its other rows, and 1 for all other keys."""
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[HOT_KEY_THRESHOLD:][
            sorted_keys[HOT_KEY_THRESHOLD:] == sorted_keys[:-HOT_KEY_THRESHOLD]
        ]
    )
    hot_rows = np.flatnonzero(pc.is_in(pa.array(keys), pa.array(hot_keys)))
    hot_rows = hot_rows[
        np.lexsort((positions[hot_rows], doc_ids[hot_rows], keys[hot_rows]))
    ]
    _, first_indices, counts = np.unique(
        keys[hot_rows], return_index=True, return_counts=True
    )
    weights = np.ones(len(keys), np.int32)
    weights[hot_rows] = 0
    weights[hot_rows[first_indices]] = counts
    return weights


def _build_postings(
    docs: DataFrame, extract_keys: Callable[[pa.Array], Occurrences]
) -> DataFrame:
    def extract_postings(batch_slice: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        text_indices, keys, positions = extract_keys(batch_slice["text"])
        return (
            keys.view(np.int64),
            batch_slice["doc_id"].to_numpy()[text_indices],
            positions.astype(np.int32),
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                np.concatenate(parts)
                for parts in zip(*map(extract_postings, split_batches([batch])))
            ]
            table = pa.table(
                [*columns, _weights(*columns)], ["key", "doc_id", "position", "weight"]
            )
            yield from table.to_batches(ROWS_PER_BATCH)

    valid_docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), sanitised_text()
    )
    # Sort for determinism: a retried task must form the same batches to send each row to the same shuffle partition.
    valid_docs = valid_docs.sortWithinPartitions("doc_id", "text")
    return valid_docs.mapInArrow(
        process_partition, "key bigint, doc_id bigint, position int, weight int"
    )


def find_repeated_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], Occurrences]
) -> DataFrame:
    """Return each occurrence (``doc_id``, ``position``) of a repeated key, with its ``count`` and ``first`` occurrence.

    To limit skew, a key's task receives at most ``HOT_KEY_THRESHOLD`` rows for it from each batch of documents. The
    remaining rows of a hot key are salted, and get the key's totals from a join that adaptive query execution can split.
    """
    is_salted = F.col("weight") == 0
    key_window = Window.partitionBy(
        F.when(is_salted, F.xxhash64("key", "doc_id", "position")).otherwise(
            F.col("key")
        )
    )
    totals = {
        "count": F.sum("weight").over(key_window),
        "first": F.min(F.struct("doc_id", "position")).over(key_window),
    }
    repeated = checkpoint_with_shuffle_cleanup(
        _build_postings(docs, extract_keys)
        .withColumns(totals)
        .filter(is_salted | (F.col("count") > 1))
    )
    hot_key_totals = (
        repeated.filter(F.col("weight") > 1).select("key", *totals).distinct()
    )
    salted_postings = skew_safe_join(
        repeated.filter(is_salted).drop(*totals), hot_key_totals, ["key"]
    )
    return (
        repeated.filter(~is_salted)
        .unionByName(salted_postings)
        .select("doc_id", "position", *totals)
    )
