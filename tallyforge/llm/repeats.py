"""Find and remove duplicate text spans, using seed-and-extend matching on winnowed anchors.

Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. A window of ``min_words`` words
is a duplicate if the same words also start earlier: in a document with a smaller id, or earlier in the same document.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor in each window based only on the window's content, so
identical windows have identical anchors. Each anchor is joined to its first occurrence only, avoiding an all-pairs
join, and the match is extended in both directions. Identical windows that differ from the context of that first
occurrence remain unresolved; a second join matches these few windows by full fingerprint, so no duplicate is missed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.frames import (
    join_results,
    checkpoint_with_shuffle_cleanup,
    text_udf,
    deduplicate_texts_by_id,
)
from tallyforge.llm.postings import Occurrences, find_repeated_keys
from tallyforge.llm.words import (
    Words,
    counts_to_offsets,
    span_coverage_mask,
    to_list_array,
    mix64,
    concat_ranges,
    split_batches,
    rolling_hashes,
)
from tallyforge.operators.joins import skew_safe_join

# Seeds on the same alignment diagonal are extended together, in chains that span at most this many words.
CHAIN_WORDS = 256

# Group a document's passages into sections of this many words to bound row size; periodic text has a passage per word.
SECTION_WORDS = 1 << 15

_MATCHES_SCHEMA = "doc_id bigint, start bigint, end bigint, fingerprint struct<high: bigint, low: bigint>"


def _flatten_with_row_indices(
    column: pa.ListArray,
) -> tuple[np.ndarray, pa.StructArray]:
    """Flatten a list column into its parent row indices and elements."""
    return (
        np.repeat(
            np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
        ),
        column.flatten(),
    )


def _span_word_indices(
    words: Words, texts: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the word indices covered by each span, with -1 for positions outside the span's text."""
    text_indices = np.repeat(texts, lengths)
    positions = concat_ranges(starts, lengths)
    return np.where(
        (positions >= 0) & (positions < words.counts[text_indices]),
        words.bounds[text_indices] + positions,
        -1,
    )


def _hashes_at(words: Words, indices: np.ndarray) -> np.ndarray:
    return np.append(words.hashes, np.uint64(0))[indices].view(np.int64)


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, (row_indices, requested_spans) = Words.of(
            batch["text"]
        ), _flatten_with_row_indices(batch["wanted"])
        starts, lengths = (
            requested_spans.field(name).to_numpy() for name in ("start", "length")
        )
        passages = to_list_array(
            _hashes_at(words, _span_word_indices(words, row_indices, starts, lengths)),
            lengths,
        )
        columns = [
            batch["doc_id"].take(row_indices).cast(pa.int64()),
            starts,
            lengths,
            passages,
        ]
        yield pa.record_batch(columns, ["earlier_id", "start", "length", "words"])


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words, (row_indices, spans) = Words.of(texts), _flatten_with_row_indices(spans)
    starts, ends = (
        np.minimum(spans.field(name).to_numpy(), words.counts[row_indices])
        for name in ("start", "end")
    )
    is_removed = span_coverage_mask(
        len(words.starts),
        words.bounds[row_indices] + starts,
        words.bounds[row_indices] + ends,
    )
    columns = [
        words.counts,
        np.diff(counts_to_offsets(is_removed)[words.bounds]),
        words.joined(~is_removed),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "text"])


@dataclass(frozen=True)
class DuplicateSpanFinder:
    """Finds duplicate spans of at least ``min_words`` words. ``anchor_words`` affects performance, not the result.

    Rows with a null ``doc_id`` are excluded from matching. Rows that share an id are treated as copies of one document
    and have the same word positions removed. A null text has no words, and empty input gives an empty result.
    """

    min_words: int = 50
    anchor_words: int = 8

    def __post_init__(self):
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError(
                "Anchors must have at least one word, and fewer than the shortest repeat."
            )

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return the maximal duplicate spans as ``doc_id`` and word positions ``start`` and ``end`` (exclusive)."""
        matches = checkpoint_with_shuffle_cleanup(self._extended_seeds(docs))
        unresolved = matches.filter(F.col("fingerprint").isNotNull())
        location = F.struct("doc_id", "start")
        first_occurrences = unresolved.groupBy("fingerprint").agg(
            F.min(location).alias("first"), F.count("*").alias("count")
        )
        later_occurrences = skew_safe_join(
            unresolved, first_occurrences.filter(F.col("count") > 1), ["fingerprint"]
        ).filter(location > F.col("first"))
        duplicates = matches.filter(F.col("fingerprint").isNull()).unionByName(
            later_occurrences.drop("first", "count")
        )

        doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
        prev_max_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        duplicates = duplicates.withColumn("follows_gap", F.col("start") > prev_max_end)
        span_groups = duplicates.withColumn(
            "run", F.count_if("follows_gap").over(doc_window)
        ).groupBy("doc_id", "run")
        return span_groups.agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        ).drop("run")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from each ``text`` and join the remaining words with single spaces.

        Adds or replaces ``n_words`` and ``n_removed``. All other columns are preserved.
        """
        spans = (
            self.spans(docs)
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
        )

        def build_output_columns(joined: Column) -> dict[str, Column]:
            result = text_udf(
                _remove_spans,
                "n_words bigint, n_removed bigint, text string",
                joined["spans"],
            )
            return {name: result[name] for name in ("text", "n_words", "n_removed")}

        return join_results(
            docs,
            F.col("doc_id"),
            checkpoint_with_shuffle_cleanup(spans),
            build_output_columns,
        )

    def _anchors(self, texts: pa.Array) -> Occurrences:
        """Select the minimum-hash n-gram of ``anchor_words`` words in each window, taking the leftmost on ties."""
        words = Words.of(texts)
        ngram_hashes = mix64(rolling_hashes(words.hashes, self.anchor_words))
        rolling_min = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, self.min_words - self.anchor_words + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        anchor_indices = (
            rolling_min[words.window_starts(self.min_words)] & 0xFFFFFFFF
        ).view(np.int64)
        anchor_indices = anchor_indices[np.diff(anchor_indices, prepend=-1) != 0]
        row_indices = words.owners[anchor_indices]
        return (
            row_indices,
            ngram_hashes[anchor_indices],
            anchor_indices - words.bounds[row_indices],
        )

    def _extended_seeds(self, docs: DataFrame) -> DataFrame:
        """Join each document to the earlier passages its seeds reference, and compare them word by word."""
        seeds = find_repeated_keys(docs, self._anchors).filter(
            F.struct("doc_id", "position") != F.col("first")
        )
        first_pos = F.col("first.position")
        diagonal = F.col("first.doc_id").alias("earlier_id"), (
            F.col("position") - first_pos
        ).alias("shift")
        # A match that extends past the windows around its outermost seeds contains a seed from another chain.
        start = F.min(first_pos) - (self.min_words - self.anchor_words)
        chains = seeds.groupBy(
            "doc_id", *diagonal, F.floor(first_pos / CHAIN_WORDS).alias("page")
        )
        chains = chains.agg(
            start.alias("start"),
            (F.max(first_pos) + self.min_words - start).alias("length"),
        )
        chains = checkpoint_with_shuffle_cleanup(chains)

        texts = deduplicate_texts_by_id(docs)
        requested_spans = chains.groupBy(F.col("earlier_id").alias("doc_id"))
        requested_spans = texts.join(
            requested_spans.agg(
                F.collect_set(F.struct("start", "length")).alias("wanted")
            ),
            "doc_id",
        )
        passages = requested_spans.mapInArrow(
            _extract_passages,
            "earlier_id bigint, start int, length int, words array<bigint>",
        )
        aligned_start = (F.col("start") + F.col("shift")).alias("start")
        aligned = skew_safe_join(chains, passages, ["earlier_id", "start", "length"])
        aligned = aligned.groupBy(
            "doc_id", F.floor(aligned_start / SECTION_WORDS).alias("section")
        )
        aligned = aligned.agg(
            F.collect_list(F.struct(aligned_start, "words")).alias("passages")
        )
        return texts.join(aligned, "doc_id").mapInArrow(
            lambda batches: map(self._extend, split_batches(batches)), _MATCHES_SCHEMA
        )

    def _extend(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return matches of at least ``min_words`` words, plus unresolved windows with their 128-bit fingerprints."""
        words, (passage_rows, passages), window_size = (
            Words.of(batch["text"]),
            _flatten_with_row_indices(batch["passages"]),
            self.min_words,
        )
        lengths = passages.field("words").value_lengths().to_numpy()
        word_indices = _span_word_indices(
            words, passage_rows, passages.field("start").to_numpy(), lengths
        )
        match_cumsum = counts_to_offsets(
            _hashes_at(words, word_indices)
            == passages.field("words").flatten().to_numpy()
        )
        windows = concat_ranges(
            counts_to_offsets(lengths)[:-1], lengths - window_size + 1
        )
        windows = windows[
            (word_indices[windows] >= 0)
            & (word_indices[windows + window_size - 1] >= 0)
        ]
        is_compared, is_duplicate = np.zeros((2, len(words.starts)), bool)
        is_compared[word_indices[windows]] = True
        is_duplicate[
            word_indices[
                windows[
                    match_cumsum[windows + window_size] - match_cumsum[windows]
                    == window_size
                ]
            ]
        ] = True

        run_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
        unresolved = np.flatnonzero(is_compared & ~is_duplicate)
        starts = np.append(run_bounds[::2], unresolved)
        ends = np.append(run_bounds[1::2] - 1, unresolved) + window_size
        fingerprint_parts = [
            rolling_hashes(hashes, window_size)[starts].view(np.int64)
            for hashes in (words.hashes, mix64(words.hashes))
        ]
        row_indices = words.owners[starts]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices).cast(pa.int64()),
                "start": starts - words.bounds[row_indices],
                "end": ends - words.bounds[row_indices],
                "fingerprint": pa.StructArray.from_arrays(
                    fingerprint_parts,
                    ["high", "low"],
                    mask=pa.array(is_duplicate[starts]),
                ),
            }
        )
