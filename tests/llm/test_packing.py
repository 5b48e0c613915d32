"""Tests for tokenization against a reference tokenizer, bin-packing optimality and the packing round trip."""

import os
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyforge.llm.bins import best_fit_decreasing, fix_dominant_bins, pack_histogram
from tallyforge.llm.packing import assemble_sequences, pack_chunks
from tallyforge.llm.queries import TOKENIZER_FILE, sequence_packing
from tallyforge.llm.tokens import Encoder, tokenize_and_chunk
from tests.llm.corpus import EDGE_CASE_TEXTS, read_parquet_rows, table
from tests.support import to_pandas

SPACES = [" ", "  ", "\n", "\t", "\xa0", "\x85", "\x1c", "\N{EM SPACE}"]
FRAGMENTS = [*SPACES, "the", "é", "я", "日", "'s", "42", "<|endoftext|>"]


def tokenizer_path(name: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def load_encoders(name: str = TOKENIZER_FILE) -> tuple[Encoder, Tokenizer]:
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return (
        Encoder(tokenizer_path(name).read_text(encoding="utf-8")),
        reference_tokenizer,
    )


def reference_token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return load_encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_distinct_word_encoding_matches_full_text_tokenization(name, texts):
    ids, bounds = load_encoders(name)[0].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@cache
def optimal_bin_count(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    first, rest = lengths[0], lengths[1:]
    next_states = [
        (*rooms[:i], free_space - first, *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= first
    ]
    return min(
        optimal_bin_count(rest, capacity, tuple(sorted(state)))
        for state in [*next_states, (*rooms, capacity - first)]
    )


def count_packed_lengths(packing: Counter) -> Counter:
    return Counter(length for pattern in packing.elements() for length in pattern)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 24) | st.integers(5, 12), max_size=10))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed, remainder = fix_dominant_bins(Counter(lengths), 24)
    assert count_packed_lengths(fixed) + Counter(remainder) == Counter(lengths)
    assert all(sum(pattern) <= 24 for pattern in fixed)
    remaining_lengths, all_lengths = (
        tuple(sorted(items, reverse=True))
        for items in (Counter(remainder).elements(), lengths)
    )
    assert fixed.total() + optimal_bin_count(
        remaining_lengths, 24
    ) == optimal_bin_count(all_lengths, 24)


def test_reduction_fixes_bins_of_up_to_three_items_in_bulk():
    count = 10**12
    fixed, remainder = fix_dominant_bins(
        {99: count, 70: count, 30: count, 56: count, 22: 2 * count}, 100
    )
    assert (fixed, remainder) == (
        {(99,): count, (70, 30): count, (56, 22, 22): count},
        {},
    )
    assert pack_histogram({10: 10 * count + 1}, 100) == {(10,) * 10: count, (10,): 1}


@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in loads if load + length <= 30]:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    packing = best_fit_decreasing(Counter(lengths), 30)
    assert count_packed_lengths(packing) == Counter(lengths)
    assert sorted(map(sum, packing.elements())) == sorted(loads)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, " a" * 15),
        (9, " a" * 16),
    ]
    rows += [(10 + i, "the same length") for i in range(400)]
    packed_df = pack_chunks(
        tokenize_and_chunk(table(spark, rows), str(tokenizer_path()), 16, end_id=2), 16
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    expected = {doc_id: [*reference_token_ids(text), 2] for doc_id, text in rows}
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][row.offset :][: row.length]
            == expected[row.doc_id][row.start :][: row.length]
        )
    assert max(map(len, sequences.values())) == 16
    assert sum(map(len, sequences.values())) == sum(
        len(expected[doc_id]) for doc_id, _ in rows
    )


def test_packing_handles_extra_columns_empty_input_and_invalid_lengths(spark):
    schema = "doc_id bigint, piece int, length bigint"
    packed_df = pack_chunks(table(spark, [(1, 0, 3), (2, 0, 5)], schema), 8)
    assert sorted(packed_df.select("doc_id", "offset", "rank").collect()) == [
        (1, 5, "extra"),
        (2, 0, "extra"),
    ]
    assert (
        pack_chunks(
            tokenize_and_chunk(table(spark, []), str(tokenizer_path()), 8, end_id=2), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(table(spark, [(1, 0, 9)], schema), 8)


def test_query_puts_partial_chunk_first_and_packs_without_gaps(spark, small):
    expected = []
    for doc_id, text in read_parquet_rows(small, "documents", "doc_id", "text"):
        ids = np.array([*reference_token_ids(text), 2], "<u4")
        starts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids), 1024)]
        for chunk_index, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    plan = to_pandas(sequence_packing(spark, small)).sort_values(
        ["sequence_id", "offset"]
    )
    assert list(plan) == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert sorted(plan.iloc[:, :5].itertuples(index=False)) == sorted(expected)
    assert (
        plan.groupby("sequence_id").length.cumsum() == plan.offset + plan.length
    ).all()
    assert (plan.offset + plan.length).max() <= 1024
    assert plan.sequence_id.nunique() <= 1.04 * plan.length.sum() / 1024
