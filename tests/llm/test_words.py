"""Tests for word splitting, hashing and duplicate key detection."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyforge.llm.postings import (
    HOT_KEY_THRESHOLD,
    _build_postings,
    find_repeated_keys,
)
from tallyforge.llm.words import Words, slices_by_bytes, rolling_hashes
from tests.llm.corpus import split, table

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\0é😀 \t\n\x1c\xa0", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )
    assert words.joined(np.ones(len(expected), bool)).to_pylist() == [
        " ".join(split(text)) for text in texts
    ]


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 21))
def test_rolling_hashes_match_iff_windows_are_equal(words, width):
    hashes = rolling_hashes(Words.of(pa.array([" ".join(words)])).hashes, width)
    windows = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_normalisation_ignores_case_and_punctuation():
    words = Words.folded(pa.array(["«ÉTÉ», Don’t—stop!", "été don t stop"]))
    assert words.hashes[:4].tolist() == words.hashes[4:].tolist()


def test_slices_cover_column_without_splitting_texts():
    assert slices_by_bytes(pa.array(["abc", None, "d" * 20, "e", "f"]), 4) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert slices_by_bytes(pa.array([], pa.string())) == []


def test_repeated_key_counts_are_exact_and_hot_key_skew_is_bounded(spark):
    def extract_word_keys(texts):
        words = Words.of(texts)
        return (
            words.owners,
            words.hashes,
            np.arange(len(words.owners)) - words.bounds[words.owners],
        )

    rows = [
        (doc_id, f"own{doc_id} hot pair{doc_id // 2} some{doc_id % 20} hot")
        for doc_id in range(300)
    ]
    postings = [
        (word, (doc_id, i))
        for doc_id, text in rows
        for i, word in enumerate(text.split())
    ]
    counts = Counter(word for word, _ in postings)
    first_locations = dict(reversed(postings))
    expected = [
        (*location, counts[word], first_locations[word])
        for word, location in postings
        if counts[word] > 1
    ]
    docs_df = table(spark, [*rows, (None, "own1")])
    assert sorted(find_repeated_keys(docs_df, extract_word_keys).collect()) == expected
    rows_per_key_df = (
        _build_postings(docs_df, extract_word_keys)
        .filter("weight > 0")
        .groupBy("key")
        .count()
    )
    assert (
        max(row["count"] for row in rows_per_key_df.collect())
        <= HOT_KEY_THRESHOLD * docs_df.rdd.getNumPartitions()
    )
