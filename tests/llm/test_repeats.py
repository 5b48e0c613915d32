"""Tests for duplicate span removal against a brute-force sliding-window reference."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tallyforge.llm.queries import repeated_passage_removal
from tallyforge.llm.repeats import DuplicateSpanFinder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    split,
    read_parquet_rows,
    table,
)


def reference_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    seen = set()
    removed = defaultdict(set)
    result = []
    for doc_id, words in sorted(
        {doc_id: split(text) for doc_id, text in rows if doc_id is not None}.items()
    ):
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed[doc_id].update(range(start, start + window_size))
            seen.add(window)
    for doc_id, text in rows:
        retained_words = [
            word for i, word in enumerate(split(text)) if i not in removed[doc_id]
        ]
        result.append(
            (doc_id, len(split(text)), len(removed[doc_id]), " ".join(retained_words))
        )
    return result


@pytest.mark.parametrize(
    "finder", [DuplicateSpanFinder(20), DuplicateSpanFinder(9, anchor_words=2)]
)
def test_removal_matches_brute_force(spark, finder):
    rng = random.Random(8)
    texts = [generate_words(rng, length) for length in (19, 20, 21, 90, 700, 20_000)]
    texts += [
        ["la"] * 900,
        ["tick", "tock", "tack"] * 200,
        texts[-1] + texts[-1][5000:5600],
        *texts[:3] * 40,
    ]
    # With a two-word vocabulary, most windows share an anchor with an earlier window without being duplicates of it.
    texts += [generate_words(rng, 400, vocabulary=2) for _ in range(20)] + [
        generate_words(rng, 200)
    ]
    for _ in range(80):
        texts.append(apply_random_edits(rng, rng.choice(texts[-6:]), rng.randrange(5)))
    texts = [
        *(rng.choice([" ", "\n", " \t"]).join(words) for words in texts),
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        *enumerate(texts[:20], -5),
        *((None, text) for text in texts[:9]),
    ]
    cleaned_df = finder.remove(table(spark, rows)).filter("spans = 'extra'")
    cleaned_df = cleaned_df.select("doc_id", "n_words", "n_removed", "text")
    assert Counter(cleaned_df.collect()) == Counter(
        reference_repeats(rows, finder.min_words)
    )


def test_spans_are_maximal_and_exclude_first_occurrence(spark):
    rng = random.Random(9)
    passage = generate_words(rng, 1000)
    later_doc = (
        generate_words(rng, 7)
        + passage[100:900]
        + generate_words(rng, 3)
        + passage[:50]
        + ["gap"]
        + passage[:49]
    )
    spans_df = DuplicateSpanFinder().spans(
        table(spark, [(2, " ".join(later_doc)), (1, " ".join(passage))])
    )
    assert sorted(spans_df.collect()) == [(2, 7, 807), (2, 810, 860)]


def test_long_periodic_text_is_reduced_to_one_period(spark):
    cleaned_df = DuplicateSpanFinder(20).remove(
        table(spark, [(1, "la " * 300_000), (2, "tick tock " * 100_000)])
    )
    assert sorted(cleaned_df.select("text", "n_removed").collect()) == [
        ("la", 299_999),
        ("tick tock", 199_998),
    ]


def test_empty_table(spark):
    assert DuplicateSpanFinder().remove(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium):
    reference_rows = reference_repeats(
        read_parquet_rows(medium, "documents", "doc_id", "text"), 20
    )
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in reference_rows
    ]
    assert sorted(repeated_passage_removal(spark, medium).collect()) == sorted(expected)
