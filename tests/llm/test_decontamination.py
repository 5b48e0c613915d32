"""Test greedy string tiling and the decontamination join against brute force, using synthetic benchmark items."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm.decontamination import Decontaminator
from tallyforge.llm.queries import benchmark_contamination
from tallyforge.llm.tiling import greedy_string_tiling
from tallyforge.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    read_parquet_rows,
    table,
)
from tests.support import assert_same_rows

TOKENS_STRATEGY = st.lists(st.integers(1, 3), max_size=30)


def reference_tiles(pattern: list, text: list, min_match: int) -> list[tuple]:
    pattern, text, tiles = dict(enumerate(pattern)), dict(enumerate(text)), []

    def match_length(pattern_pos: int, text_pos: int) -> int:
        return (
            1 + match_length(pattern_pos + 1, text_pos + 1)
            if pattern_pos in pattern and pattern[pattern_pos] == text.get(text_pos)
            else 0
        )

    while pattern and text:
        pattern_pos, text_pos = max(
            ((i, j) for i in pattern for j in text),
            key=lambda start: match_length(*start),
        )
        if (size := match_length(pattern_pos, text_pos)) < min_match:
            break
        tiles.append((pattern_pos, text_pos, size))
        for offset in range(size):
            del pattern[pattern_pos + offset], text[text_pos + offset]
    return tiles


@settings(deadline=None, max_examples=400)
@given(TOKENS_STRATEGY, TOKENS_STRATEGY, st.integers(1, 4))
def test_running_karp_rabin_tiling_matches_reference(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert greedy_string_tiling(*hashed, min_match) == reference_tiles(
        pattern, text, min_match
    )


def test_join_finds_all_leaks_despite_common_phrases(spark):
    rng = random.Random(6)
    common_phrase = generate_words(rng, 7)
    items = [
        common_phrase * (i % 2) + generate_words(rng, rng.randrange(2, 25))
        for i in range(16)
    ]
    docs = [
        generate_words(rng, 5)
        + apply_random_edits(rng, rng.choice(items), rng.randrange(9))
        + common_phrase
        for _ in range(120)
    ]
    expected = []
    for doc_id, doc in enumerate(docs):
        for item_id, item in enumerate(items):
            if (
                coverage := sum(size for *_, size in reference_tiles(item, doc, 4))
                / len(item)
            ) >= 0.5:
                expected.append((doc_id, item_id, coverage))
    benchmark = table(
        spark, enumerate(map(" ".join, items)), "item_id bigint, text string"
    )
    leaks = Decontaminator(stock_phrase_items=3).leaks(
        table(spark, enumerate(map(" ".join, docs))), benchmark
    )
    assert_same_rows(leaks.drop("tiles"), expected)


def test_handles_reordered_passages_and_edge_cases(spark):
    item = "One two three four five. Six seven eight nine ten!"
    items = [
        (2, item),
        (1, item),
        (1, item),
        (None, "a b c d"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    benchmark = table(spark, items, "item_id bigint, text string")
    reordered = (
        "so " * 200_000 + "SIX seven, eight nine ten and one two three four five"
    )
    rows = [
        (1, reordered),
        (2, "one two three four five"),
        (2, "one two three four five"),
        (None, "a b c d"),
    ]
    rows += [(None, "one two three four, " * 9), *enumerate(EDGE_CASE_TEXTS, 10)]
    docs = table(spark, rows)
    leak = Decontaminator().leaks(docs, benchmark).filter("doc_id = 1").first()
    assert leak.tiles == [(0, 200_006, 5), (5, 200_000, 5)]

    flagged = Decontaminator().flag(docs, benchmark).filter("key = 'extra'")
    expected = [
        (1, True, 1, 1.0),
        (2, True, 1, 0.5),
        (2, True, 1, 0.5),
        (None, True, None, 1.0),
    ]
    # ID 14 is the only edge-case text with four words, enough to match itself.
    expected += [
        (14, True, 14, 1.0),
        *((doc_id, False, None, 0.0) for doc_id, _ in rows[4:] if doc_id != 14),
    ]
    assert_same_rows(
        flagged.select("doc_id", "contaminated", "item_id", "coverage"), expected
    )
    assert Decontaminator().leaks(docs, benchmark.limit(0)).count() == 0
    assert Decontaminator().flag(table(spark, []), benchmark).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    def read_normalized_texts(table_name: str, id_column: str) -> dict:
        rows = read_parquet_rows(medium, table_name, id_column, "text")
        return {key: " ".join(re.findall(r"\w+", text.lower())) for key, text in rows}

    items = read_normalized_texts("benchmark", "item_id")
    docs = read_normalized_texts("documents", "doc_id")
    expected = {
        doc_id: any(item in text for item in items.values())
        for doc_id, text in docs.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, medium).collect()
    } == expected
