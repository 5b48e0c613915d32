"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyforge.llm.jaccard import JaccardJoin
from tallyforge.llm.partenum import PartEnum
from tallyforge.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    split,
    read_parquet_rows,
    table,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set:
    words = split((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))
    }


def reference_similar_pairs(rows: list[tuple]) -> list[tuple]:
    shingle_sets = sorted(
        {
            doc_id: shingles(text)
            for doc_id, text in rows
            if doc_id is not None and split(text)
        }.items()
    )
    candidates = (
        (a, x, b, y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if 0.8 < len(x) / len(y) < 1.25 and x & y
    )
    return [
        (a, b, len(x & y) / len(x | y))
        for a, x, b, y in candidates
        if 100 * len(x & y) >= 85 * len(x | y)
    ]


def reference_components(rows: list[tuple]) -> Counter:
    component_by_doc = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _ in reference_similar_pairs(rows):
        min_id, max_id = sorted((component_by_doc[a], component_by_doc[b]))
        component_by_doc = {
            doc_id: min_id if component_id == max_id else component_id
            for doc_id, component_id in component_by_doc.items()
        }
    return Counter(
        (doc_id, len(shingles(text)), component_by_doc[doc_id]) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [generate_words(rng, rng.choice([8, 30, 60, 150, 400])) for _ in range(25)]
    for _ in range(350):
        texts.append(apply_random_edits(rng, rng.choice(texts[-40:]), rng.randrange(4)))
    shared_passage = generate_words(rng, 100)
    threshold_doc = generate_words(rng, 23)
    long_doc = generate_words(rng, 30_000)
    texts += [
        shared_passage + generate_words(rng, rng.randrange(5, 40)) for _ in range(60)
    ]
    texts += [
        threshold_doc,
        threshold_doc[:20],
        threshold_doc[:17],
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        *[generate_words(rng, 12)] * 80,
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\nwords",
        "words two",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        *enumerate(texts[:20], -5),
        (None, texts[0]),
        (None, texts[1]),
    ]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_sets_at_similarity_threshold_share_a_signature(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 300), *rng.integers(300, 5000, 100)]:
        features = rng.integers(0, 1 << 64, union_size, np.uint64)
        num_differences = union_size * (100 - percent) // 100
        for num_only_in_b in {
            0,
            num_differences // 2,
            int(rng.integers(num_differences + 1)),
        }:
            a = features[num_only_in_b:]
            b = features[: union_size - num_differences + num_only_in_b]
            set_indices, signatures = PartEnum(percent).sign(
                np.append(a, b), np.array([len(a), len(b)])
            )
            assert set(signatures[set_indices == 0]) & set(signatures[set_indices == 1])


def test_unrelated_sets_rarely_share_a_signature():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 400, 5000)
    _, signatures = PartEnum(85).sign(
        rng.integers(0, 1 << 64, sizes.sum(), np.uint64), sizes
    )
    assert len(signatures) - len(np.unique(signatures)) < 5


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(4, 85), JaccardJoin(4, 85, block_shingles=2000, crowded_bucket=4)],
)
def test_components_match_brute_force(spark, rows, join):
    components = join.components(table(spark, rows)).filter(
        "group = 'extra' and component = 'extra'"
    )
    assert Counter(
        components.select("doc_id", "n_shingles", "component_id").collect()
    ) == reference_components(rows)


def test_pairs_include_all_similar_distinct_sets_and_one_pair_per_duplicate(
    spark, rows
):
    similar_pairs = reference_similar_pairs(rows)
    duplicate_ids = {b for _, b, similarity in similar_pairs if similarity == 1}
    expected = [
        (a, b, similarity)
        for a, b, similarity in similar_pairs
        if a not in duplicate_ids and (similarity == 1 or b not in duplicate_ids)
    ]
    assert 0.85 in {similarity for *_, similarity in expected}
    assert_same_rows(
        JaccardJoin(4, 85, block_shingles=3000, crowded_bucket=8).pairs(
            table(spark, rows)
        ),
        expected,
    )


def test_documents_sharing_only_one_passage_are_pruned_before_verification(spark):
    rng = random.Random(3)
    join = JaccardJoin(4, 85, block_shingles=5000, crowded_bucket=1)
    passage = generate_words(rng, 100)
    texts = [passage + generate_words(rng, 25) for _ in range(300)] + [
        passage + ["one"],
        passage + ["other"],
    ]
    candidates = join._candidates(table(spark, enumerate(map(" ".join, texts))))
    postings = join._open_postings(
        candidates, candidates.selectExpr("*", "doc_id AS group")
    )
    assert candidates.count() > 250 and {row.doc_id for row in postings.collect()} == {
        300,
        301,
    }


def test_empty_table(spark):
    assert JaccardJoin().components(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium):
    expected = reference_components(
        read_parquet_rows(medium, "documents", "doc_id", "text")
    )
    assert Counter(near_duplicate_groups(spark, medium).collect()) == expected
