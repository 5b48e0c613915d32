"""Test collision-counting LSH nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tallyforge.llm.collisions import LshIndex, LshConfig
from tallyforge.llm.neighbours import nearest_by_inner_product
from tallyforge.llm.queries import nearest_embeddings
from tests.llm.corpus import read_parquet_rows, table
from tests.support import to_pandas

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> set[int]:
    return set(
        [
            vec_id
            for vec_id in np.argsort(-vectors @ vectors[query_id]).tolist()
            if vec_id != query_id
        ][:k]
    )


def assert_recall_and_exact_scores(result, vectors: np.ndarray, k: int) -> None:
    neighbours = to_pandas(result).sort_values(["query_id", "rank"])
    assert neighbours["rank"].tolist() == list(range(1, k + 1)) * math.ceil(
        len(vectors) / 20
    )
    assert neighbours.score.to_numpy() == pytest.approx(
        (vectors[neighbours.query_id] * vectors[neighbours.vec_id]).sum(1), rel=1e-12
    )
    by_query = neighbours.groupby("query_id")
    assert by_query.score.is_monotonic_decreasing.all()
    assert (
        np.mean(
            [
                len(set(rows.vec_id) & exact_neighbours(vectors, query_id, k)) / k
                for query_id, rows in by_query
            ]
        )
        >= 0.9
    )


def test_index_meets_recall_target_while_verifying_few_candidates():
    vectors = np.random.default_rng(0).normal(size=(8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = LshIndex(np.arange(8000), vectors, LshConfig())
    neighbours = index.search(np.arange(50), vectors[:50], 20)
    assert (
        sum(
            len(set(ids) & exact_neighbours(vectors, query_id, 20))
            for query_id, (ids, _) in enumerate(neighbours)
        )
        >= 920
    )
    assert index.verified < 0.25 * 50 * 8000


def test_merges_shard_and_block_results_for_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.lognormal(size=(1500, 1))
    embeddings = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = nearest_by_inner_product(
        embeddings.where("vec_id % 20 = 0"),
        embeddings,
        10,
        shard_rows=400,
        block_rows=30,
    )
    assert_recall_and_exact_scores(result, vectors, 10)


def test_query_meets_recall_target_on_embeddings_table(spark, medium):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_parquet_rows(medium, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    assert_recall_and_exact_scores(nearest_embeddings(spark, medium), vectors, 20)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    embeddings = table(
        spark,
        [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    result = nearest_by_inner_product(
        embeddings.where("vec_id = 0 or vec_id >= 10"), embeddings, 20
    )
    assert sorted(result.collect()) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -9.0)]
    assert (
        nearest_by_inner_product(
            embeddings, table(spark, [], VECTORS_SCHEMA), 20
        ).count()
        == 0
    )
