"""Approximate maximum inner product search using LSH collision counting on size-bounded vector shards."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.collisions import LshIndex, LshConfig

# Small enough for a batch's collision counters to fit in the CPU cache.
QUERY_BATCH_SIZE = 32


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding")).withColumn(
        "dim", F.size("embedding")
    )


def _to_sorted_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding embedding matrix."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(ids), -1)
        .astype(np.float64)
    )
    order = np.argsort(ids)
    return ids[order], vectors[order]


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.hash("vec_id"), num_partitions)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def nearest_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    config: LshConfig = LshConfig(),
    shard_rows: int = 8192,
    block_rows: int = 1024,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed. Vectors are
    hash-partitioned by id into shards of about ``shard_rows``, so duplicate embeddings do not cause skew. Each task
    searches one shard for a block of about ``block_rows`` queries.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``, with ties
    broken by smaller id. Rows are dropped if the id is null or the vector is null, empty, all zeros or contains a null
    or non-finite value. Only vectors of the same dimension are compared. Duplicate ids are resolved by keeping the
    minimum vector. If either input is empty, the result is empty.
    """

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        results, query_ids = [], []
        if query_block.num_rows and shard.num_rows:
            index, (query_ids, query_vectors) = LshIndex(
                *_to_sorted_matrix(shard), config
            ), _to_sorted_matrix(query_block)
            for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
                batch = slice(start, start + QUERY_BATCH_SIZE)
                results += index.search(query_ids[batch], query_vectors[batch], k)
        return pa.table(
            {
                "query_id": pa.array(query_ids, pa.int64()),
                "vec_id": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
                "score": pa.array(
                    [scores for _, scores in results], pa.list_(pa.float64())
                ),
            }
        )

    num_shards = vectors.count() // shard_rows + 1
    num_blocks = queries.count() // block_rows + 1
    query_blocks = (
        _clean_vectors(queries)
        .withColumn("block", _hash_partition_id(num_blocks))
        .withColumn("shard", _explode_partition_ids(num_shards))
    )
    vector_shards = (
        _clean_vectors(vectors)
        .withColumn("shard", _hash_partition_id(num_shards))
        .withColumn("block", _explode_partition_ids(num_blocks))
    )
    tiles = query_blocks.groupBy("dim", "shard", "block").cogroup(
        vector_shards.groupBy("dim", "shard", "block")
    )
    shard_results = tiles.applyInArrow(
        search_shard, "query_id bigint, vec_id array<bigint>, score array<double>"
    )
    candidates = shard_results.select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
