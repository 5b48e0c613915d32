"""Node degrees and connected components of undirected graphs stored as edge lists."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.operators.joins import skew_safe_join
from tallyforge.runtime import materialize

# Graphs with at most this many edges (32 MB of node IDs) are processed in a single task.
EDGES_PER_TASK = 2_000_000


def node_degrees(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Compute the ``degree`` of each ``node``, counting self-loops once."""
    nodes = edges.select(
        F.explode(F.array_distinct(F.array(src_col, dst_col))).alias("node")
    )
    return nodes.groupBy("node").agg(F.count("*").alias("degree"))


def _label_small_graph(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the smallest node ID in its ``component``.

    Nodes that only have self-loops are excluded.

    Large graphs are contracted first: each node is merged into the node with the smallest hash in its
    neighbourhood. This removes a constant fraction of the nodes regardless of topology, so even a long chain
    needs only O(log n) iterations.
    """
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = materialize(edges.filter(F.col("a") != F.col("b")).distinct())
    if edges.count() <= edges_per_task:
        return edges.coalesce(1).mapInArrow(
            _label_small_graph, "node bigint, component bigint"
        )

    min_hash = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), col).alias("lot"), F.col(col).alias("id"))
            for col in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash.alias("ticket")
    )
    leaders = materialize(
        candidates.groupBy("node").agg(F.min("ticket")["id"].alias("leader"))
    )
    for col in "ab":
        edges = (
            skew_safe_join(edges, leaders.toDF(col, "leader"), [col])
            .drop(col)
            .withColumnRenamed("leader", col)
        )
    leader_labels = connected_components(edges, edges_per_task, seed + 1).toDF(
        "leader", "group"
    )
    labels = leaders.join(leader_labels, "leader", "left").select(
        "node", F.coalesce("group", "leader").alias("group")
    )
    component_ids = labels.groupBy("group").agg(F.min("node").alias("component"))
    return materialize(skew_safe_join(labels, component_ids, ["group"]).drop("group"))
