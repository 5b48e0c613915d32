"""Nearest-neighbour joins by Euclidean distance, for any number of queries and points.

Both sides store their coordinates in an ``array<double>`` column named ``position``.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.kernels.kdtree import SLACK, KdTree
from tallyforge.operators.joins import explode_range, skew_safe_join, tiles
from tallyforge.operators.ranking import top_rows_per_group
from tallyforge.runtime import (
    materialize,
    partition_by,
    broadcast_model,
    get_parallelism,
)

# Points are broadcast only if both the point count and the total coordinate count are within these limits.
MAX_BROADCAST_POINTS = 16_384
MAX_BROADCAST_VALUES = 8_000_000

MAX_ROWS_PER_CELL = 400_000
SAMPLED_ROWS_PER_CELL = 512
MIN_SAMPLED_ROWS_PER_CELL = 16

# Above this many dimensions nearly every query would search every cell, so both sides are tiled instead.
MAX_CELL_DIMENSIONS = 12
VALUES_PER_TILE_SIDE = 4_000_000


def to_coordinate_matrix(
    positions: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix."""
    positions = (
        positions.combine_chunks()
        if isinstance(positions, pa.ChunkedArray)
        else positions
    )
    return positions.flatten().to_numpy().reshape(-1, dimensions)


def _build_kd_tree(points: np.ndarray, k: int) -> KdTree:
    # Use larger leaves in higher dimensions, where pruning is less effective and large matrix products pay off.
    return KdTree(points, max(k, 96, 16 * points.shape[1]))


class _PointIndex:
    """In-memory index over a bounded set of points, used for batched k-NN queries within a task."""

    def __init__(self, points: pa.Table, dimensions: int, k: int, reach: float):
        points = points.sort_by(
            [(name, "ascending") for name in points.column_names if name != "position"]
        )
        self._details = points.drop_columns("position").combine_chunks().to_batches()[0]
        self._tree = _build_kd_tree(
            to_coordinate_matrix(points["position"], dimensions), k
        )
        self._dimensions = dimensions
        self._k = min(k, len(points))
        self._reach = reach

    def with_neighbours(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        distances, indices = self._tree.nearest(
            to_coordinate_matrix(queries["position"], self._dimensions),
            self._k,
            self._reach,
        )
        neighbours = self._details.take(indices.ravel()).add_column(
            0, "distance", pa.array(distances.ravel())
        )
        offsets = pa.array(np.arange(len(queries) + 1) * self._k, pa.int32())
        return queries.append_column(
            "neighbours",
            pa.ListArray.from_arrays(offsets, neighbours.to_struct_array()),
        )


class SpatialPartitioner:
    """Partitions space into cells that each hold between ``rows_per_cell`` and twice that many sample rows.

    A fixed rotation is applied first so that rows sharing one coordinate can still be split across cells.
    """

    def __init__(self, sample: np.ndarray, rows_per_cell: int):
        dimensions = sample.shape[1]
        self._rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(dimensions, dimensions))
        )[0]
        self._cells = KdTree(sample @ self._rotation, rows_per_cell, tiling=True)

    def home(self, positions: np.ndarray) -> np.ndarray:
        return self._cells.leaf_of(positions @ self._rotation)

    def within(
        self, positions: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (position index, cell) pairs where the cell intersects the position's search radius."""
        return self._cells.leaves_within(
            positions @ self._rotation, radii + SLACK * np.abs(positions).sum(axis=1)
        )


class _CellMap(SpatialPartitioner):
    """Spatial partitioner that balances points and queries across cells.

    Sampled points are actual data points, so the distance to the k-th nearest one bounds a query's search radius.
    """

    def __init__(self, points: np.ndarray, queries: np.ndarray, num_cells: int, k: int):
        sample = np.vstack([points, queries])
        super().__init__(
            sample,
            max(len(sample) // (4 * num_cells), 4 * k, MIN_SAMPLED_ROWS_PER_CELL),
        )
        self._witnesses = _build_kd_tree(points, k)
        self._k = k

    def visits(
        self, positions: np.ndarray, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, cell) pairs to search, with each query's radius scaled by ``reach``."""
        radii = np.full(len(positions), np.inf)
        if len(self._witnesses.points) >= self._k:
            radii = reach * self._witnesses.nearest(positions, self._k, reach)[0][:, -1]
        return self.within(positions, radii)


def _build_cell_map(df: DataFrame, dimensions: int, k: int, reach: float) -> _CellMap:
    side_counts = dict(df.groupBy("is_query").count().collect())
    num_cells = max(
        get_parallelism(df.sparkSession),
        math.ceil(sum(side_counts.values()) / MAX_ROWS_PER_CELL),
    )
    # Stratify the sample by side so that the smaller side is also well represented.
    sample_size = min(
        num_cells * SAMPLED_ROWS_PER_CELL, MAX_BROADCAST_VALUES // (2 * dimensions)
    )
    fractions = {
        side: min(1.0, sample_size / count) for side, count in side_counts.items()
    }
    sample = (
        df.select("position", "is_query")
        .sampleBy("is_query", fractions, seed=0)
        .toArrow()
    )
    positions = to_coordinate_matrix(sample["position"], dimensions)
    is_query = sample["is_query"].to_numpy()
    return _CellMap(positions[~is_query], positions[is_query], num_cells, k)


def _split_batches_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split sorted batches wherever ``cell`` or ``is_query`` changes."""
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(group_keys)) + 1, len(group_keys)]
        ):
            yield divmod(int(group_keys[start]), 2), batch.slice(start, stop - start)


def _search_by_cells(
    queries: DataFrame,
    points: DataFrame,
    dimensions: int,
    k: int,
    reach: float,
    kind: str,
) -> DataFrame:
    # Deduplicate by position: at most one query and k points are needed for each.
    payload_cols = [name for name in points.columns if name != "position"]
    top_points = (
        top_rows_per_group(points, ["position"], payload_cols, k)
        .drop("place")
        .withColumn("is_query", F.lit(False))
    )
    unique_queries = queries.select(
        "position", F.lit(True).alias("is_query")
    ).distinct()
    combined = materialize(
        partition_by(
            top_points.unionByName(unique_queries, allowMissingColumns=True), "position"
        )
    )
    cell_map = broadcast_model(
        combined.sparkSession, _build_cell_map(combined, dimensions, k, reach)
    )

    def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = to_coordinate_matrix(batch["position"], dimensions)
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            yield batch.filter(~is_query).append_column(
                "cell", pa.array(cell_map.value.home(positions[~is_query]))
            )
            if is_query.any():
                query_indices, cells = cell_map.value.visits(positions[is_query], reach)
                yield batch.filter(is_query).take(query_indices).append_column(
                    "cell", pa.array(cells)
                )

    def search_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_cell = index = None
        for (cell, is_query), chunks in groupby(
            _split_batches_by_cell(batches), key=lambda chunk: chunk[0]
        ):
            if not is_query:
                cell_points = pa.Table.from_batches(
                    chunk for _, chunk in chunks
                ).select(["position", *payload_cols])
                indexed_cell, index = cell, _PointIndex(
                    cell_points, dimensions, k, reach
                )
            elif cell == indexed_cell:
                yield from (
                    index.with_neighbours(chunk.select(["position"]))
                    for _, chunk in chunks
                )

    assigned = combined.mapInArrow(
        assign_cells, combined.withColumn("cell", F.lit(None).cast("bigint")).schema
    )
    partitioned = assigned.repartitionById(
        get_parallelism(assigned.sparkSession), F.col("cell").cast("int")
    )
    points_first = partitioned.sortWithinPartitions("cell", "is_query")
    candidates = points_first.mapInArrow(
        search_cells, f"position array<double>, neighbours {kind}"
    )
    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, k
    ).alias("neighbours")
    return skew_safe_join(
        queries, candidates.groupBy("position").agg(nearest), ["position"]
    )


def _search_by_tiles(
    queries: DataFrame,
    points: DataFrame,
    dimensions: int,
    k: int,
    reach: float,
    kind: str,
) -> DataFrame:
    def search_tile(query_block: pa.Table, point_shard: pa.Table) -> pa.Table:
        if not (len(query_block) and len(point_shard)):
            return empty_result
        index = _PointIndex(
            point_shard.drop_columns(["_row", "_block", "_shard"]), dimensions, k, reach
        )
        batches = query_block.select(["_row", "position"]).to_batches()
        return pa.Table.from_batches(map(index.with_neighbours, batches)).drop_columns(
            "position"
        )

    schema = StructType.fromDDL(f"_row bigint, neighbours {kind}")
    empty_result = to_arrow_schema(schema).empty_table()
    row_id = F.monotonically_increasing_id()
    queries, points = (
        materialize(df.withColumn("_row", row_id)) for df in (queries, points)
    )
    num_blocks, num_shards = (
        math.ceil(df.count() * dimensions / VALUES_PER_TILE_SIDE)
        for df in (queries, points)
    )
    num_blocks = max(
        num_blocks,
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / num_shards),
    )
    query_blocks = queries.select(
        "_row", "position", F.pmod(F.hash("_row"), num_blocks).alias("_block")
    )
    point_shards = points.withColumn(
        "_shard", F.pmod(F.hash("_row"), num_shards)
    ).withColumn("_block", explode_range(num_blocks))
    query_blocks = query_blocks.withColumn("_shard", explode_range(num_shards))
    candidates = tiles(query_blocks, point_shards, ["_block", "_shard"]).applyInArrow(
        search_tile, schema
    )
    top_k = top_rows_per_group(
        candidates.select("_row", F.explode("neighbours").alias("entry")),
        ["_row"],
        ["entry"],
        k,
    )
    merged = top_k.groupBy("_row").agg(
        F.sort_array(F.collect_list("entry")).alias("neighbours")
    )
    return queries.join(merged, "_row").drop("_row")


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    dimensions: int,
    k: int,
    *,
    reach: float = 1.0,
    broadcast_limit: int = MAX_BROADCAST_POINTS,
) -> DataFrame:
    """Add a ``neighbours`` column holding each query's k nearest points, sorted by distance.

    Each neighbour is a struct of ``distance`` and the point's non-position columns, which break ties in column
    order. The result is empty if there are no points.

    Small point sets are broadcast, so the queries are not shuffled. Otherwise each point is assigned to one spatial
    cell and each query is replicated to every cell that may hold a neighbour. A task then indexes each cell's points
    and streams the queries through the index. For high-dimensional data, every query block is searched against
    every point shard instead, and the per-tile top k are merged by row ID.

    The result is exact unless ``reach`` is below 1. In that case, regardless of input size, a region is pruned if
    its distance exceeds ``reach`` times a radius known to contain k points.
    """
    entry_type = (
        points.drop("position")
        .select(F.lit(0.0).alias("distance"), "*")
        .schema.simpleString()
    )
    result = queries.withColumn("neighbours", F.lit(None).cast(f"array<{entry_type}>"))
    num_points = points.count()
    if num_points == 0:
        return result.limit(0)
    if num_points > min(broadcast_limit, MAX_BROADCAST_VALUES // dimensions):
        search = (
            _search_by_cells if dimensions <= MAX_CELL_DIMENSIONS else _search_by_tiles
        )
        return search(queries, points, dimensions, k, reach, f"array<{entry_type}>")
    index = broadcast_model(
        queries.sparkSession, _PointIndex(points.toArrow(), dimensions, k, reach)
    )
    return queries.mapInArrow(
        lambda batches: map(index.value.with_neighbours, batches), result.schema
    )


def find_nearest_neighbours_excluding_self(
    points: DataFrame, id_col: str, dimensions: int, k: int, **options
) -> DataFrame:
    """Run ``find_nearest_neighbours`` as a self-join, excluding each point from its own neighbours.

    Other points at the same position still count as neighbours.
    """
    result = find_nearest_neighbours(
        points, points.select("position", id_col), dimensions, k + 1, **options
    )
    without_self = F.filter(
        "neighbours", lambda neighbour: neighbour[id_col] != F.col(id_col)
    )
    return result.withColumn("neighbours", F.slice(without_self, 1, k))
