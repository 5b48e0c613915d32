"""Exact density-based clustering (DBSCAN) in the plane, without listing the pairs of neighbours.

The plane is cut into cells so small that the points of one cell are all neighbours (Gan and Tao, 2015). A cell
with enough points holds only core points, however many there are, so only the few points of sparse cells ever
count their neighbours. Clusters are the connected components of cells, not of points. Any number of
settings is clustered in the same jobs, each on a grid of its own. The points are stored once: their copies for the
settings are formed while they are read, and only those around sparse cells or doubtful links are kept.
"""

from collections.abc import Callable, Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numeric import floor_as_double
from tallyforge.kernels.kdtree import KdTree
from tallyforge.operators.graphs import connected_components
from tallyforge.operators.joins import (
    explode_range,
    skew_safe_join,
    skew_safe_join_broadcast,
)
from tallyforge.operators.neighbours import to_coordinate_matrix
from tallyforge.runtime import materialize, partition_by, get_parallelism

NOISE_CLUSTER_ID = -1
CELL_KEYS = ["setting", "cell_x", "cell_y"]

# Just below 1 / sqrt(2) radii, which puts every neighbour of a point at most two cells away.
CELL_SIDE = 0.7
NEIGHBOUR_OFFSETS = list(product(range(-2, 3), repeat=2))

# A cell's outermost points in these directions settle almost every link to another cell.
DIRECTIONS = [
    direction for direction in product((-1, 0, 1), repeat=2) if any(direction)
]

POINTS_PER_PART = 100_000

# Added to the squared radius, so that a distance of exactly one radius counts whatever floating point does.
TOLERANCE = 1e-9


def _explode_neighbour_cells(
    rows: DataFrame, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Repeat each row for every offset, with its cell moved by that offset."""
    moved = ", ".join(f"cell_x + {dx}, cell_y + {dy}" for dx, dy in offsets)
    cells = F.expr(f"stack({len(offsets)}, {moved}) AS (cell_x, cell_y)")
    return rows.select(*rows.drop("cell_x", "cell_y").columns, cells)


def _points_within_radius(a: Column, b: Column, limit: Column) -> Column:
    return F.pow(a["x"] - b["x"], 2) + F.pow(a["y"] - b["y"], 2) <= limit


def _boxes_within_radius(
    a: tuple[Column, Column], b: tuple[Column, Column], limit: Column
) -> Column:
    """Whether two boxes, each given by its low and high corner, come within reach of each other."""
    x, y = (
        F.greatest(a[0][axis] - b[1][axis], b[0][axis] - a[1][axis], F.lit(0.0))
        for axis in "xy"
    )
    return F.pow(x, 2) + F.pow(y, 2) <= limit


def _bounding_box(cell: str) -> tuple[Column, Column]:
    return F.col(f"{cell}.low"), F.col(f"{cell}.high")


def _find_sparse_point_neighbours(points: DataFrame, limit: Column) -> DataFrame:
    """For each point of a sparse cell: its neighbours in sparse cells one by one, and a count per dense cell."""
    probes = points.filter(~F.col("is_dense")).select(
        F.col("row").alias("probe"), F.col("at").alias("probe_at"), *CELL_KEYS
    )
    pairs = (
        _explode_neighbour_cells(probes, NEIGHBOUR_OFFSETS)
        .join(points, CELL_KEYS)
        .filter(_points_within_radius(F.col("probe_at"), F.col("at"), limit))
    )
    return pairs.groupBy(
        "probe", *CELL_KEYS, F.when(~F.col("is_dense"), F.col("row")).alias("row")
    ).count()


def _cells(points: DataFrame) -> DataFrame:
    """Each cell's number of ``rows`` and ``first_id``, and as the struct ``cell`` its box and outermost points."""
    # Plain numbers are aggregated without sorting the points. Both coordinates follow the same choices among ties.
    outermost = (
        "struct(max_by(at.x, {0}) AS x, max_by(at.y, {0}) AS y)".format(
            f"{dx} * at.x + {dy} * at.y"
        )
        for dx, dy in DIRECTIONS
    )
    summary = f"""struct(
        ceil(count(*) / {POINTS_PER_PART}) AS parts, cell_x, cell_y,
        struct(min(at.x) AS x, min(at.y) AS y) AS low, struct(max(at.x) AS x, max(at.y) AS y) AS high,
        array_distinct(array({", ".join(outermost)})) AS outermost)"""
    cells = points.groupBy(*CELL_KEYS)
    return cells.agg(
        F.count("*").alias("rows"),
        F.min("id").alias("first_id"),
        F.expr(summary).alias("cell"),
    )


def _find_links_by_nearest_neighbour(
    pairs: DataFrame, core: DataFrame, limit: Column
) -> DataFrame:
    """Settle pairs of cells by a nearest-neighbour search among the points that face the other cell.

    A crowded cell is dealt into parts of bounded size, and each task compares one part with one part.
    """

    def facing(own: str, other: str) -> DataFrame:
        members = pairs.select("*", f"{own}.cell_x", f"{own}.cell_y").join(
            core, CELL_KEYS
        )
        return members.filter(
            _boxes_within_radius(
                (F.col("at"), F.col("at")), _bounding_box(other), limit
            )
        ).select(
            F.col("a.node").alias("a"),
            F.col("b.node").alias("b"),
            F.pmod(F.xxhash64("row"), f"{own}.parts").alias(f"part_{own}"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}.parts") - 1)).alias(
                f"part_{other}"
            ),
            F.lit(own == "a").alias("is_first"),
            F.array("at.x", "at.y").alias("position"),
            limit.alias("limit"),
        )

    def link(group: pa.Table) -> pa.Table:
        positions = to_coordinate_matrix(group["position"], 2)
        is_first = group["is_first"].to_numpy()
        first = positions[is_first]
        second = positions[~is_first]
        is_linked = False
        if len(first) and len(second):
            closest = first[KdTree(first, 64).nearest(second, 1)[1][:, 0]]
            is_linked = ((closest - second) ** 2).sum(axis=1).min() <= group["limit"][
                0
            ].as_py()
        return group.select(["a", "b"]).slice(0, int(is_linked))

    task = ["a", "b", "part_a", "part_b"]
    sides = partition_by(
        facing("a", "b").unionByName(facing("b", "a")), *task
    ).distinct()
    return sides.groupBy(*task).applyInArrow(link, "a bigint, b bigint")


def _merge_linked_cells(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Give one ``piece`` number to the cells whose pieces are connected by the links."""
    merged = skew_safe_join(
        cells, connected_components(links).toDF("piece", "whole"), ["piece"], "left"
    )
    return materialize(
        merged.withColumn("piece", F.coalesce("whole", "piece")).drop("whole")
    )


def _cluster_core_cells(
    cells: DataFrame, core_in: Callable[[DataFrame], DataFrame], limit: Column
) -> DataFrame:
    """The ``rows`` and ``cluster_id`` of these cells of core points; ``core_in`` gives the points of some of them."""
    cells = materialize(
        cells.withColumn(
            "cell", F.col("cell").withField("node", F.monotonically_increasing_id())
        )
    )
    pieces = cells.select(
        *CELL_KEYS, "rows", "first_id", "cell.node", F.col("cell.node").alias("piece")
    )
    cells = cells.select(*CELL_KEYS, "cell")
    ahead = _explode_neighbour_cells(
        cells.withColumnRenamed("cell", "a"),
        [offset for offset in NEIGHBOUR_OFFSETS if offset > (0, 0)],
    )
    pairs = ahead.join(cells.withColumnRenamed("cell", "b"), CELL_KEYS).filter(
        _boxes_within_radius(_bounding_box("a"), _bounding_box("b"), limit)
    )
    touching = F.exists(
        "a.outermost",
        lambda a: F.exists("b.outermost", lambda b: _points_within_radius(a, b, limit)),
    )
    ends = (F.col(end).dropFields("outermost").alias(end) for end in "ab")
    pairs = materialize(pairs.select("setting", touching.alias("touching"), *ends))
    links = pairs.filter("touching").select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")
    )
    pieces = _merge_linked_cells(pieces, links)

    def with_pieces(ends: DataFrame, **nodes: str) -> DataFrame:
        for name, node in nodes.items():
            ends = ends.join(
                pieces.select("node", "piece").toDF("_node", name),
                F.col(node) == F.col("_node"),
            )
            ends = ends.drop("_node")
        return ends

    # Only a link between pieces that are still apart can change a cluster.
    doubtful = with_pieces(
        pairs.filter(~F.col("touching")), first="a.node", second="b.node"
    )
    doubtful = materialize(
        doubtful.filter(F.col("first") != F.col("second")).select("setting", "a", "b")
    )
    core = materialize(
        core_in(
            doubtful.select("setting", F.inline(F.array("a", "b"))).select(*CELL_KEYS)
        )
    )
    found = with_pieces(
        _find_links_by_nearest_neighbour(doubtful, core, limit), first="a", second="b"
    )
    pieces = _merge_linked_cells(pieces, found.select("first", "second").toDF("a", "b"))
    names = pieces.groupBy("piece").agg(F.min("first_id").alias("cluster_id"))
    return skew_safe_join(pieces, names, ["piece"]).select(
        *CELL_KEYS, "rows", "cluster_id"
    )


def dbscan(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """The ``role`` (core, border or noise) and ``cluster_id`` of points with a unique ``id``, ``x`` and ``y``.

    A cluster is named after its smallest core id, a border point joins the smallest cluster in reach, and noise
    has -1. A point counts as its own neighbour.
    """
    return dbscan_sweep(points, [(radius, min_points)]).drop("setting", "x", "y")


def dbscan_sweep(points: DataFrame, settings: Sequence[tuple[float, int]]) -> DataFrame:
    """The rows of ``dbscan`` with ``x`` and ``y``, for every numbered ``setting`` of radius and least neighbourhood.

    The result is cheap to read again, and need not be stored.
    """
    radius, min_points = (
        F.lit([float(value) for value in values])[F.col("setting")]
        for values in zip(*settings)
    )
    limit = radius * radius + TOLERANCE
    cell = (
        floor_as_double(F.col(axis) / (CELL_SIDE * radius)).alias(f"cell_{axis}")
        for axis in "xy"
    )
    # In strips of the plane, a task meets few cells and reduces their points before any shuffle.
    points = points.select("id", "x", "y").repartitionByRange(
        get_parallelism(points.sparkSession), "x", "y", "id"
    )
    points = materialize(
        points.sortWithinPartitions("y").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    copies = points.withColumn("setting", explode_range(len(settings)))
    copies = copies.select(
        "row", "id", F.struct("x", "y").alias("at"), "setting", *cell
    )
    cells = materialize(
        _cells(copies).withColumn("is_dense", F.col("rows") >= min_points)
    )
    dense = cells.filter("is_dense").drop("is_dense")
    is_sparse = ~F.col("is_dense")

    fringe = cells.join(
        _explode_neighbour_cells(
            cells.filter(is_sparse).select(*CELL_KEYS), NEIGHBOUR_OFFSETS
        ),
        CELL_KEYS,
        "left_semi",
    )
    fringe = materialize(
        skew_safe_join_broadcast(
            copies, fringe.select(*CELL_KEYS, "rows", "is_dense"), CELL_KEYS
        )
    )
    contacts = materialize(_find_sparse_point_neighbours(fringe, limit))
    probe = ["setting", F.col("probe").alias("row")]
    crowded = contacts.groupBy(*probe).agg(
        (F.sum("count") >= F.min(min_points)).alias("is_core")
    )
    # Only points of sparse cells have been counted; all others are core points.
    is_core = F.coalesce("is_core", F.lit(True))
    copy = ["setting", "row"]
    sparse = materialize(
        fringe.filter(is_sparse)
        .join(crowded, copy, "left")
        .withColumn("is_core", is_core)
    )
    sparse_core = sparse.filter("is_core").select(*copies.columns)

    def core_in(wanted: DataFrame) -> DataFrame:
        whole = skew_safe_join_broadcast(
            copies,
            dense.join(wanted, CELL_KEYS, "left_semi").select(*CELL_KEYS, "rows"),
            CELL_KEYS,
        )
        return whole.unionByName(sparse_core.join(wanted, CELL_KEYS, "left_semi"))

    def labelled(rows: DataFrame, role: Column) -> DataFrame:
        cluster = F.coalesce(
            "cluster_id", F.lit(NOISE_CLUSTER_ID).cast("bigint")
        ).alias("cluster_id")
        return rows.select("setting", "id", role.alias("role"), cluster, "at.x", "at.y")

    clusters = materialize(
        _cluster_core_cells(dense.unionByName(_cells(sparse_core)), core_in, limit)
    )
    reached = (
        contacts.join(crowded, copy, "left").filter(is_core).join(clusters, CELL_KEYS)
    )
    reached = reached.groupBy(*probe).agg(F.min("cluster_id").alias("cluster_id"))
    others = sparse.filter(~F.col("is_core")).join(reached, copy, "left")
    others = labelled(
        others, F.when(F.isnull("cluster_id"), "noise").otherwise("border")
    )
    outer = materialize(
        labelled(sparse_core.join(clusters, CELL_KEYS), F.lit("core")).union(others)
    )
    inner = skew_safe_join_broadcast(
        copies, clusters.filter(F.col("rows") >= min_points), CELL_KEYS
    )
    return labelled(inner, F.lit("core")).union(outer)
