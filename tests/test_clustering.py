"""Tests for clustering results against brute-force references and expected invariants."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyforge.models import density, prototypes
from tallyforge.plans import listings, loans
from tallyforge.runtime import create_local_dataframe
from tests.support import assert_same_rows, to_pandas, load, load_csv, write_table


def squared_distances(a, b):
    a, b = np.asarray(a), np.asarray(b)
    return sum(
        np.subtract.outer(a[:, axis], b[:, axis]) ** 2 for axis in range(a.shape[1])
    )


def load_standardised_points(data_dir, columns, required=()):
    points = (
        load(data_dir, "loans")
        .dropna(subset=[*columns, *required])
        .set_index("loan_id")
        .sort_index()[columns]
    )
    return (points - points.mean()) / points.std(ddof=0)


def index_by_loan_id(result_df):
    return to_pandas(result_df).set_index("loan_id").sort_index()


def lloyd_inertia(points, k, seed):
    centroids = points.drop_duplicates().sample(k, random_state=seed)
    for _ in range(40):
        centroids = points.groupby(
            squared_distances(points, centroids).argmin(axis=1)
        ).mean()
    return squared_distances(points, centroids).min(axis=1).sum()


def assert_modes_are_most_frequent(assignments, records, fields):
    for field in fields:
        for (_, mode), values in records[field].groupby(
            [assignments["cluster"], assignments[f"mode_{field}"]]
        ):
            assert (values == mode).sum() == values.value_counts().max()


def test_k_modes(spark, data, tmp_path):
    fields = ["brand", "model", "website", "owners"]
    records = (
        load(data, "car_listings").set_index("listing_id").sort_index()[fields].dropna()
    )
    assignments = (
        to_pandas(listings.kmodes_listing_clusters(spark, data, str(tmp_path)))
        .set_index("listing_id")
        .sort_index()
    )
    modes = (
        assignments.drop(columns="mismatches")
        .drop_duplicates()
        .set_index("cluster")
        .sort_index()
    )
    assert modes.index.tolist() == [0, 1, 2] and not modes.duplicated().any()
    assert_modes_are_most_frequent(assignments, records, fields)
    mismatches = (records.to_numpy()[:, None] != modes.to_numpy()).sum(axis=2)
    assert (mismatches.min(axis=1) == assignments["mismatches"]).all()
    assert (
        mismatches[range(len(assignments)), assignments["cluster"]]
        == assignments["mismatches"]
    ).all()
    assert (
        load_csv(tmp_path / "cluster_sizes")["mismatches"].max()
        == assignments["mismatches"].sum()
    )


def reference_dbscan(ids, points, radius, min_points):
    adjacency = squared_distances(points, points) <= radius**2 + 1e-9
    is_core = adjacency.sum(axis=1) >= min_points
    labels = np.full(len(ids), -1)
    for seed in np.flatnonzero(is_core):
        frontier = (np.arange(len(ids)) == seed) & (labels == -1)
        while frontier.any():
            labels[frontier] = ids[seed]
            frontier = adjacency[frontier & is_core].any(axis=0) & (labels == -1)
    return zip(
        ids, np.select([is_core, labels >= 0], ["core", "border"], "noise"), labels
    )


def reference_silhouettes(points, labels):
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    points = np.asarray(points)
    scores = np.zeros(len(cluster_ids))
    for i in np.flatnonzero(sizes[cluster_ids] > 1):
        sums = np.bincount(cluster_ids, np.linalg.norm(points - points[i], axis=1))
        intra_dist = sums[cluster_ids[i]] / (sizes[cluster_ids[i]] - 1)
        inter_dist = np.delete(sums / sizes, cluster_ids[i]).min()
        scores[i] = (inter_dist - intra_dist) / max(intra_dist, inter_dist, 1e-300)
    return scores


@pytest.mark.parametrize(
    ("module", "job"), [(prototypes, listings.kmodes_listing_clusters)]
)
def test_raises_when_max_iterations_exceeded(spark, small, monkeypatch, module, job):
    monkeypatch.setattr(module, "MAX_ITERATIONS", 0)
    with pytest.raises(RuntimeError, match="after 0 iterations"):
        job(spark, small)


def test_dbscan_matches_reference_when_dense_cells_are_partitioned(spark, monkeypatch):
    monkeypatch.setattr(density, "POINTS_PER_PART", 2)
    monkeypatch.setattr(density, "DIRECTIONS", [(1, 0)])
    points = np.random.default_rng(1).uniform(-15, 15, (1300, 2)).round(1)
    points_df = create_local_dataframe(
        spark,
        ((point_id, *point) for point_id, point in enumerate(points.tolist())),
        "id bigint, x double, y double",
    )
    assert_same_rows(
        density.dbscan(points_df, 1.0, 4),
        reference_dbscan(np.arange(1300), points, 1.0, 4),
    )


def mutual_information(labels_a, labels_b):
    joint = pd.Series(zip(labels_a, labels_b)).value_counts(normalize=True)
    return sum(
        probability
        * math.log(
            probability * len(labels_a) ** 2 / (labels_a.count(a) * labels_b.count(b))
        )
        for (a, b), probability in joint.items()
    )


@pytest.mark.parametrize(
    ("brands", "websites"), [("aaa", "xxx"), ("abc", "xyz"), ("aab", "yyx")]
)
def test_equivalent_clusterings_have_perfect_agreement_scores(
    spark, tmp_path, brands, websites
):
    rows = [
        {"brand": brand, "website": website}
        for brand, website in zip([*brands, None], websites + "x")
    ]
    assert_same_rows(
        listings.cluster_agreement_scores(
            spark, write_table(tmp_path, "car_listings", rows)
        ),
        [(3, 1.0, 1.0, 1.0)],
    )
