"""Test the generic operators against pandas and brute-force references on data with skewed keys."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyforge.operators import matching, neighbours, reshape
from tallyforge.operators.graphs import connected_components
from tallyforge.operators.joins import range_lookup, skew_safe_join, range_semi_join
from tallyforge.operators.neighbours import (
    find_nearest_neighbours_excluding_self,
    find_nearest_neighbours,
)
from tallyforge.operators.ordered import BLOCK_COLUMN, OrderedRows
from tallyforge.operators.quantiles import column_quantiles
from tallyforge.operators.sampling import (
    random_holdouts,
    sample_rows,
    with_permuted_column,
)
from tallyforge.operators.sets import have_same_rows
from tallyforge.operators.signals import pick_peaks, positive_flux, thin_peaks
from tallyforge.runtime import create_local_dataframe
from tests.support import assert_same_rows, to_pandas, physical_plan


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(["hot", None, "a", "b"], 6000, p=[0.6, 0.38, 0.01, 0.01]),
            "at": range(6000),
        }
    )
    pdf["amount"] = rng.integers(-5, 9, len(pdf))
    # Include runs of nulls at the start and in the middle that are long enough to span entire blocks.
    pdf["sparse"] = pdf["amount"].where(
        (rng.random(len(pdf)) < 0.1) & (pdf["at"] // 1500 % 2 == 1)
    )
    df = spark.createDataFrame(
        pdf, "key string, at bigint, amount bigint, sparse double"
    ).replace(math.nan, None)
    return pdf, OrderedRows.of(df, ["key"], ["at"])


def test_hot_keys_are_split_into_small_blocks(skewed):
    pdf, ordered = skewed
    assert (
        to_pandas(ordered.blocks)
        .groupby(["key", BLOCK_COLUMN], dropna=False)
        .size()
        .max()
        < len(pdf) / 10
    )


def test_uniform_keys_use_plain_window(spark):
    assert not OrderedRows.of(
        spark.range(20_000).withColumn("key", F.col("id") % 1000), ["key"], ["id"]
    ).is_cut


def test_running_totals_lag_and_lead_cross_block_boundaries(skewed):
    pdf, ordered = skewed
    windowed = (
        ordered.running_totals(total=F.col("amount"))
        .previous(before=F.col("sparse"))
        .following(after=F.col("sparse"))
    )
    result = to_pandas(windowed.rows).sort_values("at")
    groups = pdf.groupby("key", dropna=False)
    np.testing.assert_array_equal(result["total"], groups["amount"].cumsum())
    np.testing.assert_array_equal(
        result["before"],
        groups["sparse"].transform(lambda values: values.ffill().shift(1)),
    )
    np.testing.assert_array_equal(
        result["after"],
        groups["sparse"].transform(lambda values: values.bfill().shift(-1)),
    )


@pytest.mark.parametrize("reach", [3, 500])
def test_trailing_windows_span_one_or_more_blocks(skewed, reach):
    pdf, ordered = skewed
    windowed = ordered.trailing(
        reach,
        lambda window: {"sum": F.sum("amount").over(window.rowsBetween(-reach, 0))},
    )
    expected = pdf.groupby("key", dropna=False)["amount"].transform(
        lambda values: values.rolling(reach + 1, 1).sum()
    )
    np.testing.assert_array_equal(
        to_pandas(windowed.rows).sort_values("at")["sum"], expected
    )


@pytest.mark.parametrize("method", ["linear", "midpoint"])
def test_quantiles_are_exact_for_edge_case_distributions(spark, method):
    rng = np.random.default_rng(1)
    probabilities = [0, 0.25, 0.5, 0.999, 1]
    columns = {
        "narrow": 1e9 + rng.random(5000) * 1e-3,
        "wide": rng.standard_cauchy(5000) ** 9,
        "tied": rng.choice([0.0, -0.0, 5e-324, 7.0], 5000),
        "gaps": np.r_[3.0, math.inf, np.full(4998, math.nan)],
    }
    df = spark.createDataFrame(pd.DataFrame(columns)).withColumn(
        "void", F.lit(None).cast("double")
    )
    result = column_quantiles(
        df, df.columns, probabilities, midpoint=method == "midpoint"
    )
    assert result.keys() == columns.keys()
    for name, values in columns.items():
        np.testing.assert_allclose(
            result[name],
            np.quantile(values[np.isfinite(values)], probabilities, method=method),
            rtol=1e-14,
        )


def test_skew_safe_join_allows_aqe_to_split_skewed_partitions(spark):
    session = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = session.range(200_000).withColumn(
        "key", F.when(F.col("id") % 10 == 0, F.col("id") % 997)
    )
    joined = skew_safe_join(facts, facts.groupBy("key").count(), ["key"]).agg(
        F.count("id"), F.max(F.col("id") + F.col("count"))
    )
    assert joined.collect() == [(200_000, 199_999 + 180_000)]
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_range_semi_join_returns_each_matching_row_once(spark):
    left = [(key, ts) for key in (1, 2, None) for ts in range(-30, 30)] * 2
    right = [(1, -12), (1, -11), (1, 0), (1, 21), (None, 3), (2, None)]
    result = range_semi_join(
        *(
            create_local_dataframe(spark, side, "key int, at int")
            for side in (left, right)
        ),
        ["key"],
        "at",
        4,
    )
    assert_same_rows(
        result,
        [
            (key, ts)
            for key, ts in left
            if key == 1
            and any(abs(ts - right_ts) <= 4 for right_ts in (-12, -11, 0, 21))
        ],
    )


def test_range_lookup_returns_first_match_for_overlapping_ranges(spark):
    rng = np.random.default_rng(2)
    ranges = [
        (label, float(low), float(low + rng.choice([0, 1, 7, 90])))
        for label, low in enumerate(rng.integers(0, 500, 40))
    ]
    values = [value / 2 for value in range(-10, 1300)]
    result = range_lookup(
        create_local_dataframe(spark, zip(values * 2), "value double"),
        create_local_dataframe(spark, ranges, "label int, low double, high double"),
    )
    labels_by_value = {
        value: [label for label, low, high in ranges if low <= value <= high]
        for value in values
    }
    assert_same_rows(
        result,
        [(value, min(labels)) for value, labels in labels_by_value.items() if labels],
    )


@pytest.mark.parametrize(
    ("dimensions", "broadcast_limit"), [(2, 0), (2, 10_000), (10, 0), (20, 0)]
)
def test_knn_is_exact_with_duplicates_ties_and_outliers(
    spark, dimensions, broadcast_limit
):
    rng = np.random.default_rng(3)
    points = rng.integers(0, 40, (3000, dimensions)) * 1.0
    queries = rng.integers(-5, 45, (600, dimensions)) * 1.0
    points[:1000], queries[:200], points[-1], queries[-1] = (
        points[0],
        queries[0],
        1e7,
        -1e9,
    )
    dfs = (
        create_local_dataframe(
            spark, enumerate(side.tolist()), "id bigint, position array<double>"
        )
        for side in (queries, points)
    )
    result = find_nearest_neighbours(
        *dfs, dimensions, 4, broadcast_limit=broadcast_limit
    ).select("id", F.col("neighbours.id").alias("ids"))
    distances = np.sqrt(((queries[:, None] - points) ** 2).sum(axis=2))
    assert_same_rows(
        result, enumerate(np.argsort(distances, axis=1, kind="stable")[:, :4].tolist())
    )


def test_high_dimensional_knn_merges_tiles_without_partitioning_by_position(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "VALUES_PER_TILE_SIDE", 64 * 150)
    points = np.random.default_rng(4).normal(size=(700, 64))
    df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id bigint, position array<double>"
    )
    result = find_nearest_neighbours(df, df, 64, 8, broadcast_limit=0).select(
        "id", F.col("neighbours.id").alias("ids")
    )
    assert_same_rows(
        result,
        enumerate(
            ((points[:, None] - points) ** 2).sum(axis=2).argsort()[:, :8].tolist()
        ),
    )
    assert "partitioning(position" not in physical_plan(result)


def test_approximate_cell_based_knn_has_high_recall(spark):
    points = np.random.default_rng(5).lognormal(size=(20_000, 6))
    df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id bigint, position array<double>"
    )
    result = (
        find_nearest_neighbours_excluding_self(
            df, "id", 6, 5, reach=0.6, broadcast_limit=0
        )
        .where("id < 500")
        .collect()
    )
    exact_kth_distances = [
        np.partition(np.linalg.norm(points - points[row.id], axis=1), 5)[5]
        for row in result
    ]
    distances = np.array(
        [[neighbour.distance for neighbour in row.neighbours] for row in result]
    )
    assert np.mean(distances.T <= np.array(exact_kth_distances) + 1e-9) >= 0.95


def test_knn_with_fewer_than_k_points(spark):
    points = create_local_dataframe(
        spark, [(1, [0.0]), (2, [3.0]), (3, [3.0])], "id bigint, position array<double>"
    )
    result = find_nearest_neighbours_excluding_self(
        points, "id", 1, 5, broadcast_limit=0
    ).select("id", "neighbours.distance")
    assert_same_rows(result, [(1, [3.0, 3.0]), (2, [0.0, 3.0]), (3, [0.0, 3.0])])


def test_connected_components_contracts_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(10, 400)]
        + [(999, node) for node in range(500, 700)]
        + [(3, 3), (-1, -2)]
    )
    result = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), edges_per_task=100
    )
    expected = [(node, 10) for node in range(10, 401)] + [
        (node, 500) for node in [*range(500, 700), 999]
    ]
    assert_same_rows(result, [*expected, (-1, -2), (-2, -2)])


def test_positive_flux_sums_only_level_increases(spark):
    levels = {4: {0: 5, 1: 2}, 5: {0: 3, 1: 6, 2: 1}, 6: {2: 1}, 9: {0: -4}}
    rows = [
        ("s", frame, band, level)
        for frame, bands in levels.items()
        for band, level in bands.items()
    ]
    result = positive_flux(
        create_local_dataframe(
            spark, rows, "signal string, frame int, band int, level int"
        )
    )
    assert_same_rows(result, [("s", 4, 7), ("s", 5, 5), ("s", 10, 4)])


def test_peaks_are_picked_and_thinned_relative_to_last_retained_peak(spark):
    def make_signal_df(flux):
        return create_local_dataframe(
            spark,
            (("s", *entry) for entry in flux.items()),
            "signal string, frame int, flux int",
        )

    assert_same_rows(
        pick_peaks(make_signal_df({7: 10, 8: 9, 20: 1, 30: 6}), 1.0, 3, 3),
        [("s", 7, 10), ("s", 30, 6)],
    )
    assert_same_rows(
        pick_peaks(make_signal_df({7: 10, 8: 9, 20: 1}), 1.0, 1, 1),
        [("s", 7, 10), ("s", 8, 9), ("s", 20, 1)],
    )
    thinned = thin_peaks(make_signal_df(dict.fromkeys([0, 1, 3, 4, 7, 8, 20], 1)), 3)
    assert_same_rows(thinned.select("frame"), zip([0, 4, 8, 20]))


def _maximum_matching_size(detections, annotations, tolerance):
    detection_by_annotation = {}

    def augment(detection, visited):
        for annotation, ts in enumerate(annotations):
            if (
                abs(ts - detections[detection]) <= tolerance
                and annotation not in visited
            ):
                visited.add(annotation)
                if annotation not in detection_by_annotation or augment(
                    detection_by_annotation[annotation], visited
                ):
                    detection_by_annotation[annotation] = detection
                    return True
        return False

    return sum(augment(detection, set()) for detection in range(len(detections)))


def test_chunked_matching_agrees_with_augmenting_path_reference(spark, monkeypatch):
    monkeypatch.setattr(matching, "FACTORS_PER_PRODUCT", 7)
    rng = np.random.default_rng(4)
    times = {
        (key, is_detection): rng.integers(0, 3 * size, size).tolist()
        for (key, size), is_detection in product(enumerate([400, 30, 2]), (True, False))
    }
    events = create_local_dataframe(
        spark,
        ((*group, ts) for group in times for ts in times[group]),
        "key int, is_detection boolean, at bigint",
    )
    expected = [
        (key, _maximum_matching_size(times[key, True], times[key, False], 3))
        for key in range(3)
    ]
    assert_same_rows(matching.count_matches(events, ["key"], 3), expected)


def test_mean_match_scores_across_recordings(spark):
    # Times are in tenths of a second; every recording has one annotation per second from 1s to 6s.
    detections = [[10, 22, 30, 43, 49, 60], [10, 30, 35, 45, 46], [10]]
    events = [(key, ts, True) for key, times in enumerate(detections) for ts in times]
    events += [(key, ts, False) for key in range(3) for ts in range(10, 70, 10)]
    scores = matching.match_scores(
        create_local_dataframe(
            spark, events, "key int, at bigint, is_detection boolean"
        ),
        ["key"],
        1,
    )
    assert to_pandas(scores)[
        ["precision_score", "recall_score", "f_score"]
    ].mean().tolist() == pytest.approx([31 / 45, 7 / 18, 304 / 693])


def test_samples_have_exact_sizes_regardless_of_partitioning(spark):
    df = spark.range(-500, 500)
    assert have_same_rows(
        sample_rows(df, "id", 25), sample_rows(df.repartition(3), "id", 25)
    )
    first, second = random_holdouts(df, "id", 300, 2).values()
    first_size, second_size, overlap = df.agg(
        F.count_if(first), F.count_if(second), F.count_if(first & second)
    ).first()
    assert first_size == second_size == 300 and 50 < overlap < 130


def test_each_repeat_produces_an_independent_permutation(spark):
    result = to_pandas(
        with_permuted_column(spark.range(400), "id", "id", "other", 2)
    ).pivot(index="id", columns="repeat", values="other")
    assert sorted(result[1]) == sorted(result[2]) == list(range(400))
    assert (result[1] == result[2]).mean() < 0.05 and abs(
        np.corrcoef(result.index, result[1])[0, 1]
    ) < 0.2


def test_reshape_round_trip(spark):
    wide_df = create_local_dataframe(
        spark, [("a", 1, 2), ("b", 3, None)], "name string, x int, y int"
    )
    assert have_same_rows(
        reshape.pivot_wider(
            reshape.melt(wide_df, ["x", "y"], ["name"]),
            ["name"],
            "column_name",
            ["x", "y"],
            F.max("value"),
        ),
        wide_df,
    )
    assert not have_same_rows(wide_df, wide_df.union(wide_df))
    assert_same_rows(
        reshape.transpose(wide_df, [], "name", ["a", "b"]),
        [("x", 1, 3), ("y", 2, None)],
    )
    assert reshape.columns_of_type(wide_df, StringType) == ["name"]
