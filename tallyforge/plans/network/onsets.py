"""Grid search over burst detector parameters, evaluated against analyst-annotated onsets."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.calendar import (
    MICROS_PER_MINUTE,
    epoch_micros,
    from_epoch_minute,
)
from tallyforge.operators.joins import (
    explode_range,
    skew_safe_join,
    with_global_aggregates,
)
from tallyforge.operators.matching import match_scores
from tallyforge.operators.signals import pick_peaks, positive_flux, thin_peaks
from tallyforge.plans.network.traffic import aggregate_traffic_levels
from tallyforge.runtime import cached, materialize, partition_by, create_local_dataframe
from tallyforge.sources.outputs import JobOutput
from tallyforge.sources.tables import read_table

PARAM_COLUMNS = ["threshold", "avg_kernel", "max_kernel", "merge_minutes"]
PARAM_GRID_SCHEMA = (
    "setting int, threshold double, avg_kernel int, max_kernel int, merge_minutes int"
)

# Mean scores within this tolerance of the maximum count as tied for best.
SCORE_TOLERANCE = 1e-9


def _compute_onset_outcomes(
    flux: DataFrame, param_grid: Sequence[tuple[float, int, int, int]]
) -> DataFrame:
    """Return the distinct, non-empty onset ``frames`` arrays per ``src_ip``, with their grid indices as ``settings``.

    Most settings produce the same peaks for a host, so peak lists are deduplicated before thinning. Peak picking
    shares a single shuffle across all settings.
    """
    frames = F.sort_array(F.collect_list("frame")).alias("frames")
    peak_grid = sorted({params[:3] for params in param_grid})
    gaps = sorted({params[3] for params in param_grid})

    def get_peak_frames(index: int) -> DataFrame:
        return (
            pick_peaks(flux, *peak_grid[index])
            .groupBy("signal")
            .agg(frames, F.lit(index).alias("picker"))
        )

    with cached(
        partition_by(flux, "signal").sortWithinPartitions("signal", "frame")
    ) as flux:
        # Spark only reuses a cached DataFrame's partitioning once the cache is materialized.
        flux.count()
        peaks = partition_by(
            reduce(DataFrame.union, map(get_peak_frames, range(len(peak_grid)))),
            "signal",
            "frames",
        )
        peaks = materialize(
            peaks.groupBy("signal", "frames").agg(
                F.collect_list("picker").alias("pickers")
            )
        )

    trial_key = F.struct(
        F.col("signal").alias("src_ip"), F.array_min("pickers").alias("picker"), "gap"
    ).alias("signal")
    trials = peaks.withColumn("gap", explode_range(len(gaps))).select(
        trial_key, "pickers", "frames"
    )
    # Thinning depends only on time, so flux can be a placeholder.
    exploded_peaks = trials.select(
        "signal", F.explode("frames").alias("frame"), F.lit(0).alias("flux")
    )
    thinned_peaks = thin_peaks(
        partition_by(exploded_peaks, "signal"), F.lit(gaps)[F.col("signal.gap")]
    )
    # This index arithmetic relies on the grid being the sorted Cartesian product of peak parameters and gaps.
    grid_indices = F.transform(
        "pickers", lambda index: index * len(gaps) + F.col("signal.gap")
    )
    outcomes = (
        thinned_peaks.groupBy("signal")
        .agg(frames)
        .join(trials.drop("frames"), "signal")
    )
    return outcomes.groupBy("signal.src_ip", "frames").agg(
        F.flatten(F.collect_list(grid_indices)).alias("settings")
    )


def _with_empty_outcomes(
    outcomes: DataFrame, hosts: DataFrame, grid_size: int
) -> DataFrame:
    """Add an empty outcome per host for any settings that detect no onsets, and assign each row an ``outcome`` ID."""
    covered = outcomes.groupBy("src_ip").agg(
        F.flatten(F.collect_list("settings")).alias("covered")
    )
    missing = F.array_except(
        F.lit(list(range(grid_size))), F.coalesce("covered", F.array())
    ).alias("settings")
    empty = materialize(
        hosts.join(covered, "src_ip", "left")
        .select("src_ip", missing)
        .filter(F.size("settings") > 0)
    )
    return outcomes.unionByName(empty, allowMissingColumns=True).withColumn(
        "outcome", F.array_min("settings")
    )


def onset_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Sequence[float] = (0.5, 100, 400, 1600),
    avg_kernels: Sequence[int] = (3, 7, 15),
    max_kernels: Sequence[int] = (3, 5),
    merge_minutes: Sequence[int] = (0, 2, 5),
    tolerance_minutes: float = 3,
) -> DataFrame:
    """Evaluate each burst detector setting against the annotated onsets and flag those with the best F-score.

    Each host's detections and annotations are matched one-to-one within ``tolerance_minutes``. Counts are summed and
    scores averaged over all hosts in either table. Writes each host's onsets to ``onsets`` using the best setting,
    with ties broken by grid order.
    """
    packets, labels = (
        read_table(spark, data_dir, name) for name in ("packets", "onset_annotations")
    )
    param_grid = sorted(
        set(product(map(float, thresholds), avg_kernels, max_kernels, merge_minutes))
    )
    flux = materialize(positive_flux(aggregate_traffic_levels(packets)))
    hosts = packets.select("src_ip").union(labels.select("src_ip")).dropna().distinct()
    outcomes = _with_empty_outcomes(
        materialize(_compute_onset_outcomes(flux, param_grid)), hosts, len(param_grid)
    )

    keys = ["src_ip", "outcome"]
    minute_start = F.col("frame").cast("bigint") * MICROS_PER_MINUTE
    # An empty outcome keeps one placeholder row (neither a detection nor an annotation) so that it is still scored.
    detections = outcomes.select(
        *keys, F.explode_outer("frames").alias("frame")
    ).select(
        *keys,
        minute_start.alias("at"),
        F.when(F.isnotnull("frame"), True).alias("is_detection"),
    )
    annotations = labels.select(
        "src_ip",
        epoch_micros("onset_at").alias("at"),
        F.lit(False).alias("is_detection"),
    )
    ground_truth = skew_safe_join(
        annotations.dropna(), outcomes.select(*keys), ["src_ip"]
    )
    tolerance_micros = round(tolerance_minutes * MICROS_PER_MINUTE)
    outcome_scores = match_scores(
        detections.unionByName(ground_truth), keys, tolerance_micros
    ).join(outcomes, keys)
    metrics = (
        outcome_scores.withColumn("setting", F.explode("settings"))
        .groupBy("setting")
        .agg(
            *(F.sum(name).alias(name) for name in ("detections", "matches")),
            *(
                F.avg(f"{name}_score").alias(f"mean_{name}")
                for name in ("precision", "recall", "f")
            ),
        )
    )
    grid_df = create_local_dataframe(
        spark,
        ((index, *params) for index, params in enumerate(param_grid)),
        PARAM_GRID_SCHEMA,
    )
    scores = with_global_aggregates(
        materialize(grid_df.join(metrics, "setting")), F.max("mean_f").alias("highest")
    )
    scores = scores.withColumn(
        "is_best", F.col("mean_f") >= F.col("highest") - SCORE_TOLERANCE
    ).drop("highest")

    best_params = param_grid[
        scores.filter("is_best").agg(F.min("setting")).first()[0] or 0
    ]
    peaks = thin_peaks(pick_peaks(flux, *best_params[:3]), best_params[3]).withColumns(
        dict(zip(PARAM_COLUMNS, map(F.lit, best_params)))
    )
    onset_cols = (
        F.col("signal").alias("src_ip"),
        from_epoch_minute("frame").alias("onset_minute"),
        "flux",
    )
    onsets = peaks.select(*onset_cols, *PARAM_COLUMNS)
    JobOutput(spark, "onset_parameter_search", output_dir).table("onsets", onsets)
    return scores.drop("setting")
