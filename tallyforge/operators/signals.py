"""Onset detection on many multi-band signals.

Signals are sparse: there is at most one row per ``signal``, integer ``frame`` and band, and missing frames are
treated as 0. A signal's size is therefore bounded by its frame count, not by the number of source events. Any
parameter passed as a Column must depend only on ``signal``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _centred_window(num_frames: int) -> WindowSpec:
    return (
        Window.partitionBy("signal")
        .orderBy("frame")
        .rangeBetween(-(num_frames // 2), (num_frames - 1) // 2)
    )


def positive_flux(levels: DataFrame) -> DataFrame:
    """Compute ``flux`` per frame: the increases in ``level`` from the previous frame, summed over ``band``."""
    changes = levels.select(
        "signal",
        "band",
        F.expr("stack(2, frame, level, frame + 1, -level) AS (frame, change)"),
    )
    deltas = (
        changes.repartition("signal")
        .groupBy("signal", "band", "frame")
        .agg(F.sum("change").alias("rise"))
    )
    return (
        deltas.filter(F.col("rise") > 0)
        .groupBy("signal", "frame")
        .agg(F.sum("rise").alias("flux"))
    )


def pick_peaks(
    flux: DataFrame, threshold: Column | float, mean_frames: int, max_frames: int
) -> DataFrame:
    """Return the local maxima among frames whose flux is at least ``threshold`` above its moving average.

    If ``mean_frames`` is 1 or less, the average is treated as 0, giving a fixed threshold.
    """
    moving_avg = (
        F.sum("flux").over(_centred_window(mean_frames)) / mean_frames
        if mean_frames > 1
        else F.lit(0)
    )
    candidates = flux.withColumn(
        "_keep", F.col("flux") >= moving_avg + threshold
    ).filter("_keep")
    local_max = F.max("flux").over(_centred_window(max(max_frames, 1)))
    return (
        candidates.withColumn("_keep", F.col("flux") == local_max)
        .filter("_keep")
        .drop("_keep")
    )


def thin_peaks(peaks: DataFrame, min_gap: Column | int) -> DataFrame:
    """Scan peaks in time order, dropping any within ``min_gap`` frames of the last retained peak.

    A peak after a longer gap is always retained, so each run of closely spaced peaks is processed independently.
    """
    window = Window.partitionBy("signal").orderBy("frame")
    is_run_start = F.col("frame") - F.lag("frame").over(window) > min_gap
    runs = peaks.withColumn("_starts", is_run_start).withColumn(
        "_run", F.count_if("_starts").over(window)
    )
    runs = runs.groupBy("signal", "_run").agg(
        F.sort_array(F.collect_list(F.struct("frame", "flux"))).alias("peaks")
    )

    def append_if_separated(acc: Column, peak: Column) -> Column:
        exceeds_min_gap = peak["frame"] - F.element_at(acc, -1)["frame"] > min_gap
        return F.when(exceeds_min_gap, F.array_append(acc, peak)).otherwise(acc)

    return runs.select(
        "signal",
        F.inline(F.aggregate("peaks", F.slice("peaks", 1, 1), append_if_separated)),
    )


def detect_onsets(
    levels: DataFrame,
    threshold: float = 0.5,
    mean_frames: int = 3,
    max_frames: int = 3,
    min_gap: int = 2,
) -> DataFrame:
    """Return the ``signal``, ``frame`` and ``flux`` of each onset."""
    return thin_peaks(
        pick_peaks(positive_flux(levels), threshold, mean_frames, max_frames), min_gap
    )
