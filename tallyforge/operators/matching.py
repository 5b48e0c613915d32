"""One-to-one matching of detected and annotated events within a time tolerance.

In a sweep over time, each annotation's window opens ``tolerance`` before it and closes ``tolerance`` after it.
Greedily matching each detection to the oldest open, unmatched annotation yields a maximum matching. Let m be the
number of matches so far and u = m + the number of open, unmatched annotations. Each sweep step is then linear
in min-plus algebra:

    n annotations open       m' = m                u' = u + n
    n detections             m' = min(m + n, u)    u' = u
    some close, a stay open  m' = m                u' = min(m + a, u)

Each step is therefore a 2 x 2 matrix. The matrix product is associative, so a recording of any length can be
reduced in parallel chunks instead of being scanned by a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.numeric import floor_divide, safe_divide
from tallyforge.operators.ordered import OrderedRows
from tallyforge.runtime import materialize

# A three-level tree reduction with a fan-in of 10,000 handles a recording of a trillion events.
FACTORS_PER_PRODUCT = 10_000
LEVELS = 3

# Sweep phases, in processing order for equal times. Each value is also the offset from the event, in tolerances.
OPENS, DETECTS, CLOSES = -1, 0, 1


def _min_plus_matrix(
    mm: Column | float, mu: Column | float, um: Column | float, uu: Column | float
) -> Column:
    entries = {"mm": mm, "mu": mu, "um": um, "uu": uu}
    return F.struct(
        *(F.lit(entry).cast("double").alias(name) for name, entry in entries.items())
    )


def _min_plus_product(first: Column, second: Column) -> Column:
    """Return the min-plus matrix product that applies ``first`` and then ``second``."""

    def get_entry(row: str, col: str) -> Column:
        return F.least(*(second[row + k] + first[k + col] for k in "mu"))

    return _min_plus_matrix(
        get_entry("m", "m"),
        get_entry("m", "u"),
        get_entry("u", "m"),
        get_entry("u", "u"),
    )


def _build_sweep_steps(
    events: DataFrame, keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Build the sweep steps for each key, with their chronological ``index`` and transition ``matrix``."""
    phase, count = F.col("phase"), F.col("count")
    phases = F.when(F.col("is_detection"), F.lit([DETECTS])).otherwise(
        F.lit([OPENS, CLOSES])
    )
    time = F.col("at") + phase.cast("bigint") * tolerance
    steps = materialize(
        events.withColumn("phase", F.explode(phases))
        .groupBy(*keys, time.alias("at"), phase)
        .count()
    )
    ordered_steps = OrderedRows.of(steps, keys, ["at", "phase"]).running_totals(
        index=F.lit(1), open=-phase * count
    )
    matrix = _min_plus_matrix(
        F.when(phase == DETECTS, count).otherwise(0),
        F.when(phase == DETECTS, 0).otherwise(math.inf),
        F.when(phase == CLOSES, F.col("open")).otherwise(math.inf),
        F.when(phase == OPENS, count).otherwise(0),
    )
    return ordered_steps.rows.select(*keys, "index", matrix.alias("matrix"))


def count_matches(events: DataFrame, keys: Sequence[str], tolerance: int) -> DataFrame:
    """Return the maximum number of ``matches`` per key, for events with an integer time ``at`` and ``is_detection``."""
    matrices = F.sort_array(F.collect_list(F.struct("index", "matrix")))["matrix"]
    product = F.aggregate(
        matrices, _min_plus_matrix(0, math.inf, math.inf, 0), _min_plus_product
    ).alias("matrix")
    products = _build_sweep_steps(events, keys, tolerance)
    for _ in range(LEVELS - 1):
        chunks = products.groupBy(
            *keys, floor_divide("index", FACTORS_PER_PRODUCT).alias("piece")
        )
        products = chunks.agg(product).withColumnRenamed("piece", "index")
    matches = F.least("matrix.mm", "matrix.mu").cast("bigint").alias("matches")
    return products.groupBy(*keys).agg(product).select(*keys, matches)


def match_scores(events: DataFrame, keys: Sequence[str], tolerance: int) -> DataFrame:
    """Compute precision, recall and F1 score per key.

    Events with a null ``is_detection`` are not counted, but their keys still appear in the result.
    """
    is_detection = F.col("is_detection")
    counts = events.groupBy(*keys).agg(
        F.count_if(is_detection).alias("detections"),
        F.count_if(~is_detection).alias("annotations"),
    )
    matched = counts.join(
        count_matches(events.filter(is_detection.isNotNull()), keys, tolerance),
        list(keys),
        "left",
    )
    precision = safe_divide("matches", "detections", 1.0)
    recall = safe_divide("matches", "annotations", 1.0)
    return matched.fillna({"matches": 0}).withColumns(
        {
            "precision_score": precision,
            "recall_score": recall,
            "f_score": safe_divide(2 * precision * recall, precision + recall, 0.0),
        }
    )
