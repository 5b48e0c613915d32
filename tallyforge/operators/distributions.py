"""Distribution statistics: histograms, kernel density estimates, empirical CDFs and normality tests."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.functions.aggregates import has_multiple_values
from tallyforge.functions.distributions import normal_quantile
from tallyforge.functions.numeric import floor_divide, safe_divide
from tallyforge.operators.joins import skew_safe_join, with_global_aggregates
from tallyforge.operators.ordered import OrderedRows
from tallyforge.runtime import materialize, partition_by, create_local_dataframe

# Densities below this are reported as 0.
MIN_DENSITY = 1e-30

# The empirical CDF is compared with the normal CDF at this many equally spaced z-scores from -4 to 4.
CDF_POINTS = 1000
CDF_Z_LIMIT = 4.0

MIN_NORMALITY_SAMPLE_SIZE = 20


def histogram_grid(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Compute an equal-width 2D histogram of two integer columns, ignoring rows where either is null.

    Returns one row per grid cell, including empty cells, with its count in ``rows``. For each input column, the
    result also has the bin index (``_bin``), the bin's lower edge (``_from``) and its marginal count (``_rows``).
    """
    pairs = df.select(x, y).dropna()
    min_max = pairs.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in (x, y))
    ).first()
    cells = [
        (a, b, 0) for a in range(bins) for b in range(bins) if min_max[x][0] is not None
    ]
    bounds = {name: [int(bound or 0) for bound in min_max[name]] for name in (x, y)}

    def get_bin_index(name: str) -> Column:
        low, high = bounds[name]
        bin_index = floor_divide(
            (F.col(name).cast("bigint") - low) * bins, max(high - low, 1)
        )
        return F.least(bin_index, F.lit(bins - 1)).cast("int").alias(f"{name}_bin")

    empty_grid = create_local_dataframe(
        df.sparkSession, cells, f"{x}_bin int, {y}_bin int, rows bigint"
    )
    grid = pairs.select(
        get_bin_index(x), get_bin_index(y), F.lit(1).alias("rows")
    ).unionByName(empty_grid)
    grid = grid.groupBy(f"{x}_bin", f"{y}_bin").agg(F.sum("rows").alias("rows"))
    for name, (low, high) in bounds.items():
        lower_edge = (
            float(bins * low) + F.col(f"{name}_bin") * float(high - low)
        ) / bins
        marginal_count = F.sum("rows").over(Window.partitionBy(f"{name}_bin"))
        grid = grid.withColumns(
            {f"{name}_from": lower_edge, f"{name}_rows": marginal_count}
        )
    return grid


def kernel_density(
    df: DataFrame, keys: Sequence[str], num_points: int, margin: float = 3.0
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` of ``value`` per group, using Scott's rule for the bandwidth.

    The density is evaluated at equally spaced points (``at``) extending ``margin`` bandwidths beyond the minimum
    and maximum. Groups with a single distinct value are excluded.
    """
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    grids = df.groupBy(*keys).agg(
        bandwidth.alias("bandwidth"),
        (F.min("value") - margin * bandwidth).alias("start"),
        (
            (F.max("value") - F.min("value") + 2 * margin * bandwidth)
            / (num_points - 1)
        ).alias("step"),
        has_multiple_values("value").alias("varies"),
    )
    counts = partition_by(
        df.groupBy(*keys, "value").agg(F.count("*").alias("rows")), "value"
    )
    terms = (
        skew_safe_join(counts, grids.filter("varies"), keys)
        .withColumn(
            "grid_index", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
        )
        .withColumn("at", F.col("start") + F.col("grid_index") * F.col("step"))
    )
    kernel = F.exp(
        -0.5 * F.pow(safe_divide(F.col("at") - F.col("value"), "bandwidth"), 2)
    )
    density = safe_divide(
        F.sum(F.col("rows") * kernel),
        F.sum("rows") * F.max("bandwidth") * math.sqrt(2 * math.pi),
    )
    return terms.groupBy(*keys, "grid_index").agg(
        F.max("at").alias("at"),
        F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def empirical_distribution(df: DataFrame) -> DataFrame:
    """Return the count (``rows``), ``ecdf`` and midrank ``normal_quantile`` of each distinct ``value``."""
    counts = materialize(df.groupBy("value").agg(F.count("*").alias("rows")))
    running_counts = (
        OrderedRows.of(counts, [], ["value"]).running_totals(through=F.col("rows")).rows
    )
    ranked = with_global_aggregates(
        running_counts, F.sum("rows").alias("total"), of=counts
    )
    cumulative = F.col("through")
    total = F.col("total")
    ecdf = ranked.withColumns(
        {"ecdf": cumulative / total, "middle": (cumulative - F.col("rows") / 2) / total}
    )
    return ecdf.select(
        "value", "rows", "ecdf", normal_quantile("middle").alias("normal_quantile")
    )


def _shape_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, skewness and excess kurtosis per group.

    Constant groups and groups below the minimum sample size are excluded.
    """
    moments = df.groupBy(*keys).agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.skewness("value").alias("skewness"),
        F.kurtosis("value").alias("excess_kurtosis"),
        has_multiple_values("value").alias("varies"),
    )
    return moments.filter(
        F.col("varies") & (F.col("value_count") >= MIN_NORMALITY_SAMPLE_SIZE)
    ).drop("varies")


def _with_k_squared(moments: DataFrame) -> DataFrame:
    """Add the D'Agostino-Pearson omnibus statistic to the result of ``_shape_moments``.

    Uses the transformations from D'Agostino, Belanger and D'Agostino (1990), which require at least 20 values.
    """
    n = F.col("value_count").cast("double")
    scaled_skewness = F.col("skewness") * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    # Excess kurtosis of the sample skewness, rearranged to avoid precision loss for very large n.
    kurt_of_skew = (
        36 * (n - 7) * (n * n + 2 * n - 5) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    kurtosis_variance = (
        24 * n * (n - 2) * (n - 3) / (F.pow(n + 1, 2) * (n + 3) * (n + 5))
    )
    skew_of_kurt = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    staged = moments.withColumns({"_tails": kurt_of_skew, "_asymmetry": skew_of_kurt})

    kurt_of_skew = F.col("_tails")
    skew_of_kurt = F.col("_asymmetry")
    w2_minus_1 = 2 * kurt_of_skew / (F.sqrt(4 + 2 * kurt_of_skew) + 2)
    z_skewness = F.asinh(scaled_skewness * F.sqrt(w2_minus_1 / 2)) / F.sqrt(
        F.log1p(w2_minus_1) / 2
    )
    shape = 6 + 8 / skew_of_kurt * (
        2 / skew_of_kurt + F.sqrt(1 + 4 / F.pow(skew_of_kurt, 2))
    )
    scaled_kurtosis = (F.col("excess_kurtosis") + 6 / (n + 1)) / F.sqrt(
        kurtosis_variance
    )
    radicand = safe_divide(1 - 2 / shape, 1 + scaled_kurtosis * F.sqrt(2 / (shape - 4)))
    z_kurtosis = (1 - 2 / (9 * shape) - F.cbrt(radicand)) / F.sqrt(2 / (9 * shape))
    return staged.select(
        *moments.columns,
        (F.pow(z_skewness, 2) + F.pow(z_kurtosis, 2)).alias("k_squared"),
    )


def _normal_cdf_distance(
    df: DataFrame, moments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the maximum distance between each group's standardised ECDF and the normal CDF on a fixed grid.

    Values are binned to the first grid point at or above them, which reduces each group to at most 1,001 rows.
    The maximum occurs just before or just after a step of the ECDF.
    """
    step = 2 * CDF_Z_LIMIT / (CDF_POINTS - 1)
    cdf_literals = ", ".join(
        f"{NormalDist().cdf(-CDF_Z_LIMIT + point * step)!r}D"
        for point in range(CDF_POINTS)
    )
    normal_cdf = F.expr(f"array({cdf_literals})")
    z = safe_divide(F.col("value") - F.col("mean_value"), "std_value")
    point = F.greatest(
        F.lit(0), F.least(F.lit(CDF_POINTS), F.ceil((z + CDF_Z_LIMIT) / step))
    ).cast("int")
    ecdf_steps = skew_safe_join(df, moments, keys).groupBy(*keys, point.alias("point"))
    ecdf_steps = ecdf_steps.agg((F.count("*") / F.max("value_count")).alias("rise"))
    ecdf_steps = ecdf_steps.withColumn(
        "after", F.sum("rise").over(Window.partitionBy(*keys).orderBy("point"))
    )
    distance_after = F.abs(F.col("after") - F.get(normal_cdf, F.col("point")))
    distance_before = F.abs(
        F.col("after") - F.col("rise") - F.get(normal_cdf, F.col("point") - 1)
    )
    return ecdf_steps.groupBy(*keys).agg(
        F.max(F.greatest(distance_before, distance_after)).alias("cdf_distance")
    )


def compute_normality_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute skewness, excess kurtosis, ``k_squared`` and ``cdf_distance`` for groups large enough to test."""
    moments = materialize(_shape_moments(df, keys))
    stats = _with_k_squared(moments).join(
        _normal_cdf_distance(df, moments, keys), list(keys)
    )
    return stats.drop("mean_value", "std_value")


def with_simulated_p_value(stats: DataFrame, num_simulations: int) -> DataFrame:
    """Add ``distance_p_value``, the Monte Carlo p-value of ``cdf_distance`` under the null hypothesis of normality.

    Kolmogorov-Smirnov tables are invalid when the mean and standard deviation are estimated, so the null
    distribution is simulated once per group size. Intended for small groups, which have few distinct sizes.
    """
    sample_keys = ["value_count", "simulation"]
    draws = (
        stats.select("value_count")
        .distinct()
        .withColumn(
            "simulation", F.explode(F.sequence(F.lit(1), F.lit(num_simulations)))
        )
    )
    draws = partition_by(draws, *sample_keys).withColumn(
        "draw", F.explode(F.sequence(F.lit(1), "value_count"))
    )
    uniform = (F.shiftrightunsigned(F.xxhash64(*sample_keys, "draw"), 12) + 0.5) / 2**52
    draws = draws.select(
        F.struct(*sample_keys).alias("sample"), uniform.alias("uniform")
    )
    simulated = compute_normality_stats(
        materialize(draws.select("sample", normal_quantile("uniform").alias("value"))),
        ["sample"],
    )
    null_dist = simulated.groupBy("value_count").agg(
        F.collect_list("cdf_distance").alias("null_distances")
    )
    exceedance_count = F.size(
        F.filter("null_distances", lambda distance: distance >= F.col("cdf_distance"))
    )
    p_value = (exceedance_count + 1) / (num_simulations + 1)
    return skew_safe_join(stats, null_dist, ["value_count"]).select(
        *stats.columns, p_value.alias("distance_p_value")
    )
