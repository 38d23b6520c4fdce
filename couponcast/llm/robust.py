"""Minimum covariance determinant (MCD) estimation for many groups at once, using only SQL aggregates.

The MCD estimate is the mean and covariance of the most concentrated half of a group. It is approximated with
concentration steps (Rousseeuw and Van Driessen, 1999), each of which refits on the half nearest to the previous
estimate. Two initializations are used, the whole group and a ball around its median, and the result with the lower
determinant is selected.

Each step is a single pass. Rows are pre-aggregated into narrow distance bins, so a huge group costs no more to
shuffle than a small one. The bin containing the halfway cutoff is weighted fractionally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.operators.joins import lookup_join
from couponcast.session import materialize, materialize_with_metrics

BINS_PER_DOUBLING = 32
# Each estimate is a few dozen doubles, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_ESTIMATES = 100_000
# Iteration stops when no log-determinant decreases by more than this.
TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the lower incomplete gamma function."""
    shape, x = dof / 2, value / 2
    terms = range(int(2 * x) + 100)
    return math.fsum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in terms
    )


def chi_square_quantile(share: float, dof: int) -> float:
    """Compute the chi-square quantile at cumulative probability ``share`` by bisection."""
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, dof) < share else (low, middle)
        )
    return high


def fit_robust_estimates(points: DataFrame, min_stddevs: Sequence[float]) -> DataFrame:
    """Estimate the ``mean`` and covariance Cholesky ``factor`` of the ``point`` vectors in each ``group``.

    ``min_stddevs`` gives the minimum standard deviation of each coordinate. Their squares are added to the covariance
    diagonal, which keeps it invertible when a coordinate is constant across half of a group. The standard reweighting
    step is applied: the final estimate uses all rows within the 97.5% ellipsoid of the raw estimate.
    """
    size = len(min_stddevs)
    initial_log_dets = dict.fromkeys(("log_det", "previous"), F.lit(math.inf))
    classical_init = _estimates_from_sums(
        points.groupBy("group").agg(_sufficient_statistics(size)), min_stddevs, 1.0
    ).withColumn("start", F.lit(0))
    diagonal = F.lit(
        [[0.0] * axis + [float(stddev)] for axis, stddev in enumerate(min_stddevs)]
    )
    median_init = _coordinate_medians(points, min_stddevs).withColumns(
        {"start": F.lit(1), "factor": diagonal}
    )
    estimates = materialize(
        classical_init.unionByName(median_init, allowMissingColumns=True).withColumns(
            initial_log_dets
        )
    )

    while True:
        estimates, metrics = materialize_with_metrics(
            _concentration_step(points, estimates, min_stddevs),
            gain=F.expr("max(previous - log_det)"),
        )
        if (metrics["gain"] or 0) <= TOLERANCE:
            break
    best_estimate = F.min_by(
        F.struct("mean", "factor"), F.struct("log_det", "start")
    ).alias("tightest")
    raw_estimates = materialize(
        estimates.groupBy("group").agg(best_estimate).select("group", "tightest.*")
    )
    inliers = with_mahalanobis_distance(points, raw_estimates, size).where(
        F.col("distance") <= chi_square_quantile(0.975, size)
    )
    return materialize(
        _estimates_from_sums(
            inliers.groupBy("group").agg(_sufficient_statistics(size)),
            min_stddevs,
            0.975,
        ).drop("log_det")
    )


def with_mahalanobis_distance(
    points: DataFrame,
    estimates: DataFrame,
    dimensions: int,
    weights: Sequence[str] | None = None,
) -> DataFrame:
    """Add the squared Mahalanobis ``distance`` of each ``point`` from the materialized estimate for its ``group``.

    The distance is null if the point or estimate is missing. ``weights`` holds one SQL expression per coordinate,
    which scales that coordinate's deviation from the mean.
    """
    if estimates.count() <= MAX_BROADCAST_ESTIMATES:
        rows = points.join(F.broadcast(estimates), "group", "left")
    else:
        rows = lookup_join(points, estimates, ["group"], ["point"])
    # Forward substitution: z = factor^-1 (point - mean).
    z_columns = [f"z{i}" for i in range(dimensions)]
    for i, name in enumerate(z_columns):
        solved_terms = "".join(f" - factor[{i}][{k}] * z{k}" for k in range(i))
        deviation = f"(point[{i}] - mean[{i}])" + (
            f" * ({weights[i]})" if weights else ""
        )
        rows = rows.withColumn(
            name, F.expr(f"({deviation}{solved_terms}) / factor[{i}][{i}]")
        )
    # Explode a one-element array to block predicate pushdown. A later filter would otherwise inline the substitution,
    # whose expression doubles in size at each step.
    distance = F.explode_outer(
        F.array(F.expr(" + ".join(f"{z} * {z}" for z in z_columns)))
    )
    return rows.withColumn("distance", distance).drop("mean", "factor", *z_columns)


def _coordinate_medians(points: DataFrame, bin_widths: Sequence[float]) -> DataFrame:
    """Approximate each group's coordinate-wise median as ``mean``, using histograms with the given ``bin_widths``."""
    bin_width = F.lit([float(width) for width in bin_widths])[F.col("pos")]
    coordinates = points.select("group", F.posexplode("point"))
    histogram = coordinates.groupBy(
        "group", "pos", (F.rint(F.col("col") / bin_width) * bin_width).alias("cell")
    ).count()
    medians = (
        F.expr(f"percentile(cell, 0.5, count) FILTER (WHERE pos = {axis})")
        for axis in range(len(bin_widths))
    )
    return histogram.groupBy("group").agg(F.array(*medians).alias("mean"))


def _concentration_step(
    points: DataFrame, estimates: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Refit each estimate on the nearest half of its group. ``previous`` holds the lowest earlier log-determinant."""
    size = len(min_stddevs)
    keys = ("group", "start", "previous")
    distances = with_mahalanobis_distance(
        points, estimates.withColumn("previous", F.least("previous", "log_det")), size
    )
    distance_bin = F.floor(F.log2(F.col("distance") + 1e-6) * BINS_PER_DOUBLING).alias(
        "bin"
    )
    bins = distances.groupBy(*keys, distance_bin).agg(_sufficient_statistics(size))
    sorted_bins = bins.groupBy(*keys).agg(
        F.expr("sort_array(collect_list((bin, sums))).sums AS bins"),
        F.expr(f"floor((sum(sums[0]) + {size} + 1) / 2) AS half"),
    )
    nearest_half_sums = F.expr(
        """aggregate(bins, transform(bins[0], value -> 0D), (taken, bin) ->
               zip_with(taken, bin, (so_far, more) -> so_far + more * least((half - taken[0]) / bin[0], 1)))"""
    )
    return _estimates_from_sums(
        sorted_bins.select(*keys, nearest_half_sums.alias("sums")), min_stddevs, 0.5
    )


def _sufficient_statistics(size: int) -> Column:
    """Aggregate points into one array: count, coordinate sums, and the row-major lower triangle of product sums."""
    products = (f"point[{i}] * point[{j}]" for i in range(size) for j in range(i + 1))
    terms = "1D", *(f"point[{i}]" for i in range(size)), *products
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)}) AS sums")


def _estimates_from_sums(
    rows: DataFrame, min_stddevs: Sequence[float], covered: float
) -> DataFrame:
    """Derive mean, factor and log_det from ``sums`` over the central ``covered`` fraction of a normal distribution."""
    size = len(min_stddevs)
    keys = [name for name in rows.columns if name != "sums"]
    consistency_factor = (
        covered / chi_square_cdf(chi_square_quantile(covered, size), size + 2)
        if covered < 1
        else 1.0
    )
    covariance = f"{consistency_factor}D * (sums[{size + 1} + int(i * (i + 1) / 2) + j] / sums[0] - mean[i] * mean[j])"
    min_variance = (
        f"array({', '.join(f'{float(stddev) ** 2}D' for stddev in min_stddevs)})[i]"
    )
    dot = "aggregate(transform(line, (value, k) -> value * {}[k]), 0D, (total, term) -> total + term)".format
    factor = f"""
        aggregate(sequence(0, {size - 1}), CAST(array() AS array<array<double>>), (above, i) ->
            array_append(above, aggregate(sequence(0, i), CAST(array() AS array<double>), (line, j) ->
                array_append(line, if(j < i, ({covariance} - {dot("above[j]")}) / above[j][j],
                                      sqrt({covariance} + {min_variance} - {dot("line")}))))))"""
    with_mean = rows.selectExpr(
        "*", f"transform(slice(sums, 2, {size}), total -> total / sums[0]) AS mean"
    )
    log_det = "aggregate(factor, 0D, (total, line) -> total + 2 * ln(element_at(line, -1))) AS log_det"
    return with_mean.selectExpr(*keys, "mean", f"{factor} AS factor").selectExpr(
        "*", log_det
    )
