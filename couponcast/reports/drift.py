"""Feature drift between a model's training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.operators.ordering import with_running_sums
from couponcast.session import materialize
from couponcast.sources.tables import double_columns, create_small_dataframe

_MOMENT_COLUMNS = {
    "feature": "string",
    "base_rows": "bigint",
    "new_rows": "bigint",
    **double_columns("base_mean", "new_mean"),
}


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], is_new: Column
) -> DataFrame:
    """Return one row per feature, comparing ``is_new`` rows with the rest (the baseline). Values must be non-null.

    ``shift`` is the change in the mean in baseline standard deviations, or null if the baseline is constant.
    ``max_share_gap`` is the exact Kolmogorov-Smirnov statistic: the maximum difference between the two empirical
    CDFs. Both are null if either sample is empty. The input is scanned once and aggregated to counts per value.
    """
    unpivoted = df.unpivot([is_new.alias("is_new")], list(features), "feature", "value")
    count_exprs = F.count_if(~F.col("is_new")).alias("base"), F.count_if(
        "is_new"
    ).alias("new")
    counts = materialize(unpivoted.groupBy("feature", "value").agg(*count_exprs))
    mean_exprs = (
        F.try_divide(F.sum(F.col("value") * F.col(sample)), F.sum(sample))
        for sample in ("base", "new")
    )
    stats = {
        row[0]: row
        for row in counts.groupBy("feature")
        .agg(F.sum("base"), F.sum("new"), *mean_exprs)
        .collect()
    }
    moment_rows = [stats.get(name, (name, 0, 0, None, None)) for name in features]
    moments = create_small_dataframe(df.sparkSession, moment_rows, _MOMENT_COLUMNS)

    # A single running sum covers all features: each preceding feature adds exactly 1 to both CDFs, which cancels out.
    cumulative = with_running_sums(
        counts,
        ["feature", "value"],
        {"base_up_to": F.col("base"), "new_up_to": F.col("new")},
    )
    base_count, new_count = map(F.lit, moment_rows[0][1:3])
    cdf_diff = F.abs(
        F.try_divide("base_up_to", base_count) - F.try_divide("new_up_to", new_count)
    )
    base_mean = F.map_from_arrays(
        F.lit(list(features)), F.lit([row[3] for row in moment_rows])
    )[F.col("feature")]
    variance = F.try_divide(
        F.sum(F.col("base") * (F.col("value") - base_mean) ** 2), F.sum("base")
    )
    stddev = F.when(F.count_if(F.col("base") > 0) > 1, F.sqrt(variance)).alias(
        "deviation"
    )
    drift_stats = cumulative.groupBy("feature").agg(
        stddev, F.max(cdf_diff).alias("max_share_gap")
    )
    shift = F.try_divide(F.col("new_mean") - F.col("base_mean"), "deviation").alias(
        "shift"
    )
    return moments.join(drift_stats, "feature", "left").select(
        *_MOMENT_COLUMNS, shift, "max_share_gap"
    )
