"""Binary classification metrics.

Input rows must have a finite ``score`` and a boolean ``positive``. Rows are first aggregated into counts per
score or per bin, and no group is ever sorted by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from couponcast.functions.numbers import is_finite, predicts_positive
from couponcast.operators.joins import join_on, lookup_join
from couponcast.operators.ordering import (
    RANGE,
    RangePartitioner,
    get_keys_at_positions,
    order_key,
    with_running_sums,
)
from couponcast.session import checkpointed

# Logarithmic bins have a width of about 0.2% of the score, and are linearly spaced where abs(score) is below the knee.
_LOG_BINS_PER_UNIT = 512
_LOG_BIN_KNEE = 1e-3
# Broadcast up to this many bins needing exact refinement (a few megabytes). Beyond that, use a shuffle join.
_MAX_BROADCAST_BINS = 100_000


def unpivot_scores(
    rows: DataFrame, models: Sequence[str], id_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Unpivot score columns into ``model`` and ``score``, dropping non-finite scores."""
    return rows.unpivot(list(id_cols), list(models), "model", "score").where(
        is_finite(F.col("score"))
    )


def compute_auc(
    scored_df: DataFrame, keys: Sequence[str], range_width: float | None = None
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ROC ``auc`` per group. AUC is null if either class is absent.

    Scores are range partitioned using sampled boundaries. If their scale is known, pass ``range_width`` to skip the
    sampling passes. It only affects partition balance, not the result.
    """
    return _auc_from_blocks(_compute_exact_blocks(scored_df, keys, range_width), keys)


def compute_model_aucs(
    scored_df: DataFrame,
    models: Sequence[str],
    is_positive: Column,
    range_width: float | None = None,
) -> dict[str, float | None]:
    """Compute the exact ROC AUC for each of a small number of model score columns."""
    long_df = unpivot_scores(scored_df, models, [is_positive.alias("positive")])
    return dict.fromkeys(models) | dict(
        compute_auc(long_df, ["model"], range_width).select("model", "auc").collect()
    )


def compute_binned_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    score_bin: Column,
    tolerance: float,
    row_id: str = "row_id",
) -> DataFrame:
    """Approximate ``compute_auc`` with an error of at most ``tolerance``, using a pass that shuffles only histograms.

    ``score_bin`` must be non-decreasing in the score. Pairs in the same bin count as ties, so each can be off by 0.5.
    If the total error bound exceeds the tolerance, a second pass computes the bins with the largest bounds exactly.
    """
    binned_df = scored_df.withColumn("bin", score_bin)
    bin_keys = [*keys, "bin"]
    hist = _to_tied_score_blocks(
        _outcome_counts(
            binned_df, bin_keys, (F.min("score") < F.max("score")).alias("mixed")
        )
    )
    hist = hist.withColumn(
        "doubt", F.when(F.col("mixed"), F.col("wins")).otherwise(0.0)
    )
    window = Window.partitionBy(*keys)
    max_error = (
        F.sum("positives").over(window) * tolerance * F.sum("negatives").over(window)
    )
    bins_df = checkpointed(
        hist.withColumn(
            "doubtful", F.sum("doubt").over(window.orderBy("doubt")) > max_error
        )
    )

    blocks_df = bins_df.where(~F.col("doubtful")).select(
        *bin_keys, "positives", "negatives", "wins"
    )
    bins_to_refine = bins_df.where(F.col("doubtful")).select(*bin_keys, "doubtful")
    if num_bins := bins_to_refine.count():
        if num_bins <= _MAX_BROADCAST_BINS:
            refine_df = join_on(
                binned_df,
                F.broadcast(bins_to_refine),
                bin_keys,
                "left_semi",
                null_safe=True,
            )
        else:
            refine_df = lookup_join(
                binned_df, bins_to_refine, bin_keys, [row_id], null_safe=True
            ).where(F.col("doubtful"))
        blocks_df = blocks_df.unionByName(_compute_exact_blocks(refine_df, bin_keys))
    return _auc_from_blocks(_merge_blocks(blocks_df, keys, "bin"), keys)


def logarithmic_bin(score: Column) -> Column:
    """Assign scores to bins of equal relative width, for use when the score range is not known in advance."""
    return F.floor(
        F.signum(score) * F.log1p(F.abs(score) / _LOG_BIN_KNEE) * _LOG_BINS_PER_UNIT
    )


def compute_roc_curve(scored_df: DataFrame) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive ``cutoff``."""
    counts = checkpointed(_outcome_counts(scored_df, ["score"]))
    total_positives, total_negatives = counts.agg(
        F.sum("positives"), F.sum("negatives")
    ).first()
    cumulative_cols = {"true_pos": F.col("positives"), "false_pos": F.col("negatives")}
    return with_running_sums(counts, [-F.col("score")], cumulative_cols).select(
        F.col("score").alias("cutoff"),
        *cumulative_cols,
        F.try_divide("true_pos", F.lit(total_positives or 0)).alias("true_pos_rate"),
        F.try_divide("false_pos", F.lit(total_negatives or 0)).alias("false_pos_rate"),
    )


def confusion_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the confusion matrix and accuracy per group at a score threshold of 0.5."""
    predicted = predicts_positive(F.col("score"))
    actual = F.col("positive")
    return scored_df.groupBy(*keys).agg(
        F.count_if(predicted & actual).alias("true_pos"),
        F.count_if(predicted & ~actual).alias("false_pos"),
        F.count_if(~predicted & ~actual).alias("true_neg"),
        F.count_if(~predicted & actual).alias("false_neg"),
        (F.count_if(predicted == actual) / F.count("*")).alias("accuracy"),
    )


def with_score_ntile(
    scored_df: DataFrame, num_tiles: int, name: str, row_id: str = "row_id"
) -> DataFrame:
    """Add a 1-based ntile column ``name``, ordering by descending score and then ascending row ID.

    Only the first sort key of each tile is looked up. Rows are then compared with these boundaries, avoiding a sort.
    """
    order = [-F.col("score"), row_id]
    total = scored_df.count()
    starts = [
        start
        for tile in range(1, num_tiles)
        if (start := -(-tile * total // num_tiles)) < total
    ]
    boundaries = get_keys_at_positions(scored_df, order, starts, total)
    boundary_flags = (
        order_key(order) >= order_key([F.lit(value) for value in boundaries[start]])
        for start in starts
    )
    return scored_df.withColumn(
        name, sum((flag.cast("int") for flag in boundary_flags), F.lit(1))
    )


def _outcome_counts(
    scored_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    is_positive = F.col("positive")
    count_exprs = (
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    return scored_df.groupBy(*keys).agg(*count_exprs, *extra_aggs)


def _to_tied_score_blocks(counts: DataFrame) -> DataFrame:
    """Add ``wins``, the concordant pair count with each tie worth 0.5. It is a double to avoid bigint overflow."""
    return counts.withColumn(
        "wins", F.col("positives").cast("double") * F.col("negatives") / 2
    )


def _compute_exact_blocks(
    scored_df: DataFrame, keys: Sequence[str], range_width: float | None = None
) -> DataFrame:
    """Aggregate each group into one block, merging distinct scores within each range and then across ranges."""
    counts = _outcome_counts(scored_df, [*keys, "score"])
    if range_width is None:
        counts = checkpointed(counts)
        ranged_df = RangePartitioner.over(counts, [*keys, "score"]).assign(
            _to_tied_score_blocks(counts)
        )
    else:
        ranged_df = _to_tied_score_blocks(counts).withColumn(
            RANGE, F.floor(F.col("score") / range_width)
        )
    return _merge_blocks(_merge_blocks(ranged_df, [*keys, RANGE], "score"), keys, RANGE)


def _merge_blocks(blocks_df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Merge consecutive score blocks. A block's positives form concordant pairs with all negatives in lower blocks."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = blocks_df.withColumn(
        "beaten", F.coalesce(F.sum("negatives").over(window), F.lit(0)).cast("double")
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.sum(F.col("wins") + F.col("positives") * F.col("beaten")).alias("wins"),
    )


def _auc_from_blocks(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    num_pairs = F.col("positives").cast("double") * F.col("negatives")
    return blocks_df.select(
        *keys, "positives", "negatives", F.try_divide("wins", num_pairs).alias("auc")
    )
