"""Evaluation of logged model scores against redemption outcomes, plus blend tuning and user targeting reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.features.rows import with_outcome
from couponcast.functions.days import utc_month
from couponcast.functions.numbers import is_finite
from couponcast.operators.blending import (
    SAVED_MODEL_WEIGHTS,
    TRAINING_WEIGHTS,
    Weights,
    blend,
    on_unit_scale,
)
from couponcast.operators.grouping import first_row_per_key, top_n_per_key
from couponcast.operators.metrics import (
    compute_binned_auc,
    confusion_counts,
    logarithmic_bin,
    unpivot_scores,
    compute_auc,
    with_score_ntile,
)
from couponcast.operators.summaries import approximate_quartiles
from couponcast.session import checkpointed
from couponcast.sources.tables import SCORE_COLUMNS, create_small_dataframe

_PERCENT_COLUMNS = tuple(f"{model}_pct" for model in SCORE_COLUMNS)
# Blended scores lie in [0, 1]. With this many bins per unit of tolerance, typical scores never need a second pass.
_BINS_PER_TOLERANCE = 2


def with_logged_outcome(scores: DataFrame, log: DataFrame) -> DataFrame:
    """Inner join scores to the log on ``row_id``, adding the user ID, coupon ID and ``positive`` label."""
    outcomes = with_outcome(log).select(
        "row_id", "user_id", "coupon_id", F.col("redeemed").alias("positive")
    )
    return scores.join(outcomes, "row_id")


def filter_scored_by_model(scores: DataFrame, model: str) -> DataFrame:
    """Keep rows with a finite score from ``model`` and copy it to the ``score`` column."""
    return scores.where(is_finite(F.col(model))).withColumn("score", F.col(model))


def filter_fully_scored(scores: DataFrame) -> DataFrame:
    """Keep rows with finite scores from all three models."""
    has_ranker, has_classifier, has_forest = (
        is_finite(F.col(model)) for model in SCORE_COLUMNS
    )
    return scores.where(has_ranker & has_classifier & has_forest)


def auc_by_model(
    labeled: DataFrame, models: Sequence[str] = SCORE_COLUMNS
) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    unpivoted = unpivot_scores(labeled, models, ["positive"])
    return _fill_missing_models(compute_auc(unpivoted, ["model"]), models)


def accuracy_by_model(
    labeled: DataFrame, models: Sequence[str] = ("classifier", "forest")
) -> DataFrame:
    """Compute the confusion matrix and accuracy at a 0.5 threshold for models that output probabilities."""
    return _fill_missing_models(
        confusion_counts(unpivot_scores(labeled, models, ["positive"]), ["model"]),
        models,
    )


def auc_by_coupon(labeled: DataFrame, model: str = "ranker") -> DataFrame:
    """Compute the exact ROC AUC for each coupon that has both classes, and the unweighted mean across them."""
    scored = filter_scored_by_model(labeled, model).where(
        F.col("coupon_id").isNotNull()
    )
    coupon_aucs = checkpointed(
        compute_auc(scored, ["coupon_id"]).where(F.col("auc").isNotNull())
    )
    return coupon_aucs.withColumn(
        "mean_auc", F.lit(coupon_aucs.agg(F.avg("auc")).first()[0]).cast("double")
    )


def auc_by_month(labeled: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Approximate the ROC AUC per model and scoring month from histograms, to within ``tolerance``."""
    monthly = labeled.withColumn("month_start", utc_month(F.col("scored_at")))
    unpivoted = unpivot_scores(
        monthly, SCORE_COLUMNS, ["row_id", "month_start", "positive"]
    )
    return compute_binned_auc(
        unpivoted, ["model", "month_start"], logarithmic_bin(F.col("score")), tolerance
    )


def quartiles_by_month(scores: DataFrame) -> DataFrame:
    """Compute approximate score quartiles per model and scoring month."""
    monthly = scores.withColumn("month_start", utc_month(F.col("scored_at")))
    unpivoted = unpivot_scores(monthly, SCORE_COLUMNS, ["month_start"])
    return approximate_quartiles(unpivoted, ["model", "month_start"], "score")


def build_weight_grid(step: int = 10) -> list[tuple[int, int, int]]:
    """Return all model weight triples that sum to 100% in multiples of ``step``, plus the two standard blends."""
    grid = {
        (a, b, 100 - a - b)
        for a in range(0, 101, step)
        for b in range(0, 101 - a, step)
    }
    presets = {
        tuple(round(100 * weight) for weight in weights)
        for weights in (TRAINING_WEIGHTS, SAVED_MODEL_WEIGHTS)
    }
    return sorted(grid | presets)


def auc_by_weights(
    labeled: DataFrame, grid: Sequence[tuple[int, int, int]], tolerance: float = 0.0005
) -> DataFrame:
    """Approximate the blended score's ROC AUC for each triple of percentage weights, to within ``tolerance``.

    Blended scores are binned and counted map-side, so only histograms are shuffled.
    """
    scaled = on_unit_scale(
        checkpointed(
            filter_fully_scored(labeled).select("row_id", "positive", *SCORE_COLUMNS)
        )
    )
    weights_sql = ", ".join(
        f"struct({a / 100}d, {b / 100}d, {c / 100}d)" for a, b, c in grid
    )
    trials = scaled.select(
        "*", F.posexplode(F.expr(f"array({weights_sql})")).alias("trial", "weights")
    )
    blended = trials.withColumn(
        "score", blend(Weights(*(F.col(f"weights.col{index}") for index in (1, 2, 3))))
    )
    score_bin = F.floor(F.col("score") * (_BINS_PER_TOLERANCE / tolerance))
    trial_aucs = compute_binned_auc(blended, ["trial"], score_bin, tolerance)

    schema = dict.fromkeys(["trial", *_PERCENT_COLUMNS], "int")
    grid_df = create_small_dataframe(
        labeled.sparkSession,
        [(trial, *percents) for trial, percents in enumerate(grid)],
        schema,
    )
    row_count = F.coalesce(F.col("positives") + F.col("negatives"), F.lit(0)).alias("n")
    return grid_df.join(trial_aucs, "trial", "left").select(
        *_PERCENT_COLUMNS, row_count, "auc"
    )


def lift_by_decile(labeled: DataFrame, model: str = "classifier") -> DataFrame:
    """Compute predicted and actual redemption rates and lift per score decile. Decile 1 has the highest scores."""
    scored = checkpointed(
        filter_scored_by_model(labeled, model).select("row_id", "score", "positive")
    )
    rate = F.avg(F.col("positive").cast("int"))
    overall_rate = F.lit(scored.agg(rate).first()[0]).cast("double")
    return (
        with_score_ntile(scored, 10, "decile")
        .groupBy("decile")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("positive").alias("redeemed"),
            F.avg("score").alias("mean_score"),
            rate.alias("redemption_rate"),
            F.try_divide(rate, overall_rate).alias("lift"),
        )
    )


def top_scored_users(
    labeled: DataFrame, top_n: int = 10, model: str = "classifier"
) -> DataFrame:
    """Return the ``top_n`` highest-scoring distinct users for each coupon."""
    scored = (
        filter_scored_by_model(labeled, model)
        .select("coupon_id", "user_id", "row_id", "score")
        .dropna()
    )
    order_by = [-F.col("score"), F.col("row_id")]
    deduplicated = first_row_per_key(scored, ["coupon_id", "user_id"], order_by)
    top_users = top_n_per_key(deduplicated, ["coupon_id"], order_by, top_n)
    return top_users.select("coupon_id", "place", "user_id", "row_id", "score")


def _fill_missing_models(metrics: DataFrame, models: Sequence[str]) -> DataFrame:
    """Add a row with zero counts for each model that has no scores."""
    models_df = create_small_dataframe(
        metrics.sparkSession, [(model,) for model in models], {"model": "string"}
    )
    count_cols = [name for name, data_type in metrics.dtypes if data_type == "bigint"]
    return models_df.join(metrics, "model", "left").fillna(0, count_cols)
