"""Queries that summarize, evaluate and blend logged model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from couponcast.jobs.predictions import publish_predictions
from couponcast.operators.blending import (
    SAVED_MODEL_WEIGHTS,
    TRAINING_WEIGHTS,
    Weights,
    blend,
)
from couponcast.operators.metrics import compute_roc_curve
from couponcast.operators.summaries import describe_columns
from couponcast.plans.sql_terms import MATCHED, count_where, auc_sql
from couponcast.reports import scores
from couponcast.session import new_run_folder
from couponcast.sources.tables import LOGGED_SCORES, OFFLINE_LOG, SCORE_COLUMNS

_STACKED = "unnest(['ranker', 'classifier', 'forest']) AS model, unnest([ranker, classifier, forest]) AS score"
_MODELS = "(VALUES ('ranker'), ('classifier'), ('forest')) models(model)"


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of each model's scores."""
    return describe_columns(LOGGED_SCORES.read(spark, data_dir), SCORE_COLUMNS, "model")


DESCRIBE_SCORES_SQL = f"""
WITH finite AS (SELECT * FROM (SELECT {_STACKED} FROM logged_scores) WHERE isfinite(score))
SELECT model, count(score) AS n, avg(score) AS mean, stddev_samp(score) AS spread, min(score) AS lowest,
       quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS q2, quantile_cont(score, 0.75) AS q3,
       max(score) AS highest
FROM {_MODELS} LEFT JOIN finite USING (model) GROUP BY model"""


def blend_logged_scores(
    spark: SparkSession,
    data_dir: str,
    weights: Weights = TRAINING_WEIGHTS,
    alternative: Weights = SAVED_MODEL_WEIGHTS,
) -> DataFrame:
    """Blend the logged scores, write the predictions and return them with the alternative blend as ``prob_saved``."""
    scored_df = scores.filter_fully_scored(LOGGED_SCORES.read(spark, data_dir))
    blended_df = publish_predictions(
        scored_df,
        OFFLINE_LOG.read(spark, data_dir),
        weights,
        new_run_folder(spark, "blend"),
    )
    return blended_df.withColumn("prob_saved", blend(alternative))


BLEND_LOGGED_SCORES_SQL = """
WITH scaled AS (
    SELECT row_id,
           coalesce((ranker - min(ranker) OVER ()) / nullif(max(ranker) OVER () - min(ranker) OVER (), 0), 0) AS r,
           coalesce((classifier - min(classifier) OVER ())
                    / nullif(max(classifier) OVER () - min(classifier) OVER (), 0), 0) AS c,
           least(greatest(forest, 0), 1) AS f
    FROM logged_scores WHERE isfinite(ranker) AND isfinite(classifier) AND isfinite(forest))
SELECT row_id, user_id, coupon_id, date_received, r AS ranker, c AS classifier, f AS forest,
       0.4 * r + 0.4 * c + 0.2 * f AS prob, 0.4 * r + 0.45 * c + 0.15 * f AS prob_saved
FROM scaled LEFT JOIN offline_log USING (row_id)"""


def model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, with redeemed receipts as the positive class."""
    return scores.auc_by_model(_load_scores_with_outcomes(spark, data_dir))


MODEL_AUC_SQL = f"""
WITH {MATCHED}, finite AS (SELECT * FROM (SELECT positive, {_STACKED} FROM matched) WHERE isfinite(score))
SELECT model, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
FROM {_MODELS} LEFT JOIN {auc_sql("finite", "model")} USING (model)"""


def threshold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of the classifier and forest models at a 0.5 threshold."""
    return scores.accuracy_by_model(_load_scores_with_outcomes(spark, data_dir))


THRESHOLD_ACCURACY_SQL = f"""
WITH {MATCHED}, finite AS (SELECT * FROM (SELECT positive, {_STACKED} FROM matched) WHERE isfinite(score))
SELECT model, {count_where("score >= 0.5 AND positive")} AS true_pos,
       {count_where("score >= 0.5 AND NOT positive")} AS false_pos,
       {count_where("score < 0.5 AND NOT positive")} AS true_neg,
       {count_where("score < 0.5 AND positive")} AS false_neg,
       (true_pos + true_neg) / nullif(count(score), 0) AS accuracy
FROM {_MODELS} LEFT JOIN finite USING (model) WHERE model <> 'ranker' GROUP BY model"""


def coupon_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranker's ROC AUC per coupon and the mean across coupons."""
    return scores.auc_by_coupon(_load_scores_with_outcomes(spark, data_dir))


COUPON_AUC_SQL = f"""
WITH {MATCHED}, ranked AS (SELECT *, ranker AS score FROM matched WHERE isfinite(ranker) AND coupon_id IS NOT NULL)
SELECT *, avg(auc) OVER () AS mean_auc FROM {auc_sql("ranked", "coupon_id")} WHERE positives > 0 AND negatives > 0"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's whole ROC curve, from which to choose a cutoff."""
    return compute_roc_curve(
        scores.filter_scored_by_model(
            _load_scores_with_outcomes(spark, data_dir), "classifier"
        )
    )


ROC_CURVE_SQL = f"""
WITH {MATCHED}
SELECT DISTINCT classifier + 0 AS cutoff, {count_where("positive")} OVER above AS true_pos,
       {count_where("NOT positive")} OVER above AS false_pos,
       true_pos / nullif({count_where("positive")} OVER (), 0) AS true_pos_rate,
       false_pos / nullif({count_where("NOT positive")} OVER (), 0) AS false_pos_rate
FROM matched WHERE isfinite(classifier) WINDOW above AS (ORDER BY classifier DESC)"""


def score_lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score, actual redemption rate and lift for each classifier score decile."""
    return scores.lift_by_decile(_load_scores_with_outcomes(spark, data_dir))


SCORE_LIFT_DECILES_SQL = f"""
WITH {MATCHED},
tiled AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY classifier DESC, row_id) - 1) // count(*) OVER ())::INT AS decile,
           avg(positive::INT) OVER () AS overall
    FROM matched WHERE isfinite(classifier))
SELECT decile, count(*) AS row_count, {count_where("positive")} AS redeemed, avg(classifier) AS mean_score,
       redeemed / row_count AS redemption_rate, redemption_rate / nullif(any_value(overall), 0) AS lift
FROM tiled GROUP BY decile"""


def top_users_per_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 recipients of each coupon by classifier score."""
    return scores.top_scored_users(_load_scores_with_outcomes(spark, data_dir))


TOP_USERS_PER_COUPON_SQL = f"""
WITH {MATCHED},
best AS (
    SELECT * FROM matched WHERE isfinite(classifier) AND coupon_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY coupon_id, user_id ORDER BY classifier DESC, row_id) = 1)
SELECT coupon_id, (row_number() OVER (PARTITION BY coupon_id ORDER BY classifier DESC, row_id))::INT AS place,
       user_id, row_id, classifier AS score
FROM best QUALIFY place <= 10"""


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the blend's ROC AUC to within 0.0005 for a weight grid with step 0.1 and for the standard weights."""
    return scores.auc_by_weights(
        _load_scores_with_outcomes(spark, data_dir), scores.build_weight_grid()
    )


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC to within 0.005 for routine monitoring."""
    return scores.auc_by_month(_load_scores_with_outcomes(spark, data_dir))


def approx_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly score quartiles to monitor score drift."""
    return scores.quartiles_by_month(LOGGED_SCORES.read(spark, data_dir))


def _load_scores_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.with_logged_outcome(
        LOGGED_SCORES.read(spark, data_dir), OFFLINE_LOG.read(spark, data_dir)
    )
