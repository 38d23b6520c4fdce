"""Floating-point helpers for handling non-finite values, exact rounding, and scaling and clamping scores."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECISION_THRESHOLD = 0.5

# Factor that splits a double into high and low parts whose products with a small integer are exact (Dekker, 1971).
_SPLITTER = 2.0**27 + 1


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite (Spark sorts NaN above infinity). Nulls propagate."""
    return F.abs(value) < math.inf


def all_finite(values: Column) -> Column:
    """Check that an array contains only finite numbers. Unlike ``forall``, this supports codegen."""
    # array_contains returns null instead of false when there is no match and the array contains a null.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(values, value) for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.coalesce(finite_or_null(value), F.lit(0.0))


def zero_missing_and_overflow(value: Column) -> Column:
    """Replace null, NaN and positive infinity with 0. Negative infinity is preserved."""
    return F.when(value < math.inf, value).otherwise(0.0)


def round_to_hundredths(value: Column) -> Column:
    """Round the exact binary value to two decimal places, ties to even.

    ``round`` and ``bround`` use the shortest decimal representation, so they treat 0.975 as a tie although the double
    is slightly smaller. This function recovers the rounding error of ``value * 100`` to break such apparent ties.
    ``value`` is referenced many times, so pass a column rather than an expensive expression.
    """
    scaled = value * 100
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * 100 - scaled) + (value - high) * 100
    tie_correction = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 4
    ).otherwise(0.0)
    return F.rint(scaled + tie_correction) / 100


def min_max_scale(
    score: Column, min_score: float | None, max_score: float | None
) -> Column:
    """Scale scores from [``min_score``, ``max_score``] to [0, 1], or return 0 if the bounds are equal."""
    if min_score == max_score:
        return F.lit(0.0)
    # The difference of two finite doubles can overflow; halving them first prevents this.
    factor = 0.5 if math.isinf(max_score - min_score) else 1.0
    return (score * factor - min_score * factor) / (
        max_score * factor - min_score * factor
    )


def clamped(score: Column) -> Column:
    """Clamp the score to [0, 1], preserving nulls."""
    return F.when(score < 0, 0.0).when(score > 1, 1.0).otherwise(score)


def predicts_positive(score: Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Check whether the score is at or above the decision threshold."""
    return score >= threshold
