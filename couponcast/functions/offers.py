"""Parse discount strings: ``threshold:reduction`` (e.g. ``35:6``) or the fraction of the price paid (e.g. ``0.92``)."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponcast.functions.text import INT_DIGITS, MISSING, matches

# Offer kinds: a fixed discount with a minimum spend, a plain rate, and a missing or malformed value.
THRESHOLD_OFFER, RATE_OFFER, NO_OFFER = 1, 0, -1

_NUMBER_PATTERN = f"[0-9]{{1,{INT_DIGITS}}}"
_THRESHOLD_PATTERN = f" *{_NUMBER_PATTERN} *: *{_NUMBER_PATTERN} *"
_RATE_PATTERN = rf" *{_NUMBER_PATTERN}(?:\.{_NUMBER_PATTERN})? *"


class Offer(NamedTuple):
    """Column expressions for a parsed offer. Threshold and reduction are 0 unless the offer has a minimum spend."""

    kind: Column
    threshold: Column
    reduction: Column
    rate: Column


def parse_offer(text: Column) -> Offer:
    """Parse a discount string. The rate is 1.0 (full price) if there is no offer, and null if the threshold is 0."""
    has_threshold = matches(text, _THRESHOLD_PATTERN)
    is_rate = matches(text, _RATE_PATTERN) & (F.trim(text) != MISSING)
    threshold = F.substring_index(text, ":", 1).cast("int")
    reduction = F.substring_index(text, ":", -1).cast("int")
    fraction_paid = 1 - F.try_divide(reduction, threshold)
    return Offer(
        kind=F.when(has_threshold, THRESHOLD_OFFER)
        .when(is_rate, RATE_OFFER)
        .otherwise(NO_OFFER),
        threshold=F.when(has_threshold, threshold).otherwise(0),
        reduction=F.when(has_threshold, reduction).otherwise(0),
        rate=F.when(has_threshold, fraction_paid)
        .when(is_rate, text.cast("double"))
        .otherwise(1.0),
    )
