"""Column expressions for ``yyyyMMdd`` date parsing, calendar fields and redemption labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from couponcast.functions.text import matches

HORIZON_DAYS = 15
SECONDS_PER_DAY = 86_400

# Label values: used within the horizon, never used, used after the horizon.
REDEEMED, UNUSED, LATE = 1, 0, -1

_EIGHT_DIGITS_FROM_1900 = "(?:19|[2-9][0-9])[0-9]{6}"


def parse_day(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null if it is invalid or before 1900.

    A plain cast is used because it depends on neither the session's time zone nor its parser policy.
    """
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(matches(text, _EIGHT_DIGITS_FROM_1900), iso_date.try_cast("date"))


def weekday_number(day: Column) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7), or 0 for a null date."""
    return F.coalesce(F.weekday(day) + 1, F.lit(0))


def monthday_number(day: Column) -> Column:
    """Return the day of the month, or 0 for a null date."""
    return F.coalesce(F.dayofmonth(day), F.lit(0))


def weekend_flag(day: Column) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday_number(day) >= 6).cast("int")


def redemption_label(gap: Column, horizon: int = HORIZON_DAYS) -> Column:
    """Derive the label from the days between receipt and use. A negative gap counts as ``REDEEMED``."""
    return F.when(gap <= horizon, REDEEMED).when(gap > horizon, LATE).otherwise(UNUSED)


def binary_target(label: Column) -> Column:
    """Return 1 for ``REDEEMED``, 0 for any other label, and null for a null label."""
    return (label == REDEEMED).cast("int")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")
