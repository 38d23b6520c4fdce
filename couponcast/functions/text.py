"""Column functions for IDs and small integers stored as strings. Nothing is trimmed; only ASCII 0-9 count as digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that older exports use for a missing value.
MISSING = "0"
NO_BAND = -1

# Maximum number of digits guaranteed to fit in an int and a bigint.
INT_DIGITS = 9
BIGINT_DIGITS = 18


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, the anchor used here rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_digits(text: Column, max_length: int | None = None) -> Column:
    """Check whether the string consists of one or more digits, up to ``max_length`` if given."""
    return matches(text, f"[0-9]{{1,{max_length or ''}}}")


def numeric_id(text: Column) -> Column:
    """Parse an ID as a bigint, returning null if it is non-numeric or too long."""
    return F.when(is_digits(text, BIGINT_DIGITS), text.cast("bigint"))


def parse_non_negative_int(text: Column) -> Column:
    """Parse the string as a non-negative int, returning null if it is invalid."""
    return F.when(is_digits(text, INT_DIGITS), text.cast("int"))


def distance_band(distance: Column) -> Column:
    """Parse the distance to the merchant as an int, returning -1 if missing or malformed. A distance of 0 stays 0."""
    return F.coalesce(parse_non_negative_int(distance), F.lit(NO_BAND))


def fill_missing(text: Column) -> Column:
    """Replace null with the missing-value sentinel."""
    return F.coalesce(text, F.lit(MISSING))


def is_present(text: Column) -> Column:
    """Check that the value is neither null nor the missing-value sentinel."""
    return fill_missing(text) != MISSING


def distance_code(distance: Column) -> Column:
    """Return the distance as a string, mapping null and 0 to ``-1`` for consumers that treat 0 as unknown."""
    return F.when(is_present(distance), distance).otherwise(str(NO_BAND))


def composite_key(left: Column, right: Column, separator: str = "|") -> Column:
    """Concatenate two IDs into a string key. With an empty separator, different pairs can collide."""
    return F.concat_ws(separator, fill_missing(left), fill_missing(right))
