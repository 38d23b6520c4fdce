"""Parsing and validation of raw lines from the three CSV feeds.

The exports are unquoted, so every comma is a delimiter and whitespace is not trimmed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.functions.text import is_digits
from couponcast.sources.tables import (
    OFFLINE_FIELDS,
    ONLINE_FIELDS,
    RECEIPT_FIELDS,
    Columns,
    text_columns,
)

HEADER_LINE = 1
# Strings that represent null in the exports.
NULL_MARKERS = ("", "null")

POSITION_COLUMNS = {"file_name": "string", "line_no": "bigint"}
QUARANTINE_COLUMNS = {**POSITION_COLUMNS, **text_columns("feed", "line_text", "reason")}


@dataclass(frozen=True)
class Feed:
    """Positional schema of a CSV feed. The first ``checked_ids`` fields must be all digits or null."""

    name: str
    fields: tuple[str, ...]
    checked_ids: int

    @property
    def columns(self) -> Columns:
        """Schema of the target table for valid lines."""
        return {**POSITION_COLUMNS, **text_columns(*self.fields)}

    def objection(self, parts: Column) -> Column:
        """Return the validation error for a line split into ``parts``, or null if it is valid for this feed."""
        num_fields = len(self.fields)
        reason = F.when(
            F.size(parts) != num_fields,
            F.format_string(f"%d fields in place of {num_fields}", F.size(parts)),
        )
        for index, field in enumerate(self.fields[: self.checked_ids]):
            reason = reason.when(
                ~is_digits(field_value(F.get(parts, index))), f"{field} is not a number"
            )
        return reason

    def accepted(self, validated: DataFrame) -> DataFrame:
        """Select this feed's valid lines from the output of ``validate_lines``, with one named column per field."""
        fields = (
            field_value(F.get("parts", index)).alias(field)
            for index, field in enumerate(self.fields)
        )
        return validated.where(
            (F.col("feed") == self.name) & F.col("reason").isNull()
        ).select(*POSITION_COLUMNS, *fields)


FEEDS = {
    feed.name: feed
    for feed in (
        Feed("offline", OFFLINE_FIELDS, checked_ids=3),
        Feed("online", ONLINE_FIELDS, checked_ids=2),
        Feed("scoring", RECEIPT_FIELDS, checked_ids=3),
    )
}


def field_value(text: Column) -> Column:
    """Convert null markers to null, leaving other values unchanged."""
    return F.when(~text.isin(*NULL_MARKERS), text)


def split_fields(line_text: Column) -> Column:
    """Split a line into an array of field values. An empty line yields a single null field."""
    return F.transform(F.split(line_text, ","), field_value)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate data lines, split them into ``parts`` and add a quarantine ``reason`` (null if valid).

    Also supports streaming DataFrames.
    """
    deduplicated = lines.where(F.col("line_no") != HEADER_LINE).dropDuplicates(
        ["feed", *POSITION_COLUMNS]
    )
    reason = F.when(~F.col("feed").isin(*FEEDS), "unknown feed")
    for feed in FEEDS.values():
        reason = reason.when(F.col("feed") == feed.name, feed.objection(F.col("parts")))
    return deduplicated.withColumn("parts", F.split("line_text", ",")).withColumn(
        "reason", reason
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed ``validate_lines``, with their position, raw text and rejection reason."""
    return validated.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
