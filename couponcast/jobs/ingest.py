"""Ingestion jobs that load raw export lines, typed rows and entities into tables."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.features.entities import (
    DISCOUNT_FIELDS,
    ENTITY_KEYS,
    build_coupon_table,
    build_discount_table,
    build_entity_table,
)
from couponcast.functions.days import parse_day
from couponcast.functions.offers import NO_OFFER, parse_offer
from couponcast.functions.text import is_present, numeric_id, parse_non_negative_int
from couponcast.operators.grouping import require_unique
from couponcast.session import checkpointed, run_concurrently
from couponcast.sources.lines import (
    FEEDS,
    POSITION_COLUMNS,
    QUARANTINE_COLUMNS,
    validate_lines,
    get_quarantined_lines,
)
from couponcast.sources.stored import Table, store
from couponcast.sources.tables import ID_FIELDS, OFFLINE_FIELDS, RECEIPT_FIELDS


class IngestResult(NamedTuple):
    """Output tables for the accepted and quarantined rows of an ingestion run."""

    accepted: Table
    quarantine: Table


def ingest_feed(lines_df: DataFrame, feed_name: str, output_dir: str) -> IngestResult:
    """Append a feed's valid lines to its table and its invalid lines to its quarantine table.

    Each table skips line positions it already contains, so reruns and overlapping deliveries create no duplicates.
    """
    spark = lines_df.sparkSession
    feed = FEEDS[feed_name]
    validated_df = checkpointed(
        validate_lines(lines_df.where(F.col("feed") == feed.name))
    )
    result = IngestResult(
        Table(spark, f"{output_dir}/{feed.name}", feed.columns),
        Table(spark, f"{output_dir}/{feed.name}_quarantine", QUARANTINE_COLUMNS),
    )

    def append_new_rows(table: Table, df: DataFrame) -> None:
        table.append(
            df.join(table.read(), list(POSITION_COLUMNS), "left_anti")
            if table.exists()
            else df
        )

    run_concurrently(
        spark,
        [
            lambda: append_new_rows(result.accepted, feed.accepted(validated_df)),
            lambda: append_new_rows(
                result.quarantine, get_quarantined_lines(validated_df)
            ),
        ],
    )
    return result


def convert_offline_log(log_df: DataFrame, output_dir: str) -> IngestResult:
    """Write the log with strings parsed as numbers and dates, quarantining rows where any field fails to parse."""
    conversions = _type_conversions()
    converted_df = log_df.withColumn(
        "typed",
        F.struct(*(value.alias(name) for name, _, value in conversions.values())),
    )
    failed_fields = (
        F.when(has_value & F.col(f"typed.{name}").isNull(), field)
        for field, (name, has_value, _) in conversions.items()
    )
    # Parsing is expensive, so write both tables from one checkpoint that keeps raw strings only for invalid rows.
    raw_struct = F.when(
        F.col("failing") != "",
        F.struct(*OFFLINE_FIELDS, F.split("failing", ",").alias("failing_columns")),
    )
    validated_df = checkpointed(
        converted_df.withColumn("failing", F.concat_ws(",", *failed_fields)).select(
            "row_id", "typed", raw_struct.alias("raw")
        )
    )
    typed_df = validated_df.where(F.col("raw").isNull()).select("row_id", "typed.*")
    rejected_df = validated_df.where(F.col("raw").isNotNull()).select("row_id", "raw.*")
    write_tasks = [
        partial(store, typed_df, f"{output_dir}/typed_log"),
        partial(store, rejected_df, f"{output_dir}/quarantine"),
    ]
    return IngestResult(*run_concurrently(log_df.sparkSession, write_tasks))


def store_entities(log_df: DataFrame, output_dir: str) -> dict[str, Table]:
    """Write the user, merchant and coupon tables from the combined log, and validate that their keys are unique."""

    def store_entity(entity: str, key: str) -> Table:
        table = store(
            build_entity_table(log_df, key, *RECEIPT_FIELDS), f"{output_dir}/{entity}"
        )
        require_unique(table.read(), [key], entity)
        return table

    tables = run_concurrently(
        log_df.sparkSession,
        [partial(store_entity, *entity) for entity in ENTITY_KEYS.items()],
    )
    return dict(zip(ENTITY_KEYS, tables))


def normalize_coupons(log_df: DataFrame, output_dir: str) -> dict[str, Table]:
    """Write the ``coupon`` table with its two discount fields split out into a ``discount`` table."""
    coupons_df = checkpointed(build_coupon_table(log_df))
    return {
        "discount": store(build_discount_table(coupons_df), f"{output_dir}/discount"),
        "coupon": store(coupons_df.drop(*DISCOUNT_FIELDS), f"{output_dir}/coupon"),
    }


def _type_conversions() -> dict[str, tuple[str, Column, Column]]:
    """Map each string field to (typed column name, whether the source has a value, parsed value or null)."""
    offer = parse_offer(F.col("discount_rate"))
    return {
        **{
            field: (field, F.col(field).isNotNull(), numeric_id(F.col(field)))
            for field in ID_FIELDS
        },
        "discount_rate": (
            "rate",
            is_present(F.col("discount_rate")),
            F.when(offer.kind != NO_OFFER, offer.rate),
        ),
        "distance": (
            "distance",
            F.col("distance").isNotNull(),
            parse_non_negative_int(F.col("distance")),
        ),
        **{
            field: (field, is_present(F.col(field)), parse_day(F.col(field)))
            for field in ("date_received", "date_used")
        },
    }
