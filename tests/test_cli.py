"""Tests that each single-table CLI command writes its table and is idempotent."""

from __future__ import annotations

import pytest

from couponcast.cli import main
from couponcast.jobs.merge import CorrectedLog, ReceiptCounts
from couponcast.models.settings import PROFILES
from couponcast.plans import ingestion, redemption, streams
from couponcast.sources.lines import FEEDS
from couponcast.sources.stored import Table
from couponcast.sources.versions import VersionedFolder
from couponcast.streaming.aggregates import CouponEntities
from tests.support import TINY_PROFILE, assert_matches_sql

COMMANDS = {
    "ingest online": (
        lambda spark, output_dir: Table(
            spark, output_dir / "online", FEEDS["online"].columns
        ).read(),
        ingestion.INGEST_ONLINE_FILES_SQL,
    ),
    "merge-corrections": (
        lambda spark, output_dir: CorrectedLog(spark, output_dir).read(),
        ingestion.MERGE_LOG_CORRECTIONS_SQL,
    ),
    "merge-counts 2024-07": (
        lambda spark, output_dir: ReceiptCounts(spark, output_dir).read(),
        ingestion.MERGE_NEW_RECEIPT_COUNTS_SQL,
    ),
    "stream coupons": (
        lambda spark, output_dir: CouponEntities(spark, output_dir).read(),
        streams.STREAM_COUPON_ENTITIES_SQL,
    ),
    "stream-scores --profile=quick --models={folder}/models": (
        lambda spark, output_dir: Table(
            spark, output_dir / "table", {"row_id": "bigint"}
        ).read(),
        "SELECT row_id FROM scoring_receipts",
    ),
    "query redemption_by_distance": (
        lambda spark, output_dir: spark.read.parquet(
            VersionedFolder(spark, output_dir).latest()
        ),
        redemption.REDEMPTION_BY_DISTANCE_SQL,
    ),
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_is_idempotent(spark, small_data, tmp_path, monkeypatch, command):
    monkeypatch.setitem(PROFILES, "quick", TINY_PROFILE)
    read_output, expected_sql = COMMANDS[command]
    args = [arg.format(folder=tmp_path) for arg in command.split()]
    for _ in range(2):
        main([*args, f"--data={small_data}", f"--output={tmp_path}"])
    assert_matches_sql(read_output(spark, tmp_path), small_data, expected_sql)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "roc_curve: The classifier's whole ROC curve" in capsys.readouterr().out
