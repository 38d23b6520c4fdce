"""Tests that streaming results match batch results regardless of micro-batch boundaries, arrival order or crashes."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from couponcast.plans import streams
from couponcast.sources import stored
from couponcast.sources.tables import LOG_LINES, LOGGED_SCORES, OFFLINE_LOG
from couponcast.streaming.aggregates import CouponEntities, DailyRedemptions, UserCounts
from couponcast.streaming.ingest import FeedLoader
from couponcast.streaming.runner import STATE_SETTINGS
from couponcast.streaming.scoring import AccuracyMonitor
from tests.made_up import read_rows, write_table
from tests.support import assert_matches_sql

NUM_DELIVERIES = 3
SECONDS_PER_YEAR = 365 * 86_400


def run_with_simulated_crash(spark, data_dir, input_dir, job_factory, sources):
    """Deliver input files with decreasing modification times, restarting the job for each delivery.

    The second run crashes after writing its micro-batch but before committing it.
    """
    for delivery in range(NUM_DELIVERIES):
        for source in sources:
            rows = read_rows(data_dir, source.name)[delivery::NUM_DELIVERIES]
            path = input_dir / f"{source.name}.parquet" / f"{delivery}.parquet"
            write_table(path, source.name, rows)
            mtime = time.time() - delivery * SECONDS_PER_YEAR
            os.utime(path, (mtime, mtime))
        job, input_streams = job_factory(), [
            source.stream(spark, input_dir) for source in sources
        ]
        if delivery != 1:
            result_df = job.catch_up(*input_streams)
            continue

        def store_then_fail(batch_df, batch_id, store=job.store):
            store(batch_df, batch_id)
            raise RuntimeError("power cut")

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(*input_streams)
    return result_df


@pytest.mark.parametrize(
    ("job", "sources", "sql"),
    [
        pytest.param(
            FeedLoader, [LOG_LINES], streams.STREAM_INGEST_FILES_SQL, id="feeds"
        ),
        pytest.param(
            UserCounts, [OFFLINE_LOG], streams.STREAM_USER_COUNTS_SQL, id="counts"
        ),
        pytest.param(
            CouponEntities,
            [OFFLINE_LOG],
            streams.STREAM_COUPON_ENTITIES_SQL,
            id="coupons",
        ),
        pytest.param(
            DailyRedemptions,
            [OFFLINE_LOG],
            streams.STREAM_DAILY_REDEMPTIONS_SQL,
            id="days",
        ),
        pytest.param(
            AccuracyMonitor,
            [LOGGED_SCORES, OFFLINE_LOG],
            streams.STREAM_SCORE_OUTCOMES_SQL,
            id="accuracy",
        ),
    ],
)
def test_output_is_exactly_once_across_restarts(
    spark, hostile_data, tmp_path, job, sources, sql
):
    result_df = run_with_simulated_crash(
        spark,
        hostile_data,
        tmp_path / "inbox",
        lambda: job(spark, tmp_path / "job"),
        sources,
    )
    assert_matches_sql(result_df, hostile_data, sql)
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_stream_compacts_tables_without_duplicating_rows(
    spark, hostile_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MIN_PENDING_BYTES", 0)
    job_dir = tmp_path / "job"
    result_df = run_with_simulated_crash(
        spark,
        hostile_data,
        tmp_path / "inbox",
        lambda: FeedLoader(spark, job_dir),
        [LOG_LINES],
    )
    assert_matches_sql(result_df, hostile_data, streams.STREAM_INGEST_FILES_SQL)
    assert all("-full/" in file for file in result_df.inputFiles())


def test_restart_completes_partial_multi_table_write(spark, hostile_data, tmp_path):
    def failing_append(batch_df, batch_id):
        raise RuntimeError("table offline")

    failing_loader = FeedLoader(spark, tmp_path)
    failing_loader.tables["online"].append = failing_append
    with pytest.raises(StreamingQueryException, match="table offline"):
        failing_loader.catch_up(LOG_LINES.stream(spark, hostile_data))
    result_df = FeedLoader(spark, tmp_path).catch_up(
        LOG_LINES.stream(spark, hostile_data)
    )
    assert_matches_sql(result_df, hostile_data, streams.STREAM_INGEST_FILES_SQL)
