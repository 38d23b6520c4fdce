"""Tests for table storage, the shared checkpoint directory and CSV log ingestion."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from couponcast.session import new_run_folder, get_shared_folder
from couponcast.sources import csv_logs, stored
from couponcast.sources.csv_logs import read_csv_log
from couponcast.sources.stored import CsvTable, KeyedTable, Table, TotalsTable
from couponcast.sources.tables import (
    OFFLINE_LOG,
    ONLINE_LOG,
    SCORING_RECEIPTS,
    create_small_dataframe,
)
from couponcast.sources.versions import VersionedFolder
from tests.support import snapshot_file_mtimes

COLUMNS = {"name": "string", "amount": "bigint"}


def make_df(spark, *rows):
    return create_small_dataframe(spark, rows, COLUMNS)


def test_failed_write_preserves_table_and_can_be_retried(spark, tmp_path):
    table = Table(spark, tmp_path, COLUMNS)
    table.replace(make_df(spark, ("a", 1)))
    mtimes_before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="disk on fire"):
        table.append(
            spark.range(1).selectExpr(
                "raise_error('disk on fire') AS name", "2 AS amount"
            ),
            "july",
        )
    assert len(list(tmp_path.glob("0*"))) == 2
    assert table.read().collect() == [("a", 1)]

    for _ in range(2):
        table.append(make_df(spark, ("b", 2)), "july")
    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    with pytest.raises(FileExistsError):
        table.create(make_df(spark))
    table.replace(make_df(spark, ("c", 3)))
    assert table.read().collect() == [("c", 3)]
    assert mtimes_before.items() <= snapshot_file_mtimes(tmp_path).items()


def test_missing_table_reads_as_empty_unless_required(spark, tmp_path):
    table = Table(spark, tmp_path / "nowhere", COLUMNS)
    assert table.read().collect() == []
    with pytest.raises(FileNotFoundError):
        table.require()
    with pytest.raises(ValueError, match="label"):
        table.append(make_df(spark), "../elsewhere")


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(KeyedTable, {None: 3, "": 4, "a": 1}), (TotalsTable, {None: 6, "": 4, "a": 1})],
)
def test_upserts_are_idempotent_across_compaction(
    spark, tmp_path, monkeypatch, kind, expected
):
    monkeypatch.setattr(stored, "MIN_PENDING_BYTES", stored.OPENING_COST_BYTES)
    table = kind(spark, tmp_path, COLUMNS, ["name"])
    batches = [[(None, 1), ("a", 1)], [(None, 2)], [(None, 3)], [("", 4)]]
    for batch_id in (0, 1, 2, 1, 3, 0):
        table.upsert(make_df(spark, *batches[batch_id]), batch_id)
    assert table.versions.exists("full")
    assert sorted(table.read().collect(), key=repr) == sorted(
        make_df(spark, *expected.items()).collect(), key=repr
    )


def test_small_upserts_do_not_trigger_compaction_of_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MIN_PENDING_BYTES", 0)
    monkeypatch.setattr(stored, "OPENING_COST_BYTES", 0)
    table = KeyedTable(spark, tmp_path, COLUMNS, ["name"])
    large_df = spark.range(20_000).selectExpr("md5(string(id)) AS name", "id AS amount")
    table.create(large_df)
    for batch_df in (make_df(spark, ("a", 1)), make_df(spark, ("a", 2)), large_df):
        table.upsert(batch_df)
    assert [version.label for version in table.versions.finished()] == [
        "full",
        "rows",
        "rows",
        "rows",
        "full",
    ]
    assert table.read().where("name = 'a'").collect() == [("a", 2)]


@pytest.mark.parametrize(("opening_cost", "folders_read"), [(2**22, 1), (1, 5)])
def test_only_small_appended_batches_are_compacted(
    spark, tmp_path, monkeypatch, opening_cost, folders_read
):
    monkeypatch.setattr(stored, "OPENING_COST_BYTES", opening_cost)
    monkeypatch.setattr(stored, "MIN_PENDING_BYTES", 2 * opening_cost)
    table = Table(spark, tmp_path, COLUMNS)
    for batch_id in (0, 1, 2, 1, 3, 4, 0):
        table.compact_if_due()
        table.append(make_df(spark, ("a", batch_id)), batch_id)
    assert sorted(table.read().collect()) == [("a", batch_id) for batch_id in range(5)]
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) == folders_read
    )


def test_filesystem_calls_per_append_do_not_grow_with_batch_count(spark, tmp_path):
    def count_filesystem_calls(num_batches):
        for batch_id in range(1, num_batches + 1):
            for index_dir in (f"_log/{batch_id}", f"_labels/batch-{batch_id}"):
                (tmp_path / str(num_batches) / index_dir).mkdir(parents=True)
                (
                    tmp_path
                    / str(num_batches)
                    / index_dir
                    / f"{batch_id:06d}-batch-{batch_id}"
                ).touch()
        table = Table(spark, tmp_path / str(num_batches), COLUMNS)
        fs_spy = table.versions._files = mock.Mock(wraps=table.versions._files)
        assert table.has_batch(2)
        assert len(fs_spy.mock_calls) < 150
        fs_spy.reset_mock()
        table.append(make_df(spark, ("a", 1)), num_batches + 1)
        assert table.has_batch(num_batches + 1) and not table.has_batch(num_batches + 2)
        return len(fs_spy.mock_calls)

    assert count_filesystem_calls(3) == count_filesystem_calls(3000) < 25


def test_csv_table_round_trips_special_characters_and_nulls(spark, tmp_path):
    rows = [(" 7 ", 1), ('a,"b"', 2), ("", 3), (None, 4), ("two\nlines", 5)]
    table = CsvTable(spark, tmp_path, COLUMNS)
    table.replace(make_df(spark, *rows))
    assert table.read().orderBy("amount").collect() == rows


def test_reports_round_trip(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    folder.add_report({"rows": 1})
    folder.add_report({"rows": 2, "area": None})
    assert folder.latest_report() == {"rows": 2, "area": None}


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    first = new_run_folder(spark, "run")
    second = new_run_folder(spark, "run")
    assert first != second
    assert Path(first).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("source", [OFFLINE_LOG, ONLINE_LOG, SCORING_RECEIPTS])
def test_csv_log_rows_are_numbered_in_file_order_across_partitions(
    spark, tmp_path, configure, source
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    dates = ["20240701"] * (len(source.columns) - 6)
    for filename, user_ids in (("b.csv", range(300, 500)), ("a.csv", range(300))):
        lines = "".join(
            f"{user_id},007, 5,null,,{','.join(dates)}\n" for user_id in user_ids
        )
        (tmp_path / filename).write_text(
            f"{','.join(list(source.columns)[1:]).upper()}\n{lines}"
        )
    with mock.patch.object(
        csv_logs, "checkpointed", wraps=csv_logs.checkpointed
    ) as checkpoint_spy:
        rows = sorted(read_csv_log(spark, str(tmp_path), source).collect())
    assert rows == [
        (user_id, str(user_id), "007", " 5", None, None, *dates)
        for user_id in range(500)
    ]
    assert checkpoint_spy.call_args.args[0].rdd.getNumPartitions() > 4


def test_csv_log_with_wrong_column_count_raises(spark, tmp_path):
    (tmp_path / "log.csv").write_text("a,b,c,d,e,f\n1,2,3\n")
    with pytest.raises(Exception, match="log.csv"):
        read_csv_log(spark, str(tmp_path), SCORING_RECEIPTS).collect()
