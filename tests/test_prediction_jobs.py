"""End-to-end tests of the jobs that turn raw logs into predictions, run as queries and through the CLI."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from couponcast.cli import main
from couponcast.models.settings import PROFILES
from couponcast.plans.streams import stream_score_receipts
from couponcast.sources.tables import RECEIPT_FIELDS, SCORING_RECEIPTS
from couponcast.sources.versions import VersionedFolder
from tests.made_up import read_rows, write_tables
from tests.support import (
    TINY_PROFILE,
    read_csv_parts,
)

KEYS = ["user_id", "coupon_id", "date_received"]


def collect_validated_predictions(predictions_df, data_dir, source=SCORING_RECEIPTS):
    """Validate the predictions and return them as a pandas DataFrame.

    Each receipt must have one probability, duplicate receipts must score the same, and the mean
    probability must be higher for nearby shops than for distant ones.
    """
    predictions = predictions_df.toPandas().set_index("row_id").sort_index()
    receipts = (
        pq.read_table(source.path(data_dir))
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    assert predictions[KEYS].equals(receipts[KEYS])
    assert predictions.prob.between(0, 1).all()
    assert (
        receipts.assign(prob=predictions.prob)
        .groupby(list(RECEIPT_FIELDS), dropna=False)
        .prob.nunique()
        .max()
        == 1
    )
    assert (
        predictions.prob[receipts.distance == "0"].mean()
        > predictions.prob[receipts.distance == "10"].mean()
    )
    return predictions


def assert_blended(scores, *weights):
    assert scores[["ranker", "classifier"]].agg(["min", "max"]).to_numpy().tolist() == [
        [0, 0],
        [1, 1],
    ]
    np.testing.assert_allclose(
        scores.prob, scores[["ranker", "classifier", "forest"]] @ weights
    )


def read_latest_predictions(spark, output_dir):
    return read_csv_parts(VersionedFolder(spark, output_dir / "predictions").latest())


def test_train_from_csv_reads_extract_output(
    spark, small_data, hostile_data, tmp_path, monkeypatch, capsys
):
    monkeypatch.setitem(PROFILES, "quick", TINY_PROFILE)
    for _ in range(2):
        main(
            [
                "extract",
                f"--data={small_data}",
                f"--features={tmp_path / 'features'}",
                f"--csv={tmp_path / 'csv'}",
            ]
        )
    csv_dirs = capsys.readouterr().out.split()[-2:]
    row_numbers = sorted(
        int(record["row_no"])
        for csv_dir in csv_dirs
        for record in read_csv_parts(csv_dir)
    )
    num_train_rows, num_receipts = (
        len(read_rows(small_data, name)) for name in ("offline_log", "scoring_receipts")
    )
    assert row_numbers == list(range(num_train_rows + num_receipts))

    train_args = [
        "train-from-csv",
        *csv_dirs,
        f"--models={tmp_path}/models",
        f"--output={tmp_path}",
        "--profile=quick",
    ]
    with pytest.raises(ValueError, match="one row for each"):
        main([*train_args, f"--data={hostile_data}"])
    main([*train_args, f"--data={small_data}"])
    assert len(read_latest_predictions(spark, tmp_path)) == num_receipts
