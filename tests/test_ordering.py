"""Tests for global ordering (row numbering, selection, forward fill and holdout splits) against plain Python."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from couponcast.operators import ordering
from couponcast.operators.holdouts import (
    holdout_size,
    with_ordered_holdout,
    with_random_holdout,
)
from couponcast.plans.ordering import random_holdout
from couponcast.sources.tables import create_small_dataframe
from tests.support import get_physical_plan


def held_out(df):
    return {row[0] for row in df.where("role = 'holdout'").collect()}


def test_running_sums_follow_composite_sort_key(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["", "a", '"', "é", "😀"]), number, rng.randrange(-5, 9))
        for number in range(1500)
    ]
    df = create_small_dataframe(
        spark, rows, {"name": "string", "number": "int", "amount": "int"}
    )
    sums_df = ordering.with_running_sums(
        df, ["name", -F.col("number")], {"total": F.col("amount")}
    )
    rows.sort(key=lambda row: (row[0], -row[1]))
    expected = dict(
        zip((row[1] for row in rows), itertools.accumulate(row[2] for row in rows))
    )
    assert dict(sums_df.select("number", "total").collect()) == expected


def test_get_keys_at_positions_handles_many_ties(spark):
    rng = random.Random(2)
    values = [
        rng.choice([0.5, -0.0, 0.0, math.inf, rng.random(), rng.gauss(0, 1e300)])
        for _ in range(2000)
    ]
    df = create_small_dataframe(
        spark, [(value,) for value in values], {"value": "double"}
    )
    positions = [0, 1, 333, 1000, 1400, 1999]
    assert ordering.get_keys_at_positions(df, ["value"], positions) == {
        pos: (sorted(values)[pos],) for pos in positions
    }
    with pytest.raises(IndexError):
        ordering.get_keys_at_positions(df, ["value"], [2000])


def test_forward_fill_spans_multiple_empty_ranges(spark):
    value = (
        F.when(F.col("id") == 3, -math.inf)
        .when(F.col("id") == 4990, 2.0)
        .when(F.col("id") % 2 == 0, math.nan)
    )
    filled_df = ordering.forward_fill(
        spark.range(5000).withColumn("value", value), ["id"], ["value"]
    )
    assert [row.value for row in sorted(filled_df.collect())] == [None] * 3 + [
        -math.inf
    ] * 4987 + [2.0] * 10


@pytest.mark.parametrize(
    ("fill", "expected"),
    [(False, [None, "a", None, None, "b", None, None]), (True, [None, *"aaabbb"])],
)
def test_reindex_across_blocks(spark, monkeypatch, fill, expected):
    monkeypatch.setattr(ordering, "SLOTS_PER_BLOCK", 2)
    rows = [(-1, "z"), (1, "a"), (4, "b"), (5, None), (7, "c")]
    df = create_small_dataframe(spark, rows, {"key": "bigint", "value": "string"})
    reindexed_rows = sorted(ordering.reindex(df, "key", 7, "found", fill).collect())
    assert reindexed_rows == [
        (key, key in (1, 4, 5), value) for key, value in enumerate(expected)
    ]


def test_holdout_sizes():
    # 0.1 * 30 is slightly above 3 in floating point, which must not round up to 4.
    assert [holdout_size(total, 0.1) for total in (0, 1, 30, 31)] == [0, 1, 3, 4]
    assert holdout_size(30, 7) == 7
    with pytest.raises(ValueError, match="hold out"):
        holdout_size(5, 6)


@pytest.mark.parametrize(("total", "fit"), [(14, 8), (4, 0)])
def test_ordered_holdout_rounds_fifths_down(spark, total, fit):
    assert held_out(with_ordered_holdout(spark.range(total), "id")) == set(
        range(fit, total)
    )


def test_random_holdout_is_exact_and_uniform_without_shuffle(spark, usual_data):
    split_df = random_holdout(spark, usual_data)
    flags = [row.role == "holdout" for row in sorted(split_df.collect())]
    assert sum(flags) == math.ceil(len(flags) / 10)
    assert all(
        abs(sum(batch) - len(batch) / 10) <= 2 * math.sqrt(len(batch))
        for batch in itertools.batched(flags, 1000)
    )
    assert "Exchange" not in get_physical_plan(split_df)


def test_random_holdout_depends_only_on_seed_and_ids(spark):
    df = spark.range(1001)
    holdout_ids = held_out(with_random_holdout(df, "id", 0.1, seed=33))
    assert len(holdout_ids) == 101
    assert holdout_ids == held_out(
        with_random_holdout(df.repartition(5).orderBy(F.desc("id")), "id", 0.1, seed=33)
    )
    assert len(holdout_ids & held_out(with_random_holdout(df, "id", 0.1, seed=34))) < 30


def test_random_holdout_excludes_unlabelled_rows(spark, empty_data):
    df = spark.range(100).withColumn("label", F.when(F.col("id") < 41, 1))
    role_counts_df = (
        with_random_holdout(df, "id", 0.2, seed=0, label="label")
        .groupBy("role")
        .count()
    )
    assert dict(role_counts_df.collect()) == {"fit": 32, "holdout": 9, "score": 59}
    assert random_holdout(spark, empty_data).isEmpty()
