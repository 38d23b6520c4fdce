"""Tests for data mixing: per-source targets, exact budgets and the mixed output documents."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from couponcast.llm import mixing, queries
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import largest_partition_share


def reference_mixture_targets(sizes, weights):
    """Allocate per-source targets by weight, capping each at three epochs and redistributing the excess."""
    targets, remaining_sources = {}, set(sizes)
    while remaining_sources:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining_sources
        )
        capped = {
            source
            for source in remaining_sources
            if scale * weights[source] > 3 * sizes[source]
        }
        targets |= {
            source: 3 * sizes[source] if capped else scale * weights[source]
            for source in capped or remaining_sources
        }
        remaining_sources -= set(targets)
    return targets


def assert_meets_budgets(plan_rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan_rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_mixture_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)},
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert sampled_sizes[row.source] == math.floor(row.target)
        epochs = sampled_sizes[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert (
        max(
            Counter(
                row.source for row in plan_rows if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


@pytest.fixture(scope="module")
def rows():
    sources = ["web"] * 6 + ["books", "Zines", "é", "😀", "￮"]
    regular_rows = [
        (seed, generate_prose(seed, 20 + seed * 7 % 900), "en", sources[seed % 11])
        for seed in range(220)
    ]
    return [*regular_rows, *make_edge_case_rows(), (9100, "", "en", "wordless")]


def test_edge_case_documents_meet_budgets_regardless_of_partitioning(
    spark, rows, configure
):
    def collect_plan():
        return mixing.plan_mix(
            documents(spark, rows).withColumn("Size", F.lit("x")),
            queries.SOURCE_WEIGHTS,
        ).collect()

    plan_rows = collect_plan()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert all(
        row[name] == name for row in plan_rows for name in COLLIDING_COLUMN_NAMES
    )
    assert_meets_budgets(plan_rows)
    configure("spark.sql.shuffle.partitions", "3")
    assert Counter(collect_plan()) == Counter(plan_rows)


def test_corpus_mix_meets_budgets(spark, usual_data):
    assert_meets_budgets(queries.source_mix(spark, usual_data).collect())


def test_mixed_document_word_counts_match_plan(spark, rows):
    docs = documents(spark, rows)
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mixing.plan_mix(docs, queries.SOURCE_WEIGHTS).collect():
        planned_counts[row.doc_id] += row.taken
    mixed = mixing.mix_documents(docs, queries.SOURCE_WEIGHTS)
    for row in mixed.collect():
        actual_counts[row.doc_id] += len(split_words(row.text))
        assert any(
            doc_id == row.doc_id and (text or "").startswith(row.text)
            for doc_id, text, *_ in rows
        )
    assert (mixed.dtypes, actual_counts) == (docs.dtypes, +planned_counts)


def test_unlisted_sources_are_excluded_and_sample_depends_on_seed(spark, rows):
    def collect_sample(seed):
        plan = mixing.plan_mix(
            documents(spark, rows),
            mixing.named_weights({"web": 1}),
            share=0.1,
            seed=seed,
        )
        return plan.where("taken > 0").select("source", "doc_id").collect()

    first = collect_sample(1)
    second = collect_sample(2)
    assert {row.source for row in first} == {"web"} and set(first) != set(second)


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.mix_documents(documents(spark, []), queries.SOURCE_WEIGHTS).collect()
        == []
    )


def test_single_source_does_not_cause_partition_skew(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'web' AS source")
    assert (
        largest_partition_share(mixing.plan_mix(docs, queries.SOURCE_WEIGHTS, F.lit(5)))
        < 0.35
    )
