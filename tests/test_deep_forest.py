"""Tests for slicing, forest pairs, scanning, the cascade and the end-to-end deep forest."""

from __future__ import annotations

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest

from couponcast.jobs.extract import extract
from couponcast.models.settings import QUICK
from couponcast.operators.slicing import (
    Shape,
    extract_image_patches,
    extract_sequence_slices,
)
from couponcast.plans import deep_forests
from couponcast.plans.deep_forests import IMAGES, SEQUENCES
from tests.made_up import read_rows
from tests.support import TINY_PROFILE, run_queries, read_stored_report

SEQUENCE_CLASSES = [-1, 0, 1]
IMAGE_CLASSES = [10, 20, 30, 40]


@pytest.fixture(scope="module")
def learnt(spark, usual_data):
    return run_queries(
        spark,
        usual_data,
        deep_forests.deep_forest_images,
        deep_forests.deep_forest_sequences,
        deep_forests.cascade_classify,
        deep_forests.scan_images,
        deep_forests.scan_sequences,
        deep_forests.cascade_layer,
        deep_forests.forest_pair_probabilities,
    )


def make_samples_df(spark, *samples):
    rows = [
        (index, values and [value and float(value) for value in values], 1)
        for index, values in enumerate(samples)
    ]
    return spark.createDataFrame(
        rows, "sample_id bigint, features array<double>, label int"
    )


def read_valid_samples(data_dir, dataset):
    return {
        sample_id: features
        for sample_id, features, _ in read_rows(data_dir, dataset.source.name)
        if len(features or ()) == dataset.shape.size
        and np.isfinite(np.array(features, dtype=float)).all()
    }


def collect_validated_probabilities(rows, column, classes):
    """Return a (samples, vectors, classes) array, asserting that each vector is a probability distribution."""
    probs = np.array([row[column] for row in rows]).reshape(len(rows), -1, len(classes))
    assert probs.min() >= 0
    np.testing.assert_allclose(probs.sum(axis=2), 1)
    return probs


def accuracy(rows, probs, classes):
    return np.mean(
        [
            classes[p.argmax()] == row.label
            for row, p in zip(rows, probs)
            if row.label is not None
        ]
    )


def test_slices_and_patches_are_extracted_in_order(spark):
    slices = extract_sequence_slices(
        make_samples_df(spark, range(1, 7)), 3, 2
    ).collect()
    assert [row.cells for row in slices] == [[1, 2, 3], [3, 4, 5]]
    patches = extract_image_patches(
        make_samples_df(spark, range(1, 10)), Shape(3, 3), 2
    ).collect()
    assert [row.cells for row in patches] == [
        [1, 2, 4, 5],
        [4, 5, 7, 8],
        [2, 3, 5, 6],
        [5, 6, 8, 9],
    ]


def test_both_forest_types_meet_accuracy_threshold(learnt, usual_data):
    rows = learnt["forest_pair_probabilities"].result().collect()
    assert sorted(row.sample_id for row in rows) == sorted(
        read_valid_samples(usual_data, SEQUENCES)
    )
    for column in ("wide_probs", "single_probs"):
        assert (
            accuracy(
                rows,
                collect_validated_probabilities(rows, column, SEQUENCE_CLASSES)[:, 0],
                SEQUENCE_CLASSES,
            )
            >= 0.7
        )


def test_cascade_layer_has_four_distinct_forests_and_preserves_input_features(
    learnt, usual_data
):
    rows = learnt["cascade_layer"].result().collect()
    features = read_valid_samples(usual_data, SEQUENCES)
    probs = collect_validated_probabilities(rows, "forest_probs", SEQUENCE_CLASSES)
    assert probs.shape == (len(features), 4, 3)
    assert not any(
        np.array_equal(probs[:, a], probs[:, b])
        for a, b in itertools.combinations(range(4), 2)
    )
    assert all(
        row.next_input
        == [*itertools.chain(*row.forest_probs), *features[row.sample_id]]
        for row in rows
    )
    assert accuracy(rows, probs.mean(axis=1), SEQUENCE_CLASSES) >= 0.75


@pytest.mark.parametrize(
    ("query", "kind", "classes", "count", "floor"),
    [
        ("scan_sequences", SEQUENCES, SEQUENCE_CLASSES, 46, 0.7),
        ("scan_images", IMAGES, IMAGE_CLASSES, 36, 0.5),
    ],
)
def test_scanning_meets_accuracy_threshold(
    learnt, usual_data, query, kind, classes, count, floor
):
    rows = learnt[query].result().collect()
    probs = collect_validated_probabilities(rows, "scanned", classes)
    assert probs.shape[:2] == (len(read_valid_samples(usual_data, kind)), count)
    assert accuracy(rows, probs.mean(axis=1), classes) >= floor


def test_cascade_growth_stops_when_accuracy_stops_improving(spark, usual_data):
    unlimited_profile = replace(QUICK, cascade=replace(QUICK.cascade, layer_limit=None))
    layers = deep_forests.cascade_growth(
        spark, usual_data, unlimited_profile
    ).toPandas()
    assert layers.accuracy[layers.kept].min() >= 0.7
    assert list(layers.layer_no) == list(range(1, len(layers) + 1))
    assert list(layers.correct.diff().dropna() > 0) == [True] * (len(layers) - 2) + [
        False
    ]
    assert layers.layer_limit.isna().all()


@pytest.mark.parametrize(
    ("query", "kind", "classes", "floor"),
    [
        ("cascade_classify", IMAGES, IMAGE_CLASSES, 0.7),
        ("deep_forest_images", IMAGES, IMAGE_CLASSES, 0.7),
        ("deep_forest_sequences", SEQUENCES, SEQUENCE_CLASSES, 0.75),
    ],
)
def test_classifiers_meet_holdout_accuracy_threshold(
    learnt, usual_data, query, kind, classes, floor
):
    rows = learnt[query].result().collect()
    assert sorted(row.sample_id for row in rows) == sorted(
        read_valid_samples(usual_data, kind)
    )
    assert [row.predicted for row in rows] == [
        classes[p.argmax()]
        for p in collect_validated_probabilities(rows, "probs", classes)
    ]
    holdout = [row for row in rows if row.role == "holdout"]
    assert len(holdout) == math.ceil(sum(row.label is not None for row in rows) / 5)
    assert np.mean([row.predicted == row.label for row in holdout]) >= floor


def test_extracts_probability_of_single_shop_type(learnt):
    assert all(
        row.prob_20 == row.probs[1] is not None
        for row in learnt["cascade_classify"].result().collect()
    )


@pytest.mark.parametrize(
    "query", [deep_forests.deep_forest_sequences, deep_forests.deep_forest_images]
)
def test_report_stores_per_layer_accuracy(spark, hostile_data, tmp_path, query):
    holdout = (
        query(spark, hostile_data, TINY_PROFILE, tmp_path)
        .where("role = 'holdout'")
        .collect()
    )
    holdout_accuracy = np.mean([row.predicted == row.label for row in holdout])
    expected = {
        "holdout_rows": len(holdout),
        "layer_accuracies": [pytest.approx(holdout_accuracy)],
        "layers_kept": 1,
    }
    assert read_stored_report(spark, tmp_path) == expected


def test_unseen_class_has_null_probability(spark, hostile_data):
    rows = deep_forests.cascade_classify(spark, hostile_data, TINY_PROFILE).collect()
    assert sorted(row.sample_id for row in rows) == sorted(
        read_valid_samples(hostile_data, IMAGES)
    )
    assert {row.prob_20 for row in rows} == {None}
    np.testing.assert_allclose(
        [row.probs for row in rows], [np.mean(row.forest_probs, axis=0) for row in rows]
    )
