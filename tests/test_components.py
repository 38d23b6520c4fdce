"""Tests for feature scaling and PCA against a NumPy reference implementation."""

from __future__ import annotations

import numpy as np
import pytest
from couponcast.jobs.extract import extract
from couponcast.plans.components import (
    component_loadings,
    extract_features,
    project_new_rows,
)
from couponcast.plans.row_features import (
    RECEIPT_FEATURE_MATRIX_SQL,
    REDEMPTION_LABELS_SQL,
)
from tests.made_up import read_rows
from tests.support import run_sql


def numpy_pca(values, fit_mask=slice(None)):
    """Fit PCA on the ``fit_mask`` rows; return all rows' projections, the components and explained variance ratios."""
    values = np.nan_to_num(np.array(values, dtype=float), nan=0, posinf=0, neginf=0)
    train = values[fit_mask]
    scaled = (values - train.mean(axis=0)) / np.where(
        np.ptp(train, axis=0) > 0, train.std(axis=0), np.inf
    )
    _, singular_values, components = np.linalg.svd(
        scaled[fit_mask], full_matrices=False
    )
    components = np.array(
        [
            component * np.sign(component[np.abs(component).argmax()])
            for component in components[:8]
        ]
    )
    return (
        scaled @ components.T,
        components,
        (singular_values**2 / (singular_values**2).sum())[:8],
    )


def expected_feature_matrix_rows(data_dir):
    return sorted(run_sql(data_dir, RECEIPT_FEATURE_MATRIX_SQL)[1])


def test_extract_features_matches_reference(spark, hostile_data, as_if_large):
    matrix = expected_feature_matrix_rows(hostile_data)
    extracted = sorted(extract_features(spark, hostile_data).collect())
    labels = {
        row_id: label
        for row_id, _, label, _ in run_sql(hostile_data, REDEMPTION_LABELS_SQL)[1]
    }
    expected = [
        (split, row_id, labels[row_id] if split == "train" else None)
        for split, row_id, *_ in matrix
    ]
    assert [(row.split, row.row_id, row.label) for row in extracted] == expected
    coordinates, _, _ = numpy_pca([row[2:] for row in matrix])
    np.testing.assert_allclose([row[2:10] for row in extracted], coordinates, atol=1e-8)


@pytest.mark.parametrize("tables", ["usual_data", "hostile_data"])
def test_new_rows_are_projected_onto_training_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(read_rows(data_dir, "feature_rows"), key=lambda row: row[0])
    coordinates, _, _ = numpy_pca(
        [row[1:13] for row in rows], np.array([row[13] is not None for row in rows])
    )
    projected = sorted(project_new_rows(spark, data_dir).collect())
    assert [row[:2] for row in projected] == [
        (row[0], "test" if row[13] is None else "train") for row in rows
    ]
    np.testing.assert_allclose([row[2:] for row in projected], coordinates, atol=1e-8)
