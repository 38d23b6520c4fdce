"""Queries for each stage of the deep forest, on spending sequences and on images of shop visits.

By default, forests are full size and a cascade adds layers until early stopping on its holdout set. Invalid samples
are quarantined in a ``rejected`` table alongside the run's other output.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.functions.probabilities import augmented, class_probability
from couponcast.models.cascade import Cascade, fit_cascade
from couponcast.models.deep_forest import DeepForest, DeepForestModel
from couponcast.models.forests import FOLD, find_classes, fit_forest_pairs, with_folds
from couponcast.models.scanning import fit_scanner
from couponcast.models.settings import FULL, Cascading, Forests, Profile
from couponcast.models.training import laid_out
from couponcast.operators.holdouts import ROLE, with_random_holdout
from couponcast.operators.slicing import (
    ValidatedSamples,
    Shape,
    extract_image_patches,
    validate_sample_length,
    validate_sample_shape,
    extract_sequence_slices,
)
from couponcast.session import new_run_folder
from couponcast.sources.stored import store
from couponcast.sources.tables import SPEND_SEQUENCES, VISIT_GRIDS, Source
from couponcast.sources.versions import VersionedFolder, store_report

logger = logging.getLogger(__name__)


class SampleSet(NamedTuple):
    """A dataset's source table, sample shape and scanning window sizes."""

    source: Source
    shape: Shape
    windows: tuple[int, ...]

    def screen(self, spark: SparkSession, data_dir: str) -> ValidatedSamples:
        """Read and validate the samples, rejecting those with the wrong size or non-finite values."""
        return validate_sample_shape(self.source.read(spark, data_dir), self.shape)


# Four weeks of daily spend, and a week of visits in three-hour buckets.
SEQUENCES = SampleSet(SPEND_SEQUENCES, Shape(1, 28), windows=(14, 21))
IMAGES = SampleSet(VISIT_GRIDS, Shape(7, 8), windows=(5, 6))


def slice_sequences(
    spark: SparkSession, data_dir: str, width: int = 7, stride: int = 3
) -> DataFrame:
    """Split each sequence into overlapping slices, each with the sequence's label."""
    validated = validate_sample_length(
        SPEND_SEQUENCES.read(spark, data_dir), at_least=width
    )
    slices_df = extract_sequence_slices(validated.accepted, width, stride)
    _quarantine_rejected(validated, new_run_folder(spark, "slices"))
    return slices_df.select("sample_id", "slice_no", "cells", "label")


SLICE_SEQUENCES_SQL = """
SELECT sample_id, (start // 3)::INT AS slice_no, features[start + 1 : start + 7] AS cells, label
FROM (SELECT *, unnest(range(0, len(features) - 6, 3)) AS start FROM spend_sequences)"""


def slice_images(
    spark: SparkSession, data_dir: str, window: int = 4, stride: int = 2
) -> DataFrame:
    """Split each image into square patches, each with the image's label."""
    validated = validate_sample_shape(
        VISIT_GRIDS.read(spark, data_dir), IMAGES.shape, finite=False
    )
    patches_df = extract_image_patches(validated.accepted, IMAGES.shape, window, stride)
    _quarantine_rejected(validated, new_run_folder(spark, "patches"))
    return patches_df.select("sample_id", "patch_no", "x", "y", "cells", "label")


SLICE_IMAGES_SQL = """
SELECT sample_id, patch_no, patch_no // 2 * 2 AS x, patch_no % 2 * 2 AS y,
       list_transform(range(16), lambda i: features[(y + i // 4) * 8 + x + i % 4 + 1]) AS cells, label
FROM (SELECT *, unnest(range(6))::INT AS patch_no FROM visit_grids WHERE len(features) = 56)"""


def forest_pair_probabilities(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Return each sequence's out-of-fold class probabilities from both forest types."""
    probs_df = _extract_sequence_features(
        spark, data_dir, replace(profile.cascade.layer, pairs=1)
    )
    probs = F.col("forest_probs")
    return probs_df.select(
        "sample_id",
        "label",
        probs[0].alias("wide_probs"),
        probs[1].alias("single_probs"),
    )


def cascade_layer(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Return each sequence's probabilities from one cascade layer and the augmented input for the next layer."""
    next_input = augmented(F.col("forest_probs"), F.col("features")).alias("next_input")
    probs_df = _extract_sequence_features(spark, data_dir, profile.cascade.layer)
    return probs_df.select("sample_id", "label", "forest_probs", next_input)


def scan_sequences(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Encode each sequence as the class probabilities of its two-week and three-week slices."""
    return _scan(spark, data_dir, SEQUENCES, profile)


def scan_images(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Encode each image as the class probabilities of its 5x5 and 6x6 patches."""
    return _scan(spark, data_dir, IMAGES, profile)


def cascade_growth(
    spark: SparkSession, data_dir: str, profile: Profile = FULL
) -> DataFrame:
    """Fit a cascade on the raw images and report each layer's holdout accuracy and whether it was retained."""
    cascade, _ = _grow_cascade(spark, data_dir, profile.cascade)
    return cascade.growth(spark)


def cascade_classify(
    spark: SparkSession, data_dir: str, profile: Profile = FULL, shop_type: int = 20
) -> DataFrame:
    """Classify each image with a cascade, without scanning, and add a probability column for one shop type."""
    cascade, samples_df = _grow_cascade(spark, data_dir, profile.cascade)
    shop_prob = class_probability(F.col("probs"), cascade.classes, shop_type).alias(
        f"prob_{shop_type}"
    )
    return cascade.transform(samples_df).select(
        "sample_id", "label", ROLE, "forest_probs", "probs", "predicted", shop_prob
    )


def deep_forest_sequences(
    spark: SparkSession,
    data_dir: str,
    profile: Profile = FULL,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a deep forest, save it with a per-layer report and classify each sequence with the reloaded model."""
    return _classify(spark, data_dir, SEQUENCES, profile, output_dir)


def deep_forest_images(
    spark: SparkSession,
    data_dir: str,
    profile: Profile = FULL,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a deep forest, save it with a per-layer report and classify each image with the reloaded model."""
    return _classify(spark, data_dir, IMAGES, profile, output_dir)


def _quarantine_rejected(validated: ValidatedSamples, folder: str) -> None:
    rejected_table = store(validated.rejected, f"{folder}/rejected")
    logger.info(
        "%d samples rejected; see %s",
        rejected_table.read().count(),
        rejected_table.versions.path,
    )


def _extract_sequence_features(
    spark: SparkSession, data_dir: str, settings: Forests
) -> DataFrame:
    samples_df = with_folds(SEQUENCES.screen(spark, data_dir).accepted, settings.folds)
    with laid_out(
        samples_df.where(F.col(FOLD).isNotNull()), "sample_id"
    ) as labelled_df:
        forests = fit_forest_pairs(
            labelled_df, F.col("features"), find_classes(labelled_df), settings
        )
    return forests.describe(samples_df, F.col("features"), out_of_fold=True)


def _scan(
    spark: SparkSession, data_dir: str, kind: SampleSet, profile: Profile
) -> DataFrame:
    samples_df = with_folds(
        kind.screen(spark, data_dir).accepted, profile.scanning.folds
    )
    scanner = fit_scanner(
        samples_df, find_classes(samples_df), kind.shape, kind.windows, profile.scanning
    )
    scanner.save(new_run_folder(spark, "scanner"))
    return scanner.scan(samples_df, out_of_fold=True).select(
        "sample_id", "label", F.col("features").alias("scanned")
    )


def _grow_cascade(
    spark: SparkSession, data_dir: str, settings: Cascading
) -> tuple[Cascade, DataFrame]:
    valid_df = IMAGES.screen(spark, data_dir).accepted
    samples_df = with_random_holdout(
        valid_df, "sample_id", settings.holdout, seed=0, label="label"
    )
    return fit_cascade(samples_df, find_classes(samples_df), settings), samples_df


def _classify(
    spark: SparkSession,
    data_dir: str,
    kind: SampleSet,
    profile: Profile,
    folder: str | None,
) -> DataFrame:
    estimator = DeepForest(kind.shape, kind.windows, profile=profile)
    validated = kind.screen(spark, data_dir)
    folder = folder or new_run_folder(spark, "deep-forest")
    _quarantine_rejected(validated, folder)
    model = DeepForestModel.load(
        VersionedFolder(spark, f"{folder}/model").add(
            estimator.fit(validated.accepted).save
        )
    )
    store_report(spark, folder, model.cascade.report)
    predictions_df = model.classify(
        estimator.assign(validated.accepted), out_of_fold=True
    )
    return predictions_df.select("sample_id", "label", ROLE, "probs", "predicted")
