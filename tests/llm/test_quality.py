"""Tests for text counts against a Python reference, robust estimation with injected outliers, and quality filtering."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from couponcast.llm import queries, robust
from couponcast.llm.quality import COUNT_COLUMNS, QualityRules, compute_text_counts
from couponcast.sources.tables import create_small_dataframe
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_prose,
    split_words,
)
from tests.support import get_physical_plan


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_counts_match_reference_without_python_udfs_or_shuffles(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "ab\n",
        "a\n",
        "\n",
        " \r\n",
        "\x0b",
        "\xa0",
        "#<",
        "😀 ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 12)], k=rng.randrange(60)))
        for _ in range(300)
    ]
    rows = (
        make_document_rows([*texts, "a " * 5, "a " * 6, "ab c d e f a bc d e f"])
        + make_edge_case_rows()
    )
    counts_df = compute_text_counts(documents(spark, rows).select("doc_id", "text"))
    expected = Counter((row[0], *reference_quality_counts(row[1])) for row in rows)
    assert (
        Counter(map(tuple, counts_df.select("doc_id", *COUNT_COLUMNS).collect()))
        == expected
    )
    assert "Python" not in get_physical_plan(
        counts_df
    ) and "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize(
    ("share", "degrees", "value"),
    [(0.5, 2, 1.3863), (0.975, 5, 12.8325), (0.999, 1, 10.8276)],
)
def test_chi_square_quantiles_match_tabulated_values(share, degrees, value):
    assert robust.chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-4)


def test_robust_estimates_resist_outlier_masking(spark, monkeypatch, as_if_large):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    inliers = rng.multivariate_normal([0, 0], true_covariance, 1400)
    groups = {
        1: np.vstack([inliers, rng.normal([3, -3], 0.8, (600, 2))]),
        2: 2 * inliers + 50,
    }
    rows = [
        (group, point) for group, points in groups.items() for point in points.tolist()
    ]
    points_df = create_small_dataframe(
        spark, rows, {"group": "long", "point": "array<double>"}
    )
    estimates_df = robust.fit_robust_estimates(points_df, [0.01, 0.01])

    estimates_by_group = {}
    for group, mean, ((a,), (b, c)) in estimates_df.collect():
        estimates_by_group[group] = np.array(mean), np.array(
            [[a, 0], [b, c]]
        ) @ np.array([[a, b], [0, c]])
    for group, true_mean, scale in ((1, 0, 1), (2, 50, 2)):
        np.testing.assert_allclose(
            estimates_by_group[group][0], true_mean, atol=0.1 * scale
        )
        np.testing.assert_allclose(
            estimates_by_group[group][1], true_covariance * scale**2, rtol=0.15
        )

    monkeypatch.setattr(robust, "MAX_BROADCAST_ESTIMATES", 0)
    for group, point, distance in robust.with_mahalanobis_distance(
        points_df, estimates_df, 2
    ).collect():
        mean, covariance = estimates_by_group[group]
        assert distance == pytest.approx(
            (point - mean) @ np.linalg.solve(covariance, point - mean)
        )


def test_filters_low_quality_text_unless_typical_for_its_source(spark):
    def make_table_text(seed):
        return " | ".join(split_words(generate_prose(seed, 120)))

    # Synthetic prose, deliberately corrupted for this test.
    low_quality_rows = [
        (500, make_table_text(0), "en", "web"),
        (501, generate_prose(1, 120).upper().replace(" ", "!! "), "en", "web"),
        (
            502,
            generate_prose(2, 120).replace(" ", "### "),
            "en",
            "a source with one document",
        ),
        (
            503,
            " ".join(f"{word} {word}" for word in split_words(generate_prose(3, 80))),
            "a language with one document",
            None,
        ),
        (504, f"{generate_prose(4, 30)}\n" * 5, "en", "web"),
        (505, "Too short.", "en", "web"),
    ]
    clean_rows = make_document_rows(
        [generate_prose(seed, 15 + 4 * seed) for seed in range(90)]
    )
    clean_rows += [
        (200 + seed, make_table_text(seed), "en", "tables") for seed in range(50)
    ]
    rows = clean_rows + low_quality_rows + make_edge_case_rows()
    docs_df = documents(spark, rows)
    filtered_df = QualityRules().filter(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = clean_rows + [
        row for row in make_edge_case_rows() if len(split_words(row[1])) >= 10
    ]
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(expected)


def test_rejects_short_low_quality_text_and_keeps_short_prose(spark):
    clean_texts = [generate_prose(seed, 200) for seed in range(150)] + [
        generate_prose(seed, 10 + seed % 10) for seed in range(150, 180)
    ]
    # Synthetic prose, deliberately corrupted for this test: eight words, with every second word repeated.
    low_quality_texts = [
        " ".join(np.repeat(split_words(generate_prose(seed, 8)), [1, 2] * 4))
        for seed in range(5)
    ]
    # Collapse consecutive duplicate words, which are rare in clean text.
    clean_texts = [
        " ".join(word for word, _ in itertools.groupby(text.split(" "))) + " over."
        for text in clean_texts
    ]
    verdicts = (
        QualityRules()
        .judge(documents(spark, make_document_rows(clean_texts + low_quality_texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [True] * len(clean_texts) + [False] * len(
        low_quality_texts
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()])
def test_falls_back_to_base_rules_without_peer_group(spark, rows):
    verdicts = (
        QualityRules()
        .judge(documents(spark, rows))
        .select("doc_id", "kept", "distance")
        .collect()
    )
    assert Counter(map(tuple, verdicts)) == Counter(
        (row[0], len(split_words(row[1])) >= 10, None) for row in rows
    )


def test_verdicts_match_held_out_labels(spark, usual_data):
    labels_df = spark.read.parquet(f"{usual_data}/labels.parquet")
    verdicts_pdf = (
        queries.quality_verdicts(spark, usual_data).join(labels_df, "doc_id").toPandas()
    )
    assert not verdicts_pdf.kept[verdicts_pdf.base_failed].any()
    retention_rate = (
        verdicts_pdf[~verdicts_pdf.base_failed].groupby("quality").kept.mean()
    )
    assert retention_rate[1] >= 0.99 and retention_rate[0] <= 0.1
