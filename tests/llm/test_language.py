"""Tests for language identification: the forward algorithm against exhaustive segmentation, and holdout accuracy."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from couponcast.llm import language, queries
from couponcast.llm.language import LanguageModel, read_vocabulary
from couponcast.llm.lattice import MIN_PROBABILITY, Lattice, Vocabulary
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_prose,
)

# Two synthetic languages that share the same letters but use different syllables.
SYLLABLES = {"north": ["st", "an", "er", "ing"], "south": ["ts", "na", "re", "gni"]}


def iter_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word[len(piece) :], pieces)
            )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_likelihoods_and_expected_counts_match_brute_force():
    small_vocab = Vocabulary([b"ab", b"abab", b"ba", b"bab", "é".encode(), b"abc"])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(small_vocab.pieces)))
    words = ["ababab", "b", "éabé", "babcab"]
    frequencies = np.array([3, 1, 2, 5])
    lattice = Lattice(small_vocab, pa.array(words))
    likelihoods = []
    counts = np.zeros(len(small_vocab.pieces))
    for word, frequency in zip(words, frequencies):
        segmentations = list(iter_segmentations(word.encode(), small_vocab.pieces))
        likelihoods.append(
            sum(probabilities[piece_ids].prod() for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                counts,
                piece_ids,
                frequency * probabilities[piece_ids].prod() / likelihoods[-1],
            )
    np.testing.assert_allclose(
        lattice.log_likelihoods(probabilities), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(probabilities, frequencies), counts
    )


@pytest.mark.parametrize("probability", [MIN_PROBABILITY, 0.999])
def test_very_long_word_does_not_underflow_or_overflow(probability):
    (log_likelihood,) = Lattice(
        Vocabulary([]), pa.array(["x" * 100_001])
    ).log_likelihoods(np.full(256, probability))
    assert log_likelihood == pytest.approx(100_001 * math.log(probability))


def test_classifies_unseen_and_edge_case_documents_using_full_text(spark, vocabulary):
    training = [
        (0, generate_prose(seed, 60, syllables), lang, None)
        for lang, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    model = LanguageModel.fit(
        documents(spark, [*training, (1, None, "mute", ""), (2, "words", None, "")]),
        vocabulary,
    )
    assert model.languages == ("north", "south")
    np.testing.assert_allclose(model.probabilities.sum(axis=1), 1, rtol=1e-4)

    mixed_language_text = f"{generate_prose(0, 2000, SYLLABLES['north'])} {generate_prose(0, 4000, SYLLABLES['south'])}"
    expected = {
        generate_prose(("unseen", lang), 8, syllables): lang
        for lang, syllables in SYLLABLES.items()
    }
    expected |= {
        mixed_language_text: "south",
        None: "und",
        "": "und",
        " \t\n\r ": "und",
        "12 + 3 = 😀": "und",
    }
    rows = [(3, text, "misleading", None) for text in expected] + make_edge_case_rows()
    predicted = model.predict(
        documents(spark, rows).withColumn("score", F.lit("old"))
    ).collect()
    assert Counter(row[:4] for row in predicted) == Counter(rows)
    for row in predicted:
        assert row.lang_pred in (
            [expected[row.text]] if row.text in expected else model.languages
        )
        assert row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        assert all(row[name] == name for name in COLLIDING_COLUMN_NAMES)


def test_predicts_undetermined_without_training_labels(spark, vocabulary):
    model = LanguageModel.fit(documents(spark, []), vocabulary, iterations=1)
    assert {
        row.lang_pred
        for row in model.predict(documents(spark, make_edge_case_rows())).collect()
    } == {"und"}
    assert model.predict(documents(spark, [])).collect() == []


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(
    spark, vocabulary, monkeypatch
):
    same_text_docs = documents(
        spark, [(1, "same words", "b", None), (2, "same words", "a", None)]
    )
    model = LanguageModel.fit(same_text_docs, vocabulary, iterations=1)
    assert model.classify(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        LanguageModel.fit(same_text_docs, vocabulary)


def test_holdout_accuracy_meets_threshold(spark, usual_data):
    docs = queries.DOCUMENTS.read(spark, usual_data).select("doc_id", "lang")
    holdout = (
        queries.predicted_languages(spark, usual_data)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(holdout) == pytest.approx(docs.count() / 4, rel=0.2)
    assert (holdout.lang_pred == holdout.lang).mean() >= 0.98
