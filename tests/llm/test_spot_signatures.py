"""Tests for SpotSigs against a pure-Python reference implementation."""

from __future__ import annotations

import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from couponcast.llm import queries
from couponcast.llm.overlap import jaccard
from couponcast.llm.spot_signatures import (
    ANCHORS,
    MAX_WORDS_PER_SPOT,
    MIN_SPOTS,
    STOP_WORDS,
    SpotSigs,
)
from couponcast.sources.tables import create_small_dataframe, text_columns
from tests.llm import made_up
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_document_rows,
    generate_prose,
    weighted_jaccard,
)

WORDS = st.sampled_from(
    ["The", "the", "is", "of", "à", "cat", "Cat,", "(dog)", "sun", "|", "--", "\n"]
)


def reference_spot_signatures(text):
    raw_words = made_up.split_words(text)
    normalized_words = [word.lower().strip(string.punctuation) for word in raw_words]
    anchor_signatures = Counter()
    fallback_signatures = Counter()
    next_content_words = []
    for raw_word, word in zip(reversed(raw_words), reversed(normalized_words)):
        chain = next_content_words[1::2]
        fallback_signatures[(word or raw_word, *chain)] += 1
        if word in ANCHORS and chain:
            anchor_signatures[(word, *chain)] += 1
        if word and word not in ANCHORS and word not in STOP_WORDS:
            next_content_words = [word, *next_content_words[:5]]
    return (
        anchor_signatures
        if anchor_signatures.total()
        >= max(MIN_SPOTS, len(raw_words) / MAX_WORDS_PER_SPOT)
        else fallback_signatures
    )


def signature_similarity(first, second):
    return weighted_jaccard(
        *map(Counter, SpotSigs().bags(pa.array([first, second])).as_sets().to_pylist())
    )


def make_word_listing(prefix, size):
    return " ".join(f"{prefix}{index}" for index in range(size))


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.lists(WORDS, max_size=14).map(" ".join), min_size=1, max_size=5)
)
def test_signature_overlap_matches_reference(texts):
    hashed_sets = [
        Counter(bag) for bag in SpotSigs().bags(pa.array(texts)).as_sets().to_pylist()
    ]
    reference_bags = [reference_spot_signatures(text) for text in texts]
    assert [(a & b).total() for a in hashed_sets for b in hashed_sets] == [
        (a & b).total() for a in reference_bags for b in reference_bags
    ]


def test_similarity_reflects_content_and_ignores_boilerplate(spark):
    article = generate_prose("article", 400)
    other_article = generate_prose("other", 400)
    pairs = [
        (article, f"Home | News | Sport | Login\n{article.upper()}"),
        (article, article[: len(article) // 2] + other_article[: len(article) // 2]),
        (article, other_article),
        ("red green blue", "cyan magenta yellow"),
        (None, " "),
        (None, article),
        (article, f"{article} {other_article}"),
    ]
    pairs_df = create_small_dataframe(spark, pairs, text_columns("a", "b"))
    fingerprints_df = pairs_df.withColumns(
        {name: SpotSigs().fingerprint(name) for name in pairs_df.columns}
    )
    scores, pruned_scores = zip(
        *fingerprints_df.select(
            *(jaccard(F.col("a"), F.col("b"), threshold) for threshold in (0, 0.8))
        ).collect()
    )
    assert scores == pytest.approx(
        [
            weighted_jaccard(reference_spot_signatures(a), reference_spot_signatures(b))
            for a, b in pairs
        ]
    )
    assert scores == pytest.approx([1, 1 / 3, 0, 0, 1, 0, 1 / 2], abs=0.08)
    assert pruned_scores == (*scores[:-1], 0)


@pytest.mark.parametrize(("size", "footers"), [(20, 1), (1500, 1), (1500, 10)])
def test_footer_anchors_do_not_dominate_similarity(size, footers):
    footer = "\nThe small print is found further down" * footers
    text = make_word_listing("red", size)
    half_replaced = (
        f"{make_word_listing('red', size // 2)} {make_word_listing('blue', size // 2)}"
    )
    assert (
        signature_similarity(text + footer, make_word_listing("blue", size) + footer)
        < 0.2
    )
    assert 0.2 < signature_similarity(text + footer, half_replaced + footer) < 0.4


def test_anchor_without_chain_produces_no_signature():
    assert signature_similarity("Red green blue, the.", "The cyan.") < 0.3
    article = f"{generate_prose('article', 200)} {make_word_listing('end', 6)}"
    assert signature_similarity(article, f"{article} the") == 1


def test_copy_missing_one_anchor_stays_in_same_cluster(spark):
    texts = [
        " ".join(
            f"the {make_word_listing(f'w{count}x{part}x', 9)}" for part in range(count)
        )
        for count in range(1, 21)
    ]
    rows = make_document_rows(texts + [text.removeprefix("the ") for text in texts])
    assignments = (
        SpotSigs()
        .classes(documents(spark, rows))
        .select("doc_id", "class_id")
        .collect()
    )
    assert dict(assignments) == {doc_id: doc_id % 20 for doc_id in range(40)}


def test_clusters_match_brute_force(spark):
    base = generate_prose("base", 200)
    texts = [apply_random_edits(base, seed % 16, seed) for seed in range(60)]
    texts += [
        " ".join(generate_prose("growing", 500).split()[:size])
        for size in (40, 55, 80, 150, 190, 240, 500)
    ]
    rows = make_document_rows(texts) + make_edge_case_rows()
    assignments = (
        SpotSigs()
        .classes(documents(spark, rows), 0.7)
        .select("doc_id", "class_id")
        .collect()
    )
    assert Counter(map(tuple, assignments)) == made_up.brute_force_clusters(
        rows, [reference_spot_signatures(row[1]) for row in rows], 0.7
    )


def test_corpus_query_clusters_only_near_duplicates(spark, tmp_path):
    originals = [generate_prose(seed, 120) for seed in range(60)]
    near_duplicates = [
        apply_random_edits(text, 3, seed) for seed, text in enumerate(originals[:40])
    ]
    docs_df = documents(spark, make_document_rows(originals + near_duplicates)).select(
        *made_up.COLUMNS
    )
    docs_df.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assignments = queries.same_prose_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, assignments)) == [
        (doc_id, doc_id % 60, doc_id < 60) for doc_id in range(100)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert SpotSigs().classes(documents(spark, [])).collect() == []
