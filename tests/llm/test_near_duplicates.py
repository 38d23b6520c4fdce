"""Tests for BagMinHash, connected components, and near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from couponcast.llm import overlap
from couponcast.llm.arrays import lengths_to_offsets, splitmix64
from couponcast.llm.bags import Bags
from couponcast.llm.graph import connected_components
from couponcast.llm.near_duplicates import cluster_near_duplicates
from couponcast.sources.tables import create_small_dataframe
from tests.llm import made_up
from tests.llm.made_up import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    make_document_rows,
    generate_prose,
    weighted_jaccard,
)


def signatures(multisets, size):
    hashes = splitmix64(
        np.array(
            [element for bag in multisets for element in bag.elements()], np.uint64
        )
    )
    return Bags.counting(
        hashes, lengths_to_offsets([bag.total() for bag in multisets])
    ).signatures(size)


def shingles(text):
    words = made_up.split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 1, 2: 1}),
        ({1: 5}, {1: 7}),
        ({1: 3, 2: 1000}, {1: 300, 2: 700}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        (dict.fromkeys(range(4000), 3), dict.fromkeys(range(4000), 11)),
        ({1: 9}, {2: 9}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    first_signature, second_signature = signatures(
        [Counter(first), Counter(second)], 8192
    )
    similarity = weighted_jaccard(Counter(first), Counter(second))
    assert abs(
        (first_signature == second_signature).mean() - similarity
    ) <= 4 * np.sqrt(similarity * (1 - similarity) / 8192)


def test_signatures_are_independent_of_batching():
    bags = [Counter({1: 1}), Counter(), Counter({1: 40, 2: 3}), Counter(range(3000))]
    assert signatures(bags, 128).tolist() == [
        signatures([bag], 128)[0].tolist() for bag in bags
    ]


def test_bags_preserve_shingle_multiset_similarity():
    texts = [
        "",
        " ",
        "a b",
        " a\tb ",
        "b a",
        "a b c d e " * 3,
        "a b c d e " * 9,
        "a b c d e f",
    ]
    hashed_sets = [
        Counter(bag)
        for bag in Bags.of_shingles(pa.array(texts), 5).as_sets().to_pylist()
    ]
    for text, hashed_set in zip(texts, hashed_sets):
        assert max(hashed_set.values()) == 1
        expected = [
            weighted_jaccard(shingles(text), shingles(other)) for other in texts
        ]
        assert [weighted_jaccard(hashed_set, bag) for bag in hashed_sets] == expected


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 130)),
        (77, 77),
        (500, 100),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, {"node": "long", "other": "long"})
    )
    assert sorted(components_df.collect()) == [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in [*range(101, 130), 500]),
    ]


@pytest.fixture(scope="module")
def rows():
    base = generate_prose("base", 140)
    passage = generate_prose("passage", 90)
    chain_words = generate_prose("tape", 300).split()
    unique_words = [f"w{index}" for index in range(105)]
    texts = [
        *(apply_random_edits(base, seed % 12, seed) for seed in range(90)),
        *(f"{passage} {generate_prose(seed, 2 + seed)}" for seed in range(40)),
        # Sliding windows form a chain in which only adjacent texts are near-duplicates.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 9)),
        # One pair exactly at the similarity threshold and one just below it.
        *(
            " ".join(f"{prefix}{word}" for word in unique_words[:size])
            for prefix, size in zip("xxyy", (84, 104, 84, 105))
        ),
        # The same shingles with different multiplicities.
        *("one two three four five six " * repeats for repeats in (10, 11, 30)),
        *[generate_prose("copied", 50)] * 60,
    ]
    return (
        make_document_rows(random.Random(1).sample(texts, len(texts)))
        + make_edge_case_rows()
    )


def test_clusters_match_brute_force(spark, rows, as_if_large, monkeypatch):
    pair_counts = []
    original_verified = overlap.verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(overlap, "verified", count_and_verify)
    monkeypatch.setattr("couponcast.llm.frames.MAX_BROADCAST_ROWS", 0)
    docs_df = documents(spark, rows)
    clusters_df = cluster_near_duplicates(docs_df).checkpoint()
    expected = made_up.brute_force_clusters(
        rows, [shingles(row[1]) for row in rows], 0.8
    )
    assert (
        Counter(map(tuple, clusters_df.select("doc_id", "class_id").collect()))
        == expected
    )
    assert sum(pair_counts) < 5 * len(rows)

    deduplicated_df = overlap.keep_one_per_cluster(docs_df, clusters_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    # Two unrelated texts share doc_id 9006, so it identifies two clusters.
    representative_ids = [*{class_id for _, class_id in expected}, 9006]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        representative_ids
    )


def test_clustering_handles_empty_input_and_rejects_zero_threshold(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        cluster_near_duplicates(documents(spark, []), threshold=0)
