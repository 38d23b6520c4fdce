"""Tests for URL parsing, rule matching, hostname segmentation and the classifier. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from couponcast.llm import queries
from couponcast.llm.urls import SEED_WORDS, UNKNOWN_LETTER_ODDS, UrlFilter, viterbi
from couponcast.sources.tables import text_columns
from tests.llm.made_up import documents

PAGE_COLUMNS = {"page_id": "bigint", **text_columns("url", "html")}
HTML = (
    "<script>var luckycasino;</script><p>"
    + "Lucky bonus spins garden tools city roads news daily " * 5
    + "</p>"
)

EXPECTED_URL_PARTS = {
    "https://A.Example.ORG/es/1?x#y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "https://casino.example.org/": ("casino.example.org", "/", "org/", "allow"),
    "https://example.org?next=/es/": ("example.org", "", None, "allow"),
    "://com/de/\nx://y": ("com", "/de/\nx://y", "com/de/", "block"),
    "http://Me@É.example.com:80/de/": ("me@É.example.com:80", "/de/", None, "allow"),
    "http://192.0.2.1#/de/": ("192.0.2.1", "", None, "allow"),
    f"http://{'city' * 2000}": ("city" * 2000, "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def splits(name):
    if not name:
        yield []
    for length in range(1, len(name) + 1):
        yield from ([name[:length], *rest] for rest in splits(name[length:]))


@settings(deadline=None, database=None)
@given(
    name=st.text("abc", max_size=9),
    counts=st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(1, 99)),
)
def test_viterbi_finds_maximum_likelihood_segmentation(name, counts):
    def likelihood(words):
        return math.prod(
            counts.get(word, UNKNOWN_LETTER_ODDS ** -len(word)) / 500 for word in words
        )

    segmentation = viterbi(name, counts, 500)
    assert "".join(segmentation) == name
    assert math.isclose(likelihood(segmentation), max(map(likelihood, splits(name))))


@pytest.fixture(scope="module")
def urls():
    benign_urls = [
        f"http://{host}.test/page/{n}"
        for host in ("gardentools", "cityroads", "daily-news")
        for n in range(30)
    ]
    spam_urls = [
        f"http://{host}.test/win/{n}"
        for host in ("luckycasino", "pokerbonus", "casinospins")
        for n in range(4)
    ]
    return [
        *benign_urls,
        *spam_urls,
        "http://luckybonusspins.test/win/1",
        "http://luckygarden.test/page/1",
        *EXPECTED_URL_PARTS,
        benign_urls[0],
    ]


@pytest.fixture(scope="module")
def judged(spark, urls):
    rows = [
        (index % 7 or None, url, HTML if index % 2 else None)
        for index, url in enumerate(urls)
    ]
    return (
        UrlFilter(queries.URL_RULES)
        .judge(documents(spark, rows, PAGE_COLUMNS))
        .collect()
    )


def test_parses_all_urls_and_applies_longest_matching_rule(judged, urls):
    assert Counter(row.page_id for row in judged) == Counter(
        index % 7 or None for index in range(len(urls))
    )
    assert Counter(
        row[1:5] for row in judged if not row.host.endswith(".test")
    ) == Counter(EXPECTED_URL_PARTS.values())


def test_compound_hostnames_are_segmented_and_classified(judged):
    results_by_host = {row.host: (row.host_words[:-1], row.verdict) for row in judged}
    assert results_by_host["luckycasino.test"] == (["lucky", "casino"], "block")
    assert results_by_host["luckybonusspins.test"] == (
        ["lucky", "bonus", "spins"],
        "block",
    )
    assert results_by_host["luckygarden.test"] == (["lucky", "garden"], "allow")
    assert results_by_host["cityroads.test"] == (["city", "roads"], "allow")


def test_scores_match_multinomial_naive_bayes(judged):
    token_sets = [
        {*row.host_words, *re.findall("[a-z]+", row.path.lower())} for row in judged
    ]
    labels = [bool(SEED_WORDS & set(row.host_words)) for row in judged]
    counts_by_class = {
        class_label: Counter(
            w
            for tokens, label in zip(token_sets, labels)
            if label == class_label
            for w in tokens
        )
        for class_label in (0, 1)
    }
    corpus_counts = counts_by_class[0] + counts_by_class[1]

    def log_joint(words, class_label):
        pseudocount = counts_by_class[class_label].total() / corpus_counts.total()
        total = counts_by_class[class_label].total() + pseudocount * len(corpus_counts)
        return math.log(labels.count(class_label)) + sum(
            math.log((counts_by_class[class_label][word] + pseudocount) / total)
            for word in words
        )

    assert [row.log_odds for row in judged] == pytest.approx(
        [log_joint(tokens, 1) - log_joint(tokens, 0) for tokens in token_sets]
    )


def test_explicit_labels_override_seed_words(spark):
    rows = [
        (page_id, f"http://{host}.test/", None)
        for page_id, host in enumerate(["casino", "garden"] * 5)
    ]
    verdicts_df = UrlFilter().judge(
        documents(spark, rows, PAGE_COLUMNS), F.col("url").contains("garden")
    )
    assert set(verdicts_df.select("host", "verdict").collect()) == {
        ("casino.test", "allow"),
        ("garden.test", "block"),
    }


def test_empty_input_returns_no_verdicts(spark):
    assert UrlFilter().judge(documents(spark, [], PAGE_COLUMNS)).collect() == []


def test_blocks_only_spam_hosts_when_no_rule_matches(spark, usual_data):
    for row in queries.url_verdicts(spark, usual_data).where("rule IS NULL").collect():
        has_seed_word = bool(SEED_WORDS & set(row.host_words.split()))
        assert (
            (row.verdict == "block") == has_seed_word == (row.block_probability > 0.5)
        )
