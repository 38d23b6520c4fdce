"""Tests for validated PII spans against reference regexes, and context-based detection. All PII is synthetic."""

from __future__ import annotations

import hashlib
import itertools
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from couponcast.llm import identifiers, queries
from couponcast.llm.personal_data import find_personal_data
from couponcast.sources.tables import create_small_dataframe, text_columns
from tests.llm.made_up import documents, make_edge_case_rows, make_document_rows

PII_FRAGMENTS = st.sampled_from(
    [
        *"a@._+-( )1é",
        "b.c",
        "@d.e",
        "0255.",
        "256.",
        "1.2.",
        "4111 1111 ",
        "1111-1111",
        "+1555",
    ]
)


def passes_luhn(digits):
    return (
        sum(
            int(d)
            for position, digit in enumerate(digits[::-1])
            for d in str(int(digit) << position % 2)
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=1000, deadline=None, database=None)
@given(text=st.lists(PII_FRAGMENTS, max_size=16).map("".join))
def test_validated_spans_match_reference_regexes(text):
    mentions = identifiers.extract_mentions(text)
    assert [
        mention[:3] for mention in mentions if mention.proven
    ] == reference_pii_spans(text)
    assert all(
        mention.value == text[mention.start : mention.end] != "" for mention in mentions
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1 ",
        "1.",
        "a@",
        "+1",
        "(",
        "a@b.c ",
        "=",
        "=a",
        ": ",
        "token=",
        "4111 ",
    ],
)
def test_extraction_takes_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    identifiers.extract_mentions(f"{unit * (200_000 // len(unit))} 7")
    assert time.process_time() - start_time < 5


def test_context_patterns_do_not_leak_adjacent_identifiers():
    _, phone = identifiers.extract_mentions(
        "Write to jane.doe@example.org or dial +1 555 010 0001 today"
    )
    assert phone.patterns == [
        "<number> today",
        "dial <number>",
        "dial <number> today",
        "or dial <number>",
    ]


@pytest.mark.parametrize(
    "card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]
)
@pytest.mark.parametrize(
    "phone", ["+1 (555) 010-0001", "+1 555 010 0001", "+15550100001"]
)
def test_detects_all_adjacent_identifiers(card, phone):
    values = [
        ("card", card),
        ("phone", phone),
        ("ip", "192.0.2.7"),
        ("email", "7@example.org"),
    ]
    for adjacent_values in itertools.product(values, repeat=3):
        text = " ".join(value for _, value in adjacent_values)
        mentions = [
            mention for mention in identifiers.extract_mentions(text) if mention.kind
        ]
        covered_offsets = {
            offset
            for mention in mentions
            for offset in range(mention.start, mention.end)
        }
        assert covered_offsets >= {
            digit.start() for digit in re.finditer("[0-9]", text)
        }, text
        assert [
            mention[:3] for mention in mentions if mention.proven
        ] == reference_pii_spans(text)


def test_redacts_adjacent_identifiers_and_preserves_non_pii_numbers(spark):
    years = " ".join(map(str, range(1900, 2100)))
    expected_redactions = {
        "Pay 4111111111111111 4111111111111111 now": "Pay [CARD] [CARD] now",
        "Seen +1 (555) 010-0001 192.0.2.177": "Seen [PHONE] [IP]",
        "Dial +1 555 010 0002 4111111111111112": "Dial [PHONE] 4111111111111112",
        "Ratios 0.5555555555554444 1234567": "Ratios 0.5555555555554444 1234567",
        years: years,
    }
    findings = find_personal_data(
        documents(spark, make_document_rows(list(expected_redactions)))
    )
    assert [
        row.text for row in findings.redacted().orderBy("doc_id").collect()
    ] == list(expected_redactions.values())
    assert [
        span.kind
        for row in findings.spans().collect()
        for span in row.spans
        if span.proven
    ] == ["ip"]


def make_fake_key(number):
    """Return a synthetic test key that is not a real credential."""
    return f"madeUpKey{number}forTestsOnly"


@pytest.mark.parametrize(
    ("template", "is_secret"),
    [
        ('token = "{}"', True),
        ("export CLOUD_API_KEY={}", True),
        ("{{'db-password': '{}'}}", True),
        ("Access key:\t{}.", True),
        ("checksum = {}", False),
        ("the token {} expired", False),
        ("token\n= {}", False),
        ("password: see-the-page-about-passwords 1", False),
        ("token = 42", False),
    ],
)
def test_only_keys_assigned_to_credential_names_are_seeds(template, is_secret):
    mentions = identifiers.extract_mentions(template.format(make_fake_key(1)))
    assert [mention.value for mention in mentions if mention.kind] == [
        make_fake_key(1)
    ] * is_secret


def test_secret_assignments_bootstrap_new_context_patterns(spark):
    # The last key contains a fake card number; the whole key must be redacted, not just that substring.
    expected_redactions = {
        **{f"token={make_fake_key(number)}": "token=[SECRET]" for number in range(8)},
        **{
            f"Send Bearer {make_fake_key(number)} along": "Send Bearer [SECRET] along"
            for number in range(10)
        },
        f"Fixed in commit {make_fake_key(10)}": f"Fixed in commit {make_fake_key(10)}",
        "secret: madeUp4111111111111111forTests": "secret: [SECRET]",
    }
    rows = make_document_rows(list(expected_redactions))
    redacted_df = find_personal_data(documents(spark, rows)).redacted()
    assert sorted(row[:2] for row in redacted_df.collect()) == [
        (doc_id, expected_redactions[text]) for doc_id, text, *_ in rows
    ]


@pytest.fixture(scope="module")
def texts():
    """Map texts to their redacted form. The ``fax`` pattern is only learned from numbers found via ``call me on``."""
    seed_numbers = [f"+1 555 010 00{number}" for number in range(10, 50)]
    local_numbers = [f"555-010-00{number}" for number in range(50, 58)]
    return {
        **{
            f"Please call me on {number} today": "Please call me on [PHONE] today"
            for number in seed_numbers + local_numbers
        },
        **{f"Our fax: {number}.": "Our fax: [PHONE]." for number in local_numbers},
        "Our fax: (020) 7946 0001.": "Our fax: [PHONE].",
        "😀 Scribbled in a margin, 555-010-0050": "😀 Scribbled in a margin, [PHONE]",
        "From 192.0.2.1@example.org, 4111 1111 1111 1111 at 192.0.2.7": "From [IP], [CARD] at [IP]",
        "Please call me on 3 May 2024": "Please call me on 3 May 2024",
        "The town has 1234567 people and runs 999.1.1.1": "The town has 1234567 people and runs 999.1.1.1",
        **{
            f"Member no. AB{number}XY joined": "Member no. [MEMBER] joined"
            for number in range(100_000, 100_010)
        },
    }


def test_context_patterns_iteratively_discover_unseen_identifiers(
    spark, texts, as_if_large
):
    member_seeds = [("member", f"AB{number}XY") for number in range(100_000, 100_008)]
    seeds_df = create_small_dataframe(
        spark,
        [*member_seeds, (None, "1234567"), ("member", None)],
        text_columns("kind", "value"),
    )
    rows = (
        make_document_rows(list(texts))
        + make_document_rows(list(texts)[::-1])
        + make_edge_case_rows()
        + [(None, min(texts), None, None)] * 2
    )
    docs_df = documents(spark, rows)
    findings = find_personal_data(docs_df, seeds_df)
    redacted_df = findings.redacted()
    assert redacted_df.dtypes == docs_df.dtypes
    expected = Counter((doc_id, texts.get(text, text)) for doc_id, text, *_ in rows)
    assert Counter(row[:2] for row in redacted_df.collect()) == expected
    kind_by_pattern = {row.pattern: row.kind for row in findings.patterns.collect()}
    assert (
        kind_by_pattern["call me on <number>"],
        kind_by_pattern["fax : <number>"],
    ) == ("phone", "phone")


def test_seeds_of_any_format_match_and_generalize_to_similar_values(spark):
    seed_rows = [("member", f"AB{number}") for number in range(120, 128)]
    seed_rows += [
        ("name", "Jane Doe"),
        ("name", "山田"),
        ("pin", "4711"),
        ("password", "open!sesame"),
    ]
    expected_redactions = {
        **{
            f"Member no. AB{number} joined": "Member no. [MEMBER] joined"
            for number in range(120, 128)
        },
        "Member no. CD456 joined": "Member no. [MEMBER] joined",
        "See files/AB123/20240101 or AB1234 in room EF789": "See files/[MEMBER]/20240101 or AB1234 in room EF789",
        "Dear Jane Doe, say open!sesame at Palm Bay": "Dear [NAME], say [PASSWORD] at Palm Bay",
        "山田様の番号はAB123です": "[NAME]様の番号は[MEMBER]です",
        "Typed 4711 in 2024": "Typed [PIN] in 2024",
        **{
            f"Dial +1 555 010 00{number} now": "Dial [PHONE] now"
            for number in range(10, 20)
        },
        "Dial 2024 now": "Dial 2024 now",
    }
    seeds_df = create_small_dataframe(spark, seed_rows, text_columns("kind", "value"))
    redacted_df = find_personal_data(
        documents(spark, make_document_rows(list(expected_redactions))), seeds_df
    ).redacted()
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        expected_redactions.values()
    )


def test_rejects_blank_seed(spark):
    with pytest.raises(ValueError, match="blank"):
        find_personal_data(
            documents(spark, []),
            create_small_dataframe(
                spark, [("name", " ")], text_columns("kind", "value")
            ),
        )


def test_single_iteration_does_not_learn_second_pattern(spark, texts):
    spans_df = find_personal_data(
        documents(spark, make_document_rows(list(texts))), max_steps=1
    ).spans()
    spans_by_text = {row.text: row.spans for row in spans_df.collect()}
    assert spans_by_text["Our fax: (020) 7946 0001."] == []
    assert spans_by_text["Our fax: 555-010-0050."] == [(9, 21, "phone", False)]


def test_empty_input_returns_no_findings(spark):
    assert find_personal_data(documents(spark, [])).redacted().collect() == []


def test_corpus_report_lists_all_validated_spans(spark, usual_data):
    text_by_id = dict(
        queries.DOCUMENTS.read(spark, usual_data).select("doc_id", "text").collect()
    )
    report = queries.personal_data_spans(spark, usual_data).collect()
    assert sorted(row.doc_id for row in report) == sorted(text_by_id)
    for row in report:
        spans = reference_pii_spans(text_by_id[row.doc_id])
        expected_entries = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_entries).encode()).hexdigest()
        )
        secret_matches = re.finditer(
            'token = "([0-9a-f]{40})"', text_by_id[row.doc_id] or ""
        )
        expected_entries += [
            "secret:{}:{}".format(*match.span(1)) for match in secret_matches
        ]
        assert set(expected_entries) <= set(row.spans.split(","))
        assert +Counter(
            {kind: row[f"n_{kind}"] for kind in identifiers.PII_KINDS}
        ) == Counter(span[0] for span in spans)
