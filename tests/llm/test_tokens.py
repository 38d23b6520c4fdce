"""Tests for fragment-based tokenization, Re-Pair grammar compression and the token store."""

from __future__ import annotations

import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from couponcast.llm import queries, tokens
from couponcast.llm.grammar import MIN_PAIR_COUNT, Grammar
from couponcast.llm.tasks import iter_slices
from couponcast.llm.token_store import TokenStore
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_prose,
    reference_token_ids,
)

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x0b\x1c\x85\xa0 　.,'!@09aZsé日😀", "  ", "'ll", "word", "<|endoftext|>"]
)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 0)
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_str(tokens.read_tokenizer(None))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(tokens.read_tokenizer(None))


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(EDGE_CASE_FRAGMENTS, max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_to_lists(encoder, texts) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


def test_fragment_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 40)
    small_cache_encoder = tokens.Encoder(tokens.read_tokenizer(None))
    texts = [generate_prose(seed % 3, 60) for seed in range(6)]
    assert [
        encode_to_lists(small_cache_encoder, [text])[0] for text in texts
    ] == reference_token_ids(texts, 0)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = str(tokens.resolve_vocabulary_path(None, "word_bpe_49k.json"))
    texts = [generate_prose(1, 50), ""]
    assert encode_to_lists(
        tokens.Encoder(tokens.read_tokenizer(path)), texts
    ) == reference_token_ids(texts, 0, path)


def test_slices_are_bounded_without_splitting_texts():
    texts = pa.array(["aaaa", "bb", None, "c" * 20, "d", "e", "f", "g"])
    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_slices(texts, 6, 3)
    ] == [(0, 3), (3, 4), (4, 7), (7, 8)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    runs=st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 30)),
        max_size=12,
    ),
    base=st.sampled_from([0, 61_000, 65_535, 2**31 - 4]),
    start=st.integers(0, 200),
    length=st.integers(0, 200),
)
def test_grammar_round_trips_and_supports_random_access(runs, base, start, length):
    ids = np.array(
        [base + value for phrase, repeats in runs for value in phrase * repeats],
        np.uint32,
    )
    compressed = Grammar.compress(ids)
    grammar = Grammar.from_bytes(
        compressed.first_rule,
        compressed.rules.tobytes(),
        compressed.lengths.tobytes(),
        compressed.symbols.tobytes(),
    )
    assert grammar.decode().tolist() == ids.tolist()
    assert (
        grammar.extract(start, start + length).tolist()
        == ids[start : start + length].tolist()
    )


def test_most_frequent_pair_is_replaced_first_and_rules_nest():
    grammar = Grammar.compress(np.array([1, 2, 3] * 64 + [2, 3, 0] * 3, np.uint32))
    assert grammar.rules[0].tolist() == [2, 3]
    assert grammar.lengths.max() >= 24 and len(grammar.symbols) < 20


@pytest.mark.parametrize("copies", [5, 20])
def test_sparsely_repeated_passage_compresses_to_single_symbol(copies):
    rng = np.random.default_rng(0)
    passage = np.arange(100, 300)
    parts = [
        part
        for _ in range(copies)
        for part in (rng.integers(1000, 50_000, 5000), passage)
    ]
    ids = np.concatenate([*parts, [7] * 5]).astype(np.uint32)
    grammar = Grammar.compress(ids)
    symbols = grammar.symbols.tolist()
    assert max(Counter(zip(symbols, symbols[1:])).values()) < MIN_PAIR_COUNT
    assert grammar.lengths.max() == len(passage)
    assert grammar.decode().tolist() == ids.tolist()


def test_store_round_trips_all_documents_in_order(spark, tmp_path, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        make_document_rows([generate_prose(seed, 150) for seed in range(80)])[::-1]
        + make_edge_case_rows()
    )
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, rows), end_id=0, shard_tokens=1500)
    stored_rows = sorted(store.documents().collect(), key=lambda row: row.start)

    expected = zip(
        (row[0] for row in rows),
        map(tuple, reference_token_ids([row[1] for row in rows], 0)),
    )
    assert Counter((row.doc_id, tuple(row.ids)) for row in stored_rows) == Counter(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(len(row.ids) for row in stored_rows[:-1])]
    ).tolist()
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))
        for row in stored_rows
    )
    expected_in_range = [
        (row.doc_id, row.ids) for row in stored_rows if row.doc_id in range(17, 32)
    ]
    assert sorted(store.fetch(17, 31).collect()) == expected_in_range
    assert store.fetch(100, 200).collect() == []

    size_exprs = (
        "count(*)",
        "sum(length(rules) + length(lengths) + length(symbols)) / sum(2 * n_tokens)",
    )
    shard_count, compressed_size_ratio = store.shards().selectExpr(*size_exprs).first()
    assert shard_count > 10 and compressed_size_ratio < 0.7
    with pytest.raises(Exception, match="already exists"):
        store.write(documents(spark, rows), end_id=0)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents(spark, []), end_id=0)
    assert store.documents().collect() == []


def test_stored_corpus_token_counts_match_tokenizer(spark, small_data):
    docs = sorted(queries.DOCUMENTS.read(spark, small_data).collect())
    expected_counts = [
        len(ids) for ids in reference_token_ids([row.text for row in docs], 0)
    ]
    assert [
        row.n_tokens
        for row in sorted(queries.stored_tokens(spark, small_data).collect())
    ] == expected_counts
