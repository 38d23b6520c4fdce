"""Tests for minimum bin slack packing against brute force, and for the layout of packed sequences."""

from __future__ import annotations

import itertools
import math
import struct
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from couponcast.llm import packing, queries
from tests.llm.made_up import (
    documents,
    make_edge_case_rows,
    make_document_rows,
    generate_prose,
    reference_token_ids,
)


def validate_and_count_sequences(chunks, capacity):
    """Assert that each sequence is contiguous and within ``capacity``, then return the sequence count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(
    lengths=st.lists(st.integers(1, 30), max_size=9),
    capacity=st.integers(0, 60),
    prefer_long=st.booleans(),
)
def test_subset_sum_matches_brute_force(lengths, capacity, prefer_long):
    selected = packing.solve_subset_sum(Counter(lengths), capacity, prefer_long)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in itertools.combinations(lengths, size)
    )
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(deadline=None, database=None)
@given(histogram=st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_bin_plan_is_compact_and_assigns_each_chunk_once(histogram):
    plan = packing.plan_bins(histogram, 32)
    assigned_counts = Counter()
    for lengths, bin_count in plan:
        assert sum(lengths.elements()) <= 32
        assigned_counts.update(
            {length: count * bin_count for length, count in lengths.items()}
        )
    assert assigned_counts == histogram and len(plan) <= 32 * 7


def test_finds_exact_fit_missed_by_first_fit_decreasing():
    assert packing.plan_bins({4: 2, 3: 4}, 10) == [(Counter({4: 1, 3: 2}), 2)]


def test_edge_case_documents_are_chunked_and_packed_losslessly(spark):
    boundary_texts = [" a" * count for count in (62, 63, 64, 127, 128)]
    rows = (
        make_document_rows(
            [generate_prose(seed, seed) for seed in range(60)]
            + boundary_texts
            + ["same length"] * 50
        )
        + make_edge_case_rows()
    )
    packed_df = packing.pack_documents(documents(spark, rows), end_id=2, capacity=64)
    chunks = packed_df.collect()

    expected = Counter()
    for row, ids in zip(rows, reference_token_ids([row[1] for row in rows], 2)):
        chunk_bounds = itertools.pairwise(
            [0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)]
        )
        expected.update(
            (row[0], index, start, tuple(ids[start:end]))
            for index, (start, end) in enumerate(chunk_bounds)
        )
    assert (
        Counter((row.doc_id, row.piece, row.start, tuple(row.ids)) for row in chunks)
        == expected
    )
    assert all(
        row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *row.ids))
        for row in chunks
    )
    assert (
        validate_and_count_sequences(chunks, 64)
        <= math.ceil(sum(row.length for row in chunks) / 64) + 1
    )

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        for row in chunks
    )
    with pytest.raises(ValueError, match="length from 1 to 10"):
        packing.assign_chunks_to_sequences(packed_df, 10)


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack_documents(documents(spark, []), end_id=2).collect() == []


def test_corpus_packing_is_efficient_and_independent_of_partitioning(
    spark, usual_data, configure
):
    chunks = sorted(queries.packed_pieces(spark, usual_data).collect())
    assert (
        validate_and_count_sequences(chunks, 1024)
        <= 1.01 * sum(row.length for row in chunks) / 1024
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert sorted(queries.packed_pieces(spark, usual_data).collect()) == chunks
