"""Packing documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Chunks of equal length are interchangeable, so bin packing runs on the length histogram, which has at most ``capacity``
rows regardless of corpus size. Each chunk is then assigned a position from its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.llm.arrays import lengths_to_offsets, parent_indices
from couponcast.llm.frames import (
    hash_range_bucket,
    compute_bucket_totals,
    unwrap_columns,
    sanitize_text,
    with_prefix_sum,
    wrap_columns,
)
from couponcast.llm.tasks import map_slices
from couponcast.llm.tokens import (
    ENCODER_SLICE,
    crc32_checksums,
    encoder_for,
    read_tokenizer,
)
from couponcast.session import materialize
from couponcast.sources.tables import create_small_dataframe

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SLOT_COLUMNS = dict.fromkeys(
    ("length", "first_rank", "ranks", "per_bin", "first_bin", "first_offset"), "long"
)


class PackingPattern(NamedTuple):
    """The number of chunks of each length in one bin, and the number of bins that use this pattern."""

    lengths: Counter[int]
    bins: int


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and chunk ``docs`` (doc_id, text), then assign each chunk a ``sequence_id`` and an ``offset`` in it.

    See ``split_into_chunks`` for the other columns. If ``with_ids`` is false, only the layout is stored and shuffled.
    """
    return assign_chunks_to_sequences(
        materialize(
            split_into_chunks(docs, end_id, capacity, tokenizer_path, with_ids)
        ),
        capacity,
    )


def split_into_chunks(
    docs: DataFrame,
    end_id: int,
    capacity: int,
    tokenizer_path: str | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per chunk: doc_id, piece (0-based), start (token offset in the document), length, ids_crc32, ids.

    ``end_id`` is appended to each document's token ids, so a null or empty text gives one chunk of length 1. Only
    documents longer than ``capacity`` are split, and only their first chunk may be shorter than ``capacity``. Every row
    is a document, including duplicates and null ids. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_and_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_offsets = encoder_for(broadcast_tokenizer.value).encode(
            batch["text"], end_id
        )
        doc_chunk_offsets = lengths_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc_indices = parent_indices(doc_chunk_offsets)
        chunks_after = (
            doc_chunk_offsets[doc_indices + 1] - 1 - np.arange(len(doc_indices))
        )
        chunk_bounds = np.append(
            0, doc_offsets[doc_indices + 1] - capacity * chunks_after
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": (
                np.arange(len(doc_indices)) - doc_chunk_offsets[doc_indices]
            ).astype(np.int32),
            "start": chunk_bounds[:-1] - doc_offsets[doc_indices],
            "length": np.diff(chunk_bounds),
            "ids_crc32": crc32_checksums(token_ids, chunk_bounds),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                chunk_bounds, token_ids.astype(np.int32)
            )
        return pa.record_batch(columns)

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_slices(
        texts,
        tokenize_and_chunk,
        f"{_CHUNK_SCHEMA}, ids array<int>" if with_ids else _CHUNK_SCHEMA,
        **ENCODER_SLICE,
    )


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both 0-based and gapless, to materialized ``split_into_chunks`` output.

    Chunks of equal length are ordered by a content hash, so the assignment is deterministic across runs.
    """
    sort_hash = F.xxhash64("doc_id", "piece", "ids_crc32")
    rows = wrap_columns(
        chunks,
        length=F.col("length"),
        draw=sort_hash,
        stretch=hash_range_bucket(sort_hash, chunks),
    )
    bucket_totals = compute_bucket_totals(rows, "length", F.lit(1))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(bucket_totals.groupBy(valid_length).sum("total").collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}"
        )

    slots = create_small_dataframe(
        chunks.sparkSession,
        list(_allocate_slots(plan_bins(histogram, capacity))),
        _SLOT_COLUMNS,
    )
    rank = F.col("before") - F.col("first_rank")
    ranked_chunks = with_prefix_sum(rows, bucket_totals, "length", ["draw"], F.lit(1))
    assigned_chunks = ranked_chunks.join(F.broadcast(slots), "length").where(
        (rank >= 0) & (rank < F.col("ranks"))
    )
    position_columns = {
        "sequence_id": F.col("first_bin")
        + F.call_function("div", rank, F.col("per_bin")),
        "offset": F.col("first_offset") + rank % F.col("per_bin") * F.col("length"),
    }
    return unwrap_columns(
        assigned_chunks.withColumns(position_columns), *position_columns
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus each chunk's doc_id and offset for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    columns = (
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "flatten(pieces.ids) AS ids",
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr("sequence_id", *columns)
    )


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill bins one at a time with the longest remaining chunk plus the subset of chunks that minimizes slack.

    The best way to break ties between subsets with equal sums depends on the histogram, so this tries both tie-breaking
    rules of ``solve_subset_sum`` and returns the plan with fewer bins.
    """
    plans = (
        list(_fill_bins(histogram, capacity, prefer_long))
        for prefer_long in (True, False)
    )
    return min(plans, key=lambda plan: sum(pattern.bins for pattern in plan))


def solve_subset_sum(
    length_counts: Mapping[int, int], max_sum: int, prefer_long: bool = True
) -> Counter[int]:
    """Return the subset of chunks in ``length_counts`` with the largest total length not exceeding ``max_sum``.

    Ties go to the subset with the longest chunks if ``prefer_long``, otherwise to the one using fewest of the shortest.
    """
    # Bit ``s`` of ``reachable`` is set if some subset of the chunks seen so far sums to ``s``.
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length in sorted(length_counts, reverse=not prefer_long):
        for _ in range(min(length_counts[length], max_sum // length)):
            steps.append((length, reachable))
            reachable = (reachable | reachable << length) & sum_mask
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(steps):
        can_include = prev_reachable << length >> total & 1
        must_include = not prev_reachable >> total & 1
        if must_include or (can_include and prefer_long):
            selected[length] += 1
            total -= length
    return selected


def _fill_bins(
    histogram: Mapping[int, int], capacity: int, prefer_long: bool
) -> Iterator[PackingPattern]:
    """Yield packing patterns, applying each to as many bins as possible since it stays optimal while chunks remain.

    Each pattern leaves one of its lengths with fewer than ``capacity`` chunks and under half its previous count, so
    there are at most ``capacity * (log2(capacity) + 2)`` patterns.
    """
    remaining = Counter(histogram)
    while remaining:
        longest = Counter([max(remaining)])
        lengths = longest + solve_subset_sum(
            remaining - longest, capacity - max(longest), prefer_long
        )
        num_bins = min(remaining[length] // count for length, count in lengths.items())
        remaining -= Counter(
            {length: count * num_bins for length, count in lengths.items()}
        )
        yield PackingPattern(lengths, num_bins)


def _allocate_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_COLUMNS`` row per pattern and length, mapping a range of chunk ranks to bins and offsets."""
    next_rank, first_bin = Counter(), 0
    for lengths, num_bins in patterns:
        offset = 0
        for length, count in sorted(lengths.items(), reverse=True):
            yield length, next_rank[length], count * num_bins, count, first_bin, offset
            next_rank[length] += count * num_bins
            offset += count * length
        first_bin += num_bins
