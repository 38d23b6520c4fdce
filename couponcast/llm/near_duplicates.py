"""Near-duplicate detection by weighted Jaccard similarity of word shingles, using BagMinHash with LSH banding."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.llm import overlap
from couponcast.llm.arrays import splitmix64
from couponcast.llm.bags import Bags
from couponcast.llm.frames import broadcast_if_small, sanitize_text
from couponcast.llm.graph import connected_components, with_component
from couponcast.llm.tasks import map_slices
from couponcast.session import materialize


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 4,
) -> DataFrame:
    """Cluster ``docs`` (doc_id, text), returning doc_id, ``class_id``, ``kept`` and the text ``digest`` for each row.

    Two texts share an edge if the similarity of their shingle multisets is at least ``threshold``, and clusters are the
    connected components. ``class_id`` is the cluster's lowest doc_id, and that document is marked ``kept``. Every edge
    is verified on the full texts. An edge is missed only if no signature band matches, which has a probability below
    one in twenty million with the defaults.

    Words are not normalized. A text shorter than one shingle matches texts with the same words, so null, empty and
    blank texts form one cluster. Null ids sort last, and ties are broken by digest. Duplicate rows get identical
    results, other columns are ignored, and empty input gives empty output.
    """
    overlap.validate_threshold(threshold)

    def compute_lsh_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures = Bags.of_shingles(batch["text"], shingle_words).signatures(
            bands * band_size
        )
        buckets = functools.reduce(
            lambda acc, part: splitmix64(acc) ^ part, np.hsplit(signatures, band_size)
        )
        bucket_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * bands, buckets.ravel().view(np.int64)
        )
        return batch.drop_columns("text").append_column("buckets", bucket_lists)

    def compute_shingle_bags(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "bag", Bags.of_shingles(batch["text"], shingle_words).as_sets()
        )

    rows = docs.select(
        F.col("doc_id").cast("long"),
        overlap.text_digest().alias("digest"),
        sanitize_text().alias("text"),
    )
    hashed_docs = materialize(
        map_slices(
            rows, compute_lsh_buckets, "doc_id long, digest binary, buckets array<long>"
        )
    )
    unique_texts = overlap.deduplicate_texts(hashed_docs, {"buckets": F.col("buckets")})
    bucket_members = overlap.drop_singleton_buckets(
        unique_texts.select("node", F.explode("buckets").alias("bucket"))
    )

    # Shingles take more space than their text, so recompute them only for texts that share a bucket.
    candidates = materialize(
        unique_texts.join(bucket_members, "node", "semi").select("digest", "node")
    )
    candidate_texts = (
        rows.join(broadcast_if_small(candidates), "digest")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    bags = materialize(
        map_slices(candidate_texts, compute_shingle_bags, "node long, bag array<long>")
    )
    return overlap.assign_document_clusters(
        hashed_docs, unique_texts, _cluster_buckets(bucket_members, bags, threshold)
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row per cluster found by ``cluster_near_duplicates``, preserving all columns."""
    return overlap.keep_one_per_cluster(
        docs, cluster_near_duplicates(docs, threshold, shingle_words)
    )


def _cluster_buckets(
    bucket_members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return the connected components formed by all similarity edges between nodes that share a bucket."""
    star_edges = overlap.build_star_edges(bucket_members)
    components = connected_components(overlap.verified(star_edges, bags, threshold))
    # An edge can only be missing if a bucket's non-hub nodes ended up in different components.
    is_unresolved = (F.min("component") != F.max("component")).alias("open")
    bucket_status = (
        with_component(star_edges, components).groupBy("bucket").agg(is_unresolved)
    )
    unresolved_nodes = materialize(
        star_edges.join(materialize(bucket_status.where("open")), "bucket")
        .select("node")
        .distinct()
    )
    prefix_index = overlap.build_prefix_index(
        bags.join(broadcast_if_small(unresolved_nodes), "node"), threshold
    )
    return connected_components(
        components.union(
            overlap.find_remaining_edges(prefix_index, bags, components, threshold)
        )
    )
