"""Clustering of texts into connected components by Jaccard similarity, without enumerating all pairs in a cluster.

Identical texts share one ``node``. A node's ``bag`` is a multiset encoded as a set, with a distinct hash for each
occurrence of an element, so the plain Jaccard similarity of two bags equals the weighted similarity of the multisets.

Candidate nodes are grouped into buckets. Comparing every member with one hub (``build_star_edges``) connects a group of
near duplicates in linear time. ``find_remaining_edges`` then finds all missing edges using the exact length, prefix and
positional filters of Xiao et al. (*Efficient similarity joins for near duplicate detection*, 2008).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.llm.frames import (
    broadcast_if_small,
    unwrap_columns,
    sanitize_text,
    wrap_columns,
)
from couponcast.llm.graph import with_component
from couponcast.operators.grouping import first_row_per_key
from couponcast.operators.joins import lookup_join
from couponcast.session import get_shuffle_partitions, materialize

# The filters lower the threshold by this tolerance, so that floating-point rounding can't drop a valid pair.
_SLACK = 1e-9


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of the sanitized text."""
    return F.unhex(F.md5(sanitize_text()))


def jaccard(first: Column, second: Column, threshold: float = 0.0) -> Column:
    """Return two bags' Jaccard similarity (1 if both are empty). Short-circuit to 0 if sizes rule out ``threshold``."""
    min_size = F.least(F.size(first), F.size(second))
    max_size = F.greatest(F.size(first), F.size(second))
    intersection_size = F.size(F.array_intersect(first, second))
    # Binding ``intersection_size`` to a lambda argument makes Spark evaluate it only once.
    similarity = F.transform(
        F.array(intersection_size), lambda count: count / (min_size + max_size - count)
    )[0]
    return (
        F.when(max_size == 0, 1.0)
        .when(min_size / max_size >= threshold, similarity)
        .otherwise(0.0)
    )


def deduplicate_texts(
    rows: DataFrame, extra_columns: Mapping[str, Column]
) -> DataFrame:
    """Materialize one row per ``digest``, with a new ``node`` id, the lowest doc_id and ``extra_columns``."""
    aggregations = (
        F.any_value(column).alias(name) for name, column in extra_columns.items()
    )
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *aggregations)
    return materialize(texts.withColumn("node", F.monotonically_increasing_id()))


def drop_singleton_buckets(bucket_members: DataFrame) -> DataFrame:
    """Materialize the (bucket, node) rows of buckets with multiple members, adding the bucket size as ``crowd``."""
    bucket_sizes = materialize(
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .where("crowd > 1")
    )
    return materialize(bucket_members.join(broadcast_if_small(bucket_sizes), "bucket"))


def build_star_edges(bucket_members: DataFrame) -> DataFrame:
    """Materialize an edge from each non-hub member in ``drop_singleton_buckets`` to its bucket's hub (``other``).

    The hub is the member with the largest total size over all its buckets. Among near duplicates, that node is the
    most similar to the others, and most of their buckets select it.
    """
    hub_scores = bucket_members.groupBy("node").agg(F.sum("crowd").alias("company"))
    hub = F.max_by("node", F.struct("company", "node")).alias("other")
    hubs = materialize(
        bucket_members.join(hub_scores, "node").groupBy("bucket").agg(hub)
    )
    return materialize(
        bucket_members.join(hubs, "bucket")
        .where("node != other")
        .select("bucket", "node", "other")
    )


def verified(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``pairs`` (node, other) whose ``bags`` (node, bag) meet the similarity ``threshold``."""
    pairs = (
        pairs.select("node", "other")
        .distinct()
        .join(bags.select("node", "bag"), "node")
    )
    pairs = pairs.join(bags.selectExpr("node AS other", "bag AS other_bag"), "other")
    return pairs.where(
        jaccard(F.col("bag"), F.col("other_bag"), threshold) >= threshold
    ).select("node", "other")


def build_prefix_index(bags: DataFrame, threshold: float) -> DataFrame:
    """Materialize the prefix filter index of ``bags``, with columns node, size, ``rest``, bucket and ``indexed``.

    With elements sorted by ascending frequency, two similar bags must share an element in their prefixes. A bucket is
    one prefix element within one length partition. Partitions are wide enough that a match of equal or smaller size
    falls in a bag's own partition or the one below, so each bag probes both and is ``indexed`` only in its own.
    ``rest`` is the length of the bag's suffix starting at the current element.
    """
    relaxed_threshold = threshold - _SLACK
    # Use a fixed partition count because adaptive query execution can't predict how many rows a bag explodes into.
    repartitioned = bags.select("node", "bag").repartition(
        get_shuffle_partitions(bags.sparkSession), "node"
    )
    elements = repartitioned.select(
        "node", F.size("bag").alias("size"), F.explode("bag").alias("element")
    )
    frequencies = materialize(elements.groupBy("element").count().where("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ].alias("shared")
    sorted_bags = (
        elements.join(broadcast_if_small(frequencies), "element")
        .groupBy("node", "size")
        .agg(rarest_first)
    )

    size, suffix_size = F.col("size"), F.col("rest")
    positions = sorted_bags.select(
        "node", "size", F.size("shared").alias("rest"), F.posexplode("shared")
    )
    prefixes = positions.withColumn("rest", suffix_size - F.col("pos")).where(
        suffix_size >= relaxed_threshold * size
    )
    prefixes = prefixes.withColumn("below", F.explode(F.lit([0, 1])))
    length_partition = F.floor(F.log(size) / -math.log(relaxed_threshold)) - F.col(
        "below"
    )
    is_indexed = (F.col("below") == 0) & _can_reach_threshold(
        suffix_size, size, size, threshold
    )
    bucket = F.xxhash64("col", length_partition)
    return materialize(
        prefixes.select(
            "node", "size", "rest", bucket.alias("bucket"), is_indexed.alias("indexed")
        )
    )


def find_remaining_edges(
    prefix_index: DataFrame, bags: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return all edges between nodes from ``build_prefix_index`` that are not yet connected in ``components``.

    Each node is first checked against the minimum bag size of every other component in its bucket, and is joined to
    that component's members only if a match is still possible. Nodes in the same component are never compared.
    """
    prefix_index = materialize(with_component(prefix_index, components))
    aliases = (
        "component AS target",
        "node AS other",
        "size AS other_size",
        "rest AS other_rest",
    )
    indexed_entries = prefix_index.where("indexed").selectExpr("bucket", *aliases)
    targets = materialize(
        indexed_entries.groupBy("bucket", "target").agg(
            F.min("other_size").alias("shortest")
        )
    )

    size, other_size, suffix_size, min_size = map(
        F.col, ("size", "other_size", "rest", "shortest")
    )
    is_cross_component = F.col("component") != F.col("target")
    probes = prefix_index.join(targets, "bucket").where(
        is_cross_component & (min_size <= size)
    )
    probes = probes.where(_can_reach_threshold(suffix_size, size, min_size, threshold))
    pairs = probes.join(indexed_entries, ["bucket", "target"]).where(
        "(other_size, other) < (size, node)"
    )
    pairs = pairs.where(
        _can_reach_threshold(F.least("rest", "other_rest"), size, other_size, threshold)
    )
    return verified(pairs, bags, threshold)


def assign_document_clusters(
    docs: DataFrame, texts: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign ``docs`` (doc_id, digest) a ``class_id`` by component, marking each cluster's first document ``kept``."""
    nodes = materialize(
        with_component(texts.select("node", "doc_id", "digest"), components)
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias(
        "first"
    )
    representatives = materialize(nodes.groupBy("component").agg(representative))
    digest_lookup = lookup_join(nodes, representatives, ["component"], ["node"]).select(
        "digest", "first"
    )
    clustered_docs = lookup_join(
        docs.select("doc_id", "digest"), digest_lookup, ["digest"], ["doc_id"]
    )
    kept_expr = "doc_id <=> first.doc_id AND digest = first.digest AS kept"
    return clustered_docs.selectExpr(
        "doc_id", "first.doc_id AS class_id", kept_expr, "digest"
    )


def keep_one_per_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``assign_document_clusters`` marks as kept, deduplicated by id and text."""
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    rows = wrap_columns(
        docs, key=F.struct("doc_id", text_digest().alias("digest")), others=tiebreaker
    )
    representative_keys = (
        clusters.where("kept")
        .select(F.struct("doc_id", "digest").alias("key"))
        .distinct()
    )
    return unwrap_columns(
        first_row_per_key(rows, ["key"], ["others"]).join(
            representative_keys, "key", "semi"
        )
    )


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` for an out-of-range threshold, which would match either every pair or none."""
    if not _SLACK < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )


def _can_reach_threshold(
    max_overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    """Check whether bags of the given sizes would reach ``threshold`` with ``max_overlap`` elements in common."""
    return max_overlap >= (threshold - _SLACK) * (size + other_size - max_overlap)
