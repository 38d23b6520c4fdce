"""Large-star/small-star connected components (Kiveris et al., *Connected components in MapReduce*, 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.session import materialize, materialize_with_metrics


def connected_components(input_edges_df: DataFrame) -> DataFrame:
    """Given edges (node, other), return an edge from each non-root node to its component's root, the minimum node.

    Each step computes minima, which are partially aggregated before the shuffle, and joins them back to the edges,
    where adaptive query execution handles skew from high-degree nodes. Each step is materialized, and convergence
    usually takes O(log n) steps.
    """
    edges_df = input_edges_df.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    while True:
        edges_df = materialize(edges_df.distinct())
        symmetric_df = edges_df.union(edges_df.select("other", "node"))
        node_stats_df = symmetric_df.groupBy("node").agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
        # Converged once every component is a star: each node with a smaller neighbour has degree 1.
        non_root_df, metrics = materialize_with_metrics(
            node_stats_df.where("lowest < node"), inner=F.count_if(F.col("degree") > 1)
        )
        if not metrics["inner"]:
            return edges_df

        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star_df = edges_df.join(
            non_root_df.selectExpr("node AS other", "lowest"), "other", "left"
        )
        edges_df = materialize(
            large_star_df.selectExpr(
                "node", "coalesce(lowest, other) AS other"
            ).distinct()
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbour_df = materialize(
            edges_df.groupBy("node").agg(F.min("other").alias("lowest"))
        )
        small_star_df = (
            edges_df.join(min_neighbour_df, "node")
            .where("other != lowest")
            .select("other", "lowest")
        )
        edges_df = min_neighbour_df.union(small_star_df).toDF("node", "other")


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add the ``component`` ID for each row's ``node``. Root and isolated nodes use their own ID."""
    joined_df = df.join(
        components_df.selectExpr("node", "other AS component"), "node", "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", "node"))
