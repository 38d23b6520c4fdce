"""Weighted mixing of data sources with exact word budgets.

Each source's documents are ordered pseudo-randomly by hash. The mix includes as many full epochs of a source as fit its
budget, then samples documents in that order until their cumulative size reaches the remaining budget.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.llm import frames
from couponcast.operators.joins import join_on, lookup_join
from couponcast.operators.ordering import with_row_number
from couponcast.operators.skew import find_hot_keys
from couponcast.session import materialize
from couponcast.sources.tables import create_small_dataframe

# Adds a ``weight`` column to a DataFrame of (source, source_size) with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up each source in ``weights``. Unlisted sources are treated as weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_small_dataframe(
            sources.sparkSession,
            list(weights.items()),
            {"source": "string", "weight": "double"},
        )
        return join_on(sources, weights_df, ["source"], "left", null_safe=True)

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources, in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [F.isnull("source"), F.coalesce("source", F.lit(""))], "number"
        )
        return numbered.withColumn(
            "weight",
            F.get(F.lit(list(weights)), (F.col("number") % len(weights)).cast("int")),
        )

    return add_weights


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.size(frames.split_words(frames.sanitize_text())).cast("long")


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add or overwrite the columns ``size``, ``source_size``, ``target`` and ``taken`` in ``docs`` (doc_id, source).

    ``compute_source_targets`` allocates ``share`` of the total size across sources. ``taken`` is the amount sampled
    from a document over all epochs, and sums to each source's target rounded down. At most one document per source is
    truncated. ``size`` defaults to the word count of ``text``, and may be a token count instead.

    Null sources form their own group. Null or negative sizes count as 0 and are never sampled. Duplicate rows are
    separate documents, and empty input gives empty output. The same rows and ``seed`` give the same mix on any cluster.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    rows = frames.wrap_columns(
        docs, source=F.col("source"), doc_id=F.col("doc_id"), size=size
    )
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.withColumn("stretch", frames.hash_range_bucket(F.col("draw"), rows))
    bucket_totals = frames.compute_bucket_totals(rows, "source", F.col("size"))
    sources = materialize(
        bucket_totals.groupBy("source").agg(F.sum("total").alias("source_size"))
    )
    targets = compute_source_targets(weighting(sources), share, max_epochs)

    prefix_sums = frames.with_prefix_sum(
        rows, bucket_totals, "source", ["draw", "doc_id", "size"], F.col("size")
    )
    with_targets = lookup_join(
        prefix_sums, targets, find_hot_keys(docs, ["source"]), ["draw"], null_safe=True
    )
    budget = F.floor("target")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_amount = F.least(
        F.greatest(budget % epoch_size - F.col("before"), F.lit(0)), "size"
    )
    sampled_size = (
        F.call_function("div", budget, epoch_size) * F.col("size")
        + partial_epoch_amount
    )
    return frames.unwrap_columns(
        with_targets.withColumn("taken", sampled_size),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix`` by word count, returning one row per sampled copy of a document with the columns of ``docs``.

    The document that exhausts a source's budget is truncated after the last word that fits.
    """
    rows = frames.wrap_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count()
    )
    sampled = plan_mix(rows, weighting, F.col("size"), share, max_epochs, seed).where(
        F.col("taken") > 0
    )
    copies = sampled.withColumn(
        "left", F.explode(F.sequence("taken", F.lit(1), -F.col("size")))
    )
    text = frames.original_column("text")
    words_with_whitespace = F.split(
        text, f"(?<={frames.NON_WHITESPACE})(?={frames.WHITESPACE})"
    )
    text_prefix = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("left").cast("int")), ""
    )
    truncated = copies.withColumn(
        "text", F.when(F.col("left") < F.col("size"), text_prefix).otherwise(text)
    )
    return frames.unwrap_columns(truncated, "text")


def compute_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate ``share`` of the total size in proportion to ``weight``, returning (source, source_size, target).

    Targets are capped at ``max_epochs`` times the source size. The excess is redistributed to the other sources by
    weight, until no target exceeds its cap or all are capped. Null or negative weights count as 0.
    """
    sources = materialize(
        sources.select(
            "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    # Water-filling: ``scale`` is the target per unit of weight. Increase it until no further source reaches its cap.
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", "source_size", F.least(cap, weight * scale).alias("target")
            )
        scale = next_scale
