"""Per-key selections and aggregations. Groups are reduced before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the entire first row per key by ascending ``order_by``, preserving nulls. Supports streaming DataFrames.

    ``count_as`` names an optional column with the row count per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    agg_df = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first"),
        *count_exprs,
    )
    return agg_df.select(*keys, "_first.*", *([count_as] if count_as else []))


def deduplicate_rows(
    df: DataFrame, keys: Sequence[str], row_id: str = "row_id"
) -> DataFrame:
    """Deduplicate on ``keys``, returning each group's lowest row ID and its row count as ``copies``."""
    deduplicated_df = df.groupBy(*keys).agg(
        F.min(row_id).alias(row_id), F.count("*").alias("copies")
    )
    return deduplicated_df.select(row_id, *keys, "copies")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1 in ``place``. Spark pushes the limit down to the map side."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def require_unique(df: DataFrame, keys: Sequence[str], name: str) -> None:
    """Raise ``ValueError`` if ``df`` contains duplicate keys."""
    duplicate = df.groupBy(*keys).count().where(F.col("count") > 1).first()
    if duplicate is not None:
        raise ValueError(f"{name} repeats a key: {duplicate.asDict()}")


def sample_skewness(value: Column) -> Column:
    """Return a bias-corrected sample skewness aggregate, null if there are fewer than three values or all are equal."""
    n = F.count(value).cast("double")
    return F.when(
        (n >= 3) & (F.min(value) < F.max(value)),
        F.skewness(value) * F.sqrt(n * (n - 1)) / (n - 2),
    )


def summarize_categories(
    df: DataFrame,
    key: str,
    outputs: Mapping[str, tuple[str, str]],
    count_as: str | None = None,
) -> DataFrame:
    """Compute each column's distinct count and mode per key, breaking ties by the lowest value.

    ``outputs`` maps each column to the names of those two results, and ``count_as`` adds the row count per key. Nulls
    are ignored. Values are counted in a separate shuffle, shared by all columns, because the built-in ``mode`` holds
    all values of a group in memory.
    """
    counts_df = df.groupingSets(
        [(key, column) for column in outputs], key, *outputs
    ).agg(F.count("*").alias("_rows"))
    agg_exprs = (
        [F.expr(f"sum(_rows) div {len(outputs)}").alias(count_as)] if count_as else []
    )
    for column, (distinct_name, mode_name) in outputs.items():
        sort_key = F.when(F.col(column).isNotNull(), F.struct(-F.col("_rows"), column))
        agg_exprs += [
            F.count(column).alias(distinct_name),
            F.min_by(column, sort_key).alias(mode_name),
        ]
    return counts_df.groupBy(key).agg(*agg_exprs)
