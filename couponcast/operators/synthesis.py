"""Automated features for related tables, based on Kanter and Veeramachaneni, "Deep Feature Synthesis" (2015).

Three primitives are stacked: extracting date parts, aggregating child features to a parent, and joining parent
features to a child. Each relationship traversed costs one group-by or one join, regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from couponcast.operators.grouping import summarize_categories, sample_skewness
from couponcast.operators.joins import lookup_join
from couponcast.operators.skew import find_hot_keys
from couponcast.session import checkpointed

DATE_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "weekday": F.weekday,
}
NUMERIC_AGGREGATES = {
    "sum": F.sum,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "skew": sample_skewness,
}


class Entity(NamedTuple):
    """A table with a unique, non-null primary ``key``. Column types determine which features are generated."""

    name: str
    key: str
    rows: DataFrame


class Link(NamedTuple):
    """A relationship in which the child's ``foreign_key`` references the parent's primary key."""

    parent: str
    child: str
    foreign_key: str


@dataclass(frozen=True)
class Feature:
    """An output column, its formula and its depth (the number of relationships traversed)."""

    name: str
    formula: str
    is_numeric: bool
    depth: int = 0

    def derived(self, operation: str) -> Feature:
        """Return a categorical feature derived from this one by a row-level transform."""
        return Feature(
            f"{operation}__{self.name}",
            f"{operation}({self.formula})",
            False,
            self.depth,
        )

    def inherited(self, parent: str) -> Feature:
        """Return this parent feature as a direct feature of a child entity."""
        return Feature(
            f"{parent}__{self.name}",
            f"{parent}.{self.formula}",
            self.is_numeric,
            self.depth + 1,
        )

    def aggregated(
        self, operation: str, child: str, is_numeric: bool = True
    ) -> Feature:
        """Return a feature that aggregates this one over each parent's child rows."""
        name = f"{operation}__{child}__{self.name}"
        formula = f"{operation}({child}.{self.formula})"
        return Feature(name, formula, is_numeric, self.depth + 1)


class FeatureMatrix(NamedTuple):
    """An entity's rows, with one column for each of ``features``."""

    rows: DataFrame
    features: Sequence[Feature]


class EntityGraph:
    """A set of entities and the foreign key relationships between them."""

    def __init__(self, entities: Iterable[Entity], links: Iterable[Link]) -> None:
        self.entities = {entity.name: entity for entity in entities}
        self.links = list(links)
        for link in self.links:
            if link.parent not in self.entities or link.child not in self.entities:
                raise ValueError(f"{link} names an entity that is not declared")
            if link.foreign_key not in self.entities[link.child].rows.columns:
                raise ValueError(f"{link.child} has no column {link.foreign_key}")

    def synthesize(self, target: str, max_depth: int = 2) -> FeatureMatrix:
        """Build a feature matrix with one row per key of ``target``, traversing at most ``max_depth`` relationships."""
        if target not in self.entities:
            raise ValueError(f"{target} is not a declared entity")
        df, features = self._expand(target, max_depth)
        columns = [self.entities[target].key, *(feature.name for feature in features)]
        return FeatureMatrix(df.select(columns), features)

    def _expand(
        self,
        entity_name: str,
        depth: int,
        came_down: Link | None = None,
        covered: frozenset[Link] = frozenset(),
    ) -> FeatureMatrix:
        """Recursively build an entity's features, skipping paths that produce redundant ones.

        Traversing back to the parent through ``came_down`` would aggregate a constant. Two parents that share a foreign
        key have the same child rows, so links in ``covered`` are not aggregated again.
        """
        df, features = self._own_features(entity_name)
        if depth == 0:
            return FeatureMatrix(df, features)
        for link in self.links:
            if link.parent == entity_name and link not in covered:
                df, new_features = self._aggregate(
                    df, link, self._expand(link.child, depth - 1, came_down=link)
                )
                features = [*features, *new_features]
        visited_keys = {came_down.foreign_key} if came_down else set()
        for link in self.links:
            if link.child == entity_name and link != came_down:
                skipped_links = frozenset(
                    [link] if link.foreign_key in visited_keys else []
                )
                visited_keys.add(link.foreign_key)
                df, new_features = self._inherit(
                    df,
                    link,
                    self._expand(link.parent, depth - 1, covered=skipped_links),
                )
                features = [*features, *new_features]
        return FeatureMatrix(df, features)

    def _name_along(self, link: Link, entity_name: str) -> str:
        """Return the entity's alias in feature names, adding the foreign key if the entity pair has several links."""
        has_multiple_links = sum(other[:2] == link[:2] for other in self.links) > 1
        return (
            f"{entity_name}_by_{link.foreign_key}"
            if has_multiple_links
            else entity_name
        )

    def _own_features(self, entity_name: str) -> FeatureMatrix:
        entity = self.entities[entity_name]
        key_cols = {
            entity.key,
            *(link.foreign_key for link in self.links if link.child == entity_name),
        }
        features, date_features = [], {}
        for field in entity.rows.schema:
            if field.name in key_cols:
                continue
            feature = Feature(
                field.name, field.name, isinstance(field.dataType, NumericType)
            )
            if isinstance(field.dataType, DateType | TimestampType | TimestampNTZType):
                date_features |= {
                    feature.derived(part): extract(field.name)
                    for part, extract in DATE_PARTS.items()
                }
            else:
                features.append(feature)
        df = entity.rows.withColumns(
            {feature.name: expr for feature, expr in date_features.items()}
        )
        return FeatureMatrix(df, [*features, *date_features])

    def _aggregate(
        self, parent_df: DataFrame, link: Link, child_matrix: FeatureMatrix
    ) -> FeatureMatrix:
        join_key = self.entities[link.parent].key
        df = child_matrix.rows.select(
            F.col(link.foreign_key).alias("_parent"),
            *(f.name for f in child_matrix.features),
        )
        df = df.where(F.col("_parent").isNotNull())
        if any(feature.depth for feature in child_matrix.features):
            df = checkpointed(df)

        child_alias = self._name_along(link, link.child)
        count_feature = Feature(
            f"count__{child_alias}", f"count({child_alias})", True, 1
        )
        numeric_aggs = {count_feature: F.count("*")} | {
            feature.aggregated(operation, child_alias): agg_fn(
                F.col(feature.name).cast("double")
            )
            for feature in child_matrix.features
            if feature.is_numeric
            for operation, agg_fn in NUMERIC_AGGREGATES.items()
        }
        categorical_aggs = {
            feature.name: (
                feature.aggregated("distinct", child_alias),
                feature.aggregated("mode", child_alias, False),
            )
            for feature in child_matrix.features
            if not feature.is_numeric
        }
        agg_df = df.groupBy("_parent").agg(
            *(expr.alias(feature.name) for feature, expr in numeric_aggs.items())
        )
        if categorical_aggs:
            output_cols = {
                column: (distinct.name, mode.name)
                for column, (distinct, mode) in categorical_aggs.items()
            }
            agg_df = agg_df.join(
                summarize_categories(df, "_parent", output_cols), "_parent"
            )

        count_cols = [
            count_feature.name,
            *(distinct.name for distinct, _ in categorical_aggs.values()),
        ]
        joined_df = parent_df.join(
            agg_df.withColumnRenamed("_parent", join_key), join_key, "left"
        ).fillna(0, count_cols)
        return FeatureMatrix(
            joined_df,
            [*numeric_aggs, *(f for pair in categorical_aggs.values() for f in pair)],
        )

    def _inherit(
        self, child_df: DataFrame, link: Link, parent_matrix: FeatureMatrix
    ) -> FeatureMatrix:
        parent_alias = self._name_along(link, link.parent)
        direct_features = {
            feature.name: feature.inherited(parent_alias)
            for feature in parent_matrix.features
        }
        lookup_df = parent_matrix.rows.selectExpr(
            f"`{self.entities[link.parent].key}` as `{link.foreign_key}`",
            *(
                f"`{name}` as `{feature.name}`"
                for name, feature in direct_features.items()
            ),
        )
        child = self.entities[link.child]
        joined_df = lookup_join(
            child_df,
            lookup_df,
            find_hot_keys(child.rows, [link.foreign_key]),
            [child.key],
        )
        return FeatureMatrix(joined_df, list(direct_features.values()))
