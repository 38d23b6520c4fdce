"""Tests for feature synthesis against a reference implementation that evaluates feature names row by row."""

from __future__ import annotations

import math
import statistics
from collections import Counter

import pytest

from couponcast.features.entities import build_entity_graph
from couponcast.jobs.extract import read_combined_log
from couponcast.operators.synthesis import Entity, EntityGraph, Link
from couponcast.plans.entities import (
    COUPON_RELATIONAL_FEATURES_SQL,
    synthesize_linked_features,
)
from couponcast.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, run_sql


def skew(values):
    n, mean = len(values), statistics.fmean(values)
    if n < 3 or len(set(values)) == 1:
        return None
    second_moment, third_moment = (
        sum((value - mean) ** power for value in values) / n for power in (2, 3)
    )
    return third_moment / second_moment**1.5 * math.sqrt(n * (n - 1)) / (n - 2)


AGGREGATES = {
    "sum": math.fsum,
    "mean": statistics.fmean,
    "min": min,
    "max": max,
    "std": lambda values: statistics.stdev(values) if len(values) > 1 else None,
    "skew": skew,
    "mode": lambda values: min(
        (-count, value) for value, count in Counter(values).items()
    )[1],
}


class ReferenceEntityGraph:
    """Pure-Python reference that evaluates a feature name for a single row by traversing entity links."""

    def __init__(self, graph):
        self.keys = {name: entity.key for name, entity in graph.entities.items()}
        self.rows = {
            name: {row[key]: row for row in df.collect()}
            for name, key, df in graph.entities.values()
        }
        self.foreign_keys = {
            (link.parent, link.child): link.foreign_key for link in graph.links
        }

    def value(self, entity, row, path):
        head, *rest = path
        if not rest:
            return row[head]
        if (head, entity) in self.foreign_keys:
            parent_row = self.rows[head].get(row[self.foreign_keys[head, entity]])
            return None if parent_row is None else self.value(head, parent_row, rest)
        if head in ("year", "month", "day", "weekday"):
            date = row[rest[0]]
            return date and (
                date.weekday() if head == "weekday" else getattr(date, head)
            )
        child_entity = rest[0]
        foreign_key = self.foreign_keys[entity, rest[0]]
        child_rows = [
            child
            for child in self.rows[child_entity].values()
            if child[foreign_key] == row[self.keys[entity]]
        ]
        if head == "count":
            return len(child_rows)
        values = [
            value
            for child in child_rows
            if (value := self.value(child_entity, child, rest[1:])) is not None
        ]
        if head == "distinct":
            return len(set(values))
        return AGGREGATES[head](values) if values else None


@pytest.mark.parametrize(
    ("target", "stacked"),
    [
        ("coupon", "merchant.mode(coupon.weekday(received))"),
        ("merchant", "mean(coupon.discount.rate)"),
        ("user", "max(merchant.count(coupon))"),
    ],
)
def test_synthesized_features_match_reference_implementation(
    spark, hostile_data, as_if_large, target, stacked
):
    graph = build_entity_graph(read_combined_log(spark, hostile_data))
    matrix = graph.synthesize(target)
    reference = ReferenceEntityGraph(graph)
    assert stacked in [feature.formula for feature in matrix.features]
    assert max(feature.depth for feature in matrix.features) == 2
    paths = [feature.name.split("__") for feature in matrix.features]
    expected = [
        (key, *(reference.value(target, row, path) for path in paths))
        for key, row in reference.rows[target].items()
    ]
    assert_same_rows(matrix.rows.collect(), expected, tolerance=1e-6, key_columns=1)


def test_synthesis_reproduces_handcrafted_coupon_features(spark, small_data):
    synthesized_df = synthesize_linked_features(spark, small_data).select(
        "coupon_id",
        "merchant__band",
        "merchant__user__first_coupon",
        "merchant__count__coupon",
        "discount__rate",
        *(
            f"discount__{date_part}__received"
            for date_part in ("year", "month", "day", "weekday")
        ),
    )
    sql = f"SELECT * EXCLUDE (merchant_id, first_user_id) FROM ({COUPON_RELATIONAL_FEATURES_SQL})"
    assert_same_rows(synthesized_df.collect(), run_sql(small_data, sql)[1])


def test_rejects_unknown_entities_and_foreign_keys(spark):
    shop = Entity("shop", "id", spark.range(1))
    with pytest.raises(ValueError, match="not declared"):
        EntityGraph([shop], [Link("town", "shop", "id")])
    with pytest.raises(ValueError, match="no column"):
        EntityGraph(
            [shop, shop._replace(name="town")], [Link("town", "shop", "town_id")]
        )
    with pytest.raises(ValueError, match="not a declared"):
        EntityGraph([shop], []).synthesize("town")


def test_multiple_links_between_same_entities_produce_separate_features(spark):
    users_df = create_small_dataframe(
        spark,
        [("ann", 30), ("bo", 40), ("cy", 50)],
        {"user_id": "string", "age": "int"},
    )
    gift_schema = {
        "gift_id": "int",
        "giver": "string",
        "taker": "string",
        "price": "double",
    }
    gifts_df = create_small_dataframe(
        spark,
        [(1, "ann", "bo", 5.0), (2, "ann", "cy", 7.0), (3, "bo", "cy", 1.0)],
        gift_schema,
    )
    graph = EntityGraph(
        [Entity("user", "user_id", users_df), Entity("gift", "gift_id", gifts_df)],
        [Link("user", "gift", "giver"), Link("user", "gift", "taker")],
    )
    user_features_df = graph.synthesize("user").rows.select(
        "user_id",
        "count__gift_by_giver",
        "sum__gift_by_taker__price",
        "mean__gift_by_giver__user_by_taker__age",
    )
    assert sorted(user_features_df.collect()) == [
        ("ann", 2, None, 45),
        ("bo", 1, 5, 50),
        ("cy", 0, 8, None),
    ]
    gift_features_df = graph.synthesize("gift").rows.select(
        "gift_id", "user_by_giver__age", "user_by_taker__count__gift_by_giver"
    )
    assert sorted(gift_features_df.collect()) == [(1, 30, 1), (2, 30, 0), (3, 40, 0)]
