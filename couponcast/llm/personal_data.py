"""Detect personal data by bootstrapping, following Agichtein and Gravano (*Snowball*, 2000).

Seeds are identifiers that pass format validation, either as is or after being split from an adjacent number, and keys
assigned to a credential name. The context words around every identifier, validated or not, are patterns. Identifiers
and patterns form a bipartite graph. A pattern is accepted if most of its distinct identifiers are labelled with the
same kind. That label then propagates to its other identifiers, which may push more patterns over the threshold.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.llm import frames, identifiers
from couponcast.llm.tasks import make_text_udf
from couponcast.operators.joins import lookup_join
from couponcast.operators.skew import find_hot_keys
from couponcast.session import materialize, materialize_with_metrics

# Bootstrapping has converged when an iteration labels nothing new and raises the minimum confidence by less than this.
TOLERANCE = 0.01

_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, proven: boolean, value: string, patterns: array<string>>>"
_SPAN_FIELDS = {
    "kind": pa.utf8(),
    "start": pa.int32(),
    "end": pa.int32(),
    "proven": pa.bool_(),
}
_MENTION_TYPE = pa.struct(
    {**_SPAN_FIELDS, "value": pa.utf8(), "patterns": pa.list_(pa.utf8())}
)


@dataclass(frozen=True)
class PersonalDataFindings:
    """The result of running ``find_personal_data`` on ``docs``.

    ``patterns`` (pattern, kind, confidence) holds the accepted patterns, and ``found`` holds the spans by row key.
    """

    docs: DataFrame
    patterns: DataFrame
    found: DataFrame

    def spans(self) -> DataFrame:
        """Return every document row with a ``spans`` column, replacing any existing column of that name.

        Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``proven`` flag that is
        true if it passed format validation and false if it was inferred. Spans are sorted by start. Null or empty
        texts have no spans, and duplicate rows get identical spans.
        """
        return frames.unwrap_columns(self._attached(), "spans")

    def redacted(self) -> DataFrame:
        """Return the documents with each span replaced by its kind, e.g. ``[EMAIL]``. Overlapping spans are merged.

        All rows and columns are preserved. Texts without spans, including nulls, are unchanged.
        """
        text = frames.original_column("text")
        spans = F.col("spans")
        masked = make_text_udf(_mask_batch, "string")(
            F.when(F.size(spans) > 0, frames.sanitize_text(text)), spans
        )
        return frames.unwrap_columns(
            self._attached().withColumn("text", F.coalesce(masked, text)), "text"
        )

    def _attached(self) -> DataFrame:
        joined = frames.wrap_columns(self.docs, key=_row_key()).join(
            self.found, "key", "left"
        )
        return joined.withColumn("spans", F.coalesce("spans", F.array()))


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    max_steps: int | None = None,
) -> PersonalDataFindings:
    """Scan the full ``text`` of ``docs`` (doc_id, text), which may be empty or contain null and duplicate ids.

    ``seeds`` (kind, value) adds known identifiers of any kind, such as customer numbers. A pattern's confidence for a
    kind is the sum of its identifiers' confidences for that kind, divided by its identifier count plus one. This
    smoothing keeps a few chance matches from qualifying it. An identifier's confidence is 1 for a seed, and otherwise
    that of its best accepted pattern. Ties go to the kind that sorts last. Iteration stops at convergence or after
    ``max_steps``. Every occurrence of an inferred identifier is reported. Only hashes of identifiers are stored.

    A seed is matched regardless of its format, unless the match would split a word, and any string with the same
    ``identifiers.form_of`` becomes a candidate. Null seeds are ignored, and blank seeds raise ``ValueError``.
    """
    forms = [] if seeds is None else _seed_forms(seeds.dropna(subset=["kind", "value"]))
    scan_udf = make_text_udf(lambda texts: _scan(texts, forms), _MENTIONS_SCHEMA)
    scanned = docs.select(
        _row_key().alias("key"), F.inline_outer(scan_udf(frames.sanitize_text()))
    ).where("start IS NOT NULL")
    mentions = materialize(
        scanned.withColumn("instance", F.xxhash64("value")).drop("value")
    )
    edges = materialize(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )

    seed_labels = mentions.where("kind IS NOT NULL").select("instance", "kind")
    if seeds is not None:
        seed_labels = seed_labels.union(
            seeds.dropna(subset=["kind", "value"]).select(F.xxhash64("value"), "kind")
        )
    patterns, labels = _bootstrap(
        edges,
        seed_labels.withColumn("confidence", F.lit(1.0)),
        min_confidence,
        max_steps,
    )

    labelled = lookup_join(
        mentions,
        labels.selectExpr("instance", "kind AS believed"),
        ["instance"],
        ["key", "start"],
    )
    kind = F.coalesce("kind", "believed")
    span = F.struct("start", "end", kind.alias("kind"), "proven")
    spans_by_key = (
        labelled.where(kind.isNotNull())
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
    )
    return PersonalDataFindings(docs, patterns, materialize(spans_by_key))


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, max_steps: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted patterns and labelled instances of the graph ``edges``, each with a kind and confidence."""
    hot_instances = find_hot_keys(edges, ["instance"])
    hot_patterns = find_hot_keys(edges, ["pattern"])
    metrics = {
        "count": F.count("*"),
        "weakest": F.coalesce(F.min("confidence"), F.lit(1.0)),
    }
    labels, previous = materialize_with_metrics(
        _select_most_confident(seeds), **metrics
    )
    for step in itertools.count(1):
        votes = lookup_join(edges, labels, hot_instances, ["pattern"]).groupBy(
            "pattern", "kind"
        )
        votes = votes.agg(
            F.sum("confidence").alias("belief"), F.count("*").alias("instances")
        )
        pattern_stats = votes.groupBy("pattern").agg(
            F.expr("max((belief, kind)) AS best"), F.expr("sum(instances) AS n")
        )
        scored = pattern_stats.selectExpr(
            "pattern", "best.kind", "best.belief / (n + 1) AS confidence"
        )
        patterns = materialize(scored.where(F.col("confidence") >= min_confidence))

        propagated = (
            lookup_join(edges, patterns, hot_patterns, ["instance"])
            .where("kind IS NOT NULL")
            .drop("pattern")
        )
        labels, current = materialize_with_metrics(
            _select_most_confident(labels.unionByName(propagated)), **metrics
        )
        converged = (
            current["count"] == previous["count"]
            and current["weakest"] - previous["weakest"] < TOLERANCE
        )
        if converged or step == max_steps:
            return patterns, labels
        previous = current


def _select_most_confident(labels: DataFrame) -> DataFrame:
    return (
        labels.groupBy("instance")
        .agg(F.expr("max((confidence, kind)) AS best"))
        .select("instance", "best.*")
    )


def _seed_forms(seeds: DataFrame) -> list[str]:
    """Collect the distinct seed forms. The seeds themselves may be far more numerous and stay on the executors."""
    form_udf = make_text_udf(
        lambda values: pa.array(
            map(identifiers.form_of, values.to_pylist()), pa.string()
        ),
        "string",
    )
    forms = [
        row[0]
        for row in seeds.select(form_udf(frames.sanitize_text("value")))
        .distinct()
        .collect()
    ]
    if not all(map(str.strip, forms)):
        raise ValueError("a seed's value may not be empty or blank")
    return forms


def _scan(texts: pa.Array, forms: list[str]) -> pa.Array:
    return pa.array(
        (identifiers.extract_mentions(text, forms) for text in texts.to_pylist()),
        pa.list_(_MENTION_TYPE),
    )


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("content"))


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [
            text and _mask_text(text, row_spans)
            for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
        pa.string(),
    )


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
