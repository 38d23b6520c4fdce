"""Named corpus queries. Each has the signature ``(spark, data_dir) -> DataFrame`` and processes a full table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.llm import mixing
from couponcast.llm.chat import ChatFormatter
from couponcast.llm.identifiers import PII_KINDS, SECRET
from couponcast.llm.language import LanguageModel, read_vocabulary
from couponcast.llm.near_duplicates import cluster_near_duplicates
from couponcast.llm.packing import pack_documents
from couponcast.llm.personal_data import find_personal_data
from couponcast.llm.quality import QualityRules
from couponcast.llm.spot_signatures import SpotSigs
from couponcast.llm.token_store import TokenStore
from couponcast.llm.urls import ALLOW, BLOCK, UrlRule, UrlFilter
from couponcast.session import new_run_folder, materialize
from couponcast.sources.tables import Source, text_columns

DOCUMENTS = Source(
    "documents",
    {"doc_id": "bigint", **text_columns("text", "lang", "source"), "n_chars": "bigint"},
)
PAGES = Source("pages", {"page_id": "bigint", **text_columns("url", "html")})
CONVERSATIONS = Source(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", **text_columns("role", "text")},
)

SEQUENCE_TOKENS = 1024
# End-of-document token ids for packed sequences and for the token store.
PACKED_END_ID = 2
STORED_END_ID = 0
SOURCE_WEIGHTS = mixing.cyclic_weights([5, 2, 1])
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few training sequences as the packer can find, and return each chunk's position."""
    return pack_documents(
        DOCUMENTS.read(spark, data_dir), PACKED_END_ID, SEQUENCE_TOKENS, with_ids=False
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the rule or host words behind the decision."""
    verdicts = UrlFilter(URL_RULES).judge(PAGES.read(spark, data_dir))
    block_probability = (1 / (1 + F.exp(-F.col("log_odds")))).alias("block_probability")
    host_words = F.array_join("host_words", " ").alias("host_words")
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", host_words, block_probability
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the outlier test."""
    return QualityRules().judge(DOCUMENTS.read(spark, data_dir)).drop("key")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then decode it and return each document's offset and checksum."""
    store = TokenStore(spark, new_run_folder(spark, "tokens"))
    store.write(DOCUMENTS.read(spark, data_dir), STORED_END_ID)
    return store.documents(with_ids=False)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% holdout set, flagged ``held_out``, is excluded from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = LanguageModel.fit(docs.where("NOT held_out"), read_vocabulary())
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and secret spans, with counts and a digest of the format-validated PII spans."""
    docs_with_spans = find_personal_data(DOCUMENTS.read(spark, data_dir)).spans()
    validated_spans = F.filter("spans", lambda span: span["proven"])
    return docs_with_spans.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(validated_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(_format_spans(validated_spans, PII_KINDS), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), (*PII_KINDS, SECRET)).alias("spans"),
        F.size(_filter_spans_by_kind(validated_spans, SECRET))
        .cast("long")
        .alias("n_secret"),
        (F.size("spans") - F.size(validated_spans)).cast("long").alias("n_discovered"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its roles."""
    return ChatFormatter().format(CONVERSATIONS.read(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is the one to keep."""
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir)).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, capped at three epochs per source."""
    doc_sizes = materialize(
        DOCUMENTS.read(spark, data_dir).select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    mix_plan = mixing.plan_mix(doc_sizes, SOURCE_WEIGHTS, F.col("size"))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def same_prose_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share the same body text, ignoring surrounding boilerplate."""
    return SpotSigs().classes(DOCUMENTS.read(spark, data_dir)).drop("digest")


def _filter_spans_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format the spans of ``kinds`` as comma-separated ``kind:start:end``, in ``kinds`` order and then by start."""
    ordered = F.concat(*(_filter_spans_by_kind(spans, kind) for kind in kinds))
    return F.array_join(
        F.transform(
            ordered, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
