"""Build training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Every stage has the signature ``(spark, docs, sf_dir) -> DataFrame`` and uses only ``docs``. All but the last preserve
the input columns. See each stage's underlying operator for how it handles null or empty text, null or duplicate ids,
extra columns and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponcast.llm.mixing import mix_documents
from couponcast.llm.near_duplicates import drop_near_duplicates
from couponcast.llm.packing import assemble_sequences, pack_documents
from couponcast.llm.personal_data import find_personal_data
from couponcast.llm.quality import QualityRules
from couponcast.llm.queries import (
    DOCUMENTS,
    PACKED_END_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
)
from couponcast.session import build_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return QualityRules().filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No documents are dropped."""
    return _update_char_counts(find_personal_data(docs).redacted())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample or truncate documents to meet each source's word budget. Upsampled copies keep their id."""
    return _update_char_counts(mix_documents(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence."""
    return pack_documents(docs, PACKED_END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.output
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has changed. Rows with null text keep their existing value."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


if __name__ == "__main__":
    main()
