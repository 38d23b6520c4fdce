"""On-disk storage for token ids, sharded in document order. Each shard is compressed with its own Re-Pair grammar.

A store is a directory with two Parquet tables. ``shards`` has one row per shard, holding the ids and token counts of
whole documents, plus the grammar's rules, expansion lengths and symbols as little-endian binary arrays. ``parts`` holds
the starting token offset of each write task's shards. It is written last, so it also marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from couponcast.llm.arrays import lengths_to_offsets, pack_ragged, unpack_ragged
from couponcast.llm.frames import broadcast_if_small, sanitize_text
from couponcast.llm.grammar import Grammar
from couponcast.llm.tasks import map_batches, iter_slices
from couponcast.llm.tokens import (
    ENCODER_SLICE,
    ID_TYPE,
    crc32_checksums,
    encoder_for,
    read_tokenizer,
)

_GRAMMAR_COLUMNS = ("first_rule", "rules", "lengths", "symbols")
_SHARD_SCHEMA = (
    "start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids array<long>, "
    "doc_tokens array<long>, first_rule long, rules binary, lengths binary, symbols binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"
# Rows are large, so Parquet must check its buffer size after every row. Small row groups also improve data skipping.
_WRITE_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``path``, on any file system that Spark can access."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_tokens: int = 2**20,
    ) -> None:
        """Tokenize ``docs`` (doc_id, text) and write them in ascending id order. The directory must not exist yet.

        Every document ends with ``end_id``, which is the only token for a null or empty text. A shard is closed once it
        reaches ``shard_tokens``, and documents are never split. Null ids sort first, ties on id are broken by text
        hash, and duplicate rows are all written. Other columns are ignored, and empty input produces an empty store.
        """
        tokenizer_broadcast = self.spark.sparkContext.broadcast(
            read_tokenizer(tokenizer_path)
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], **ENCODER_SLICE):
                    token_ids = encoder_for(tokenizer_broadcast.value).encode(
                        batch["text"][row_slice], end_id
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "ids": pack_ragged(*token_ids),
                        }
                    )

        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        sorted_texts = texts.withColumn("tie", F.xxhash64("text")).orderBy(
            "doc_id", "tie"
        )
        shards = map_batches(
            sorted_texts,
            lambda batches: _compress_shards(
                _split_into_shards(encode(batches), shard_tokens)
            ),
            _SHARD_SCHEMA,
        )
        shards.withColumn("part", F.spark_partition_id()).write.options(
            **_WRITE_OPTIONS
        ).parquet(f"{self.path}/shards")

        # An unpartitioned window is safe here because there is only one row per write task.
        parts = (
            self._stored_shards()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        parts.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.path}/parts"
        )

    def shards(self) -> DataFrame:
        """Return the stored shards, each with its global token offset as ``start``."""
        parts = self.spark.read.schema("part int, part_start long").parquet(
            f"{self.path}/parts"
        )
        joined = self._stored_shards().join(broadcast_if_small(parts), "part")
        return joined.withColumn("start", F.col("part_start") + F.col("start_in_part"))

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode all documents into doc_id, start (global token offset), n_tokens, ids_crc32 and optionally ids."""

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _read_grammars(batches):
                token_ids = grammar.decode()
                offsets = lengths_to_offsets(shard["doc_tokens"].values)
                columns = {
                    "doc_id": shard["doc_ids"].values,
                    "start": shard["start"].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": crc32_checksums(token_ids, offsets),
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets, token_ids.astype(np.int32)
                    )
                yield pa.record_batch(columns)

        shards = self.shards().select(
            "start", "doc_ids", "doc_tokens", *_GRAMMAR_COLUMNS
        )
        return map_batches(
            shards,
            decode,
            f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA,
        )

    def fetch(self, first_doc_id: int, last_doc_id: int) -> DataFrame:
        """Return the doc_id and token ids of the documents in an inclusive doc_id range.

        Parquet statistics prune unrelated shards, and expansion lengths allow skipping other documents within a shard.
        """

        def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, grammar in _read_grammars(batches):
                doc_ids = shard["doc_ids"].values
                non_null_doc_ids = doc_ids.drop_null().to_numpy()
                start = doc_ids.null_count + np.searchsorted(
                    non_null_doc_ids, first_doc_id
                )
                stop = doc_ids.null_count + np.searchsorted(
                    non_null_doc_ids, last_doc_id, side="right"
                )
                if start < stop:
                    offsets = lengths_to_offsets(shard["doc_tokens"].values)[
                        start : stop + 1
                    ]
                    token_ids = grammar.extract(offsets[0], offsets[-1]).astype(
                        np.int32
                    )
                    token_lists = pa.ListArray.from_arrays(
                        offsets - offsets[0], token_ids
                    )
                    yield pa.record_batch(
                        {"doc_id": doc_ids[start:stop], "ids": token_lists}
                    )

        overlaps_range = (F.col("last_doc_id") >= first_doc_id) & (
            F.col("first_doc_id") <= last_doc_id
        )
        shards = (
            self.shards()
            .where(overlaps_range)
            .select("doc_ids", "doc_tokens", *_GRAMMAR_COLUMNS)
        )
        return map_batches(shards, extract, "doc_id long, ids array<int>")

    def _stored_shards(self) -> DataFrame:
        reader = self.spark.read.schema(f"{_SHARD_SCHEMA}, part int")
        return reader.parquet(f"{self.path}/shards")


def _split_into_shards(
    encoded_batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of encoded documents into shards."""
    pending = []
    for batch in encoded_batches:
        documents = pa.concat_batches([*pending, batch])
        offsets = unpack_ragged(documents["ids"], ID_TYPE)[1]
        start = 0
        while (
            stop := int(np.searchsorted(offsets, offsets[start] + max(shard_tokens, 1)))
        ) < len(offsets):
            yield documents[start:stop]
            start = stop
        pending = [documents[start:]] if start < len(documents) else []
    yield from pending


def _compress_shards(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for documents in shards:
        token_ids, offsets = unpack_ragged(documents["ids"], ID_TYPE)
        grammar = Grammar.compress(token_ids)
        doc_id_range = pc.min_max(documents["doc_id"])
        yield pa.record_batch(
            {
                "start_in_part": [token_offset],
                "n_tokens": [len(token_ids)],
                "first_doc_id": pa.repeat(doc_id_range["min"], 1),
                "last_doc_id": pa.repeat(doc_id_range["max"], 1),
                "doc_ids": pa.ListArray.from_arrays(
                    [0, len(documents)], documents["doc_id"]
                ),
                "doc_tokens": [np.diff(offsets)],
                "first_rule": [grammar.first_rule],
                "rules": [grammar.rules.tobytes()],
                "lengths": [grammar.lengths.tobytes()],
                "symbols": [grammar.symbols.tobytes()],
            }
        )
        token_offset += len(token_ids)


def _read_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield shard, Grammar.from_bytes(
                *(shard[name].as_py() for name in _GRAMMAR_COLUMNS)
            )
