"""Language identification with one unigram model per language over a fixed public vocabulary.

A text's probability in a language is marginalized over all segmentations of its words into subword pieces, so it
doesn't depend on a single tokenization. Piece probabilities are also learned over all segmentations, by
expectation-maximization (EM) on the word counts of all labelled documents.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponcast.llm.arrays import TokenizedTexts, parent_indices
from couponcast.llm.frames import unwrap_columns, sanitize_text, wrap_columns
from couponcast.llm.lattice import MIN_PROBABILITY, Lattice, Vocabulary
from couponcast.llm.tasks import map_batches, map_slices, iter_slices, make_text_udf
from couponcast.llm.tokens import resolve_vocabulary_path
from couponcast.session import materialize

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
# Limits the size of the broadcast model, which takes four bytes per (language, piece) pair.
MAX_LANGUAGES = 500
# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 0.001
# A lattice uses about fifty times as much memory as its input words.
_LATTICE_BYTES = 2**19


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a ``.tiktoken`` rank file."""
    lines = resolve_vocabulary_path(path, DEFAULT_VOCABULARY).read_bytes().splitlines()
    return Vocabulary([base64.b64decode(line.split()[0]) for line in lines if line])


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities[l, p]`` is the probability of piece ``p`` in ``languages[l]``."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: Vocabulary, iterations: int = 3
    ) -> LanguageModel:
        """Train on the full ``text`` of every row with a non-null ``lang``, including duplicate rows."""
        labelled_docs = docs.where(F.col("lang").isNotNull()).select(
            "lang", sanitize_text().alias("text")
        )
        partial_counts = map_slices(
            labelled_docs, _count_words, "lang string, word string, count long"
        )
        word_counts = materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        languages = tuple(
            sorted(
                row.lang
                for row in word_counts.select("lang").distinct().take(MAX_LANGUAGES + 1)
            )
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

        model = cls._from_counts(
            vocabulary, languages, np.ones((len(languages), len(vocabulary.pieces)))
        )
        for _ in range(iterations):
            model = cls._from_counts(
                vocabulary, languages, model._expected_counts(word_counts)
            )
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each full ``text`` as ``lang_pred``, and its posterior as ``score``.

        Uses a uniform prior and breaks ties by code point order. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the model has no languages. Reads only ``text``, overwrites existing ``lang_pred``
        and ``score`` columns, and preserves all rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        classify_udf = make_text_udf(
            lambda texts: broadcast_model.value.classify(texts),
            "lang_pred string, score double",
        )
        return unwrap_columns(
            wrap_columns(docs, found=classify_udf(sanitize_text())).select(
                "*", "found.*"
            ),
            "lang_pred",
            "score",
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and score of each text. ``texts`` must not contain nulls."""
        label_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        if self.languages:
            log_probs = self.log_likelihoods(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            label_indices = has_letter * (log_probs.argmax(axis=0) + 1)
            scores = has_letter / np.exp(log_probs - log_probs.max(axis=0)).sum(axis=0)
        labels = pa.array([UNDETERMINED, *self.languages]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per language and one column per text."""
        words = TokenizedTexts.of(texts)
        word_log_probs = np.empty(
            (len(self.languages), len(words.distinct)), np.float32
        )
        for word_slice, lattice in self._lattices(_normalize_words(words.distinct)):
            word_log_probs[:, word_slice] = [
                lattice.log_likelihoods(piece_probs)
                for piece_probs in self.probabilities
            ]
        text_indices = parent_indices(words.offsets)
        return np.array(
            [
                np.bincount(text_indices, row.take(words.codes), len(texts))
                for row in word_log_probs
            ]
        )

    @classmethod
    def _from_counts(
        cls, vocabulary: Vocabulary, languages: tuple[str, ...], counts: np.ndarray
    ) -> LanguageModel:
        probs = counts / counts.sum(axis=1, keepdims=True)
        smoothing = max(SMOOTHING, MIN_PROBABILITY * counts.shape[1])
        return cls(
            vocabulary,
            languages,
            ((1 - smoothing) * probs + smoothing / counts.shape[1]).astype(np.float32),
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for word_slice in iter_slices(words, _LATTICE_BYTES, len(words)):
            yield word_slice, Lattice(self.vocabulary, words[word_slice])

    def _expected_counts(self, words: DataFrame) -> np.ndarray:
        """Run the E-step: compute the expected piece counts per language from ``words`` (lang, word, count)."""
        broadcast_model = words.sparkSession.sparkContext.broadcast(self)

        def accumulate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = broadcast_model.value
            counts = np.zeros(model.probabilities.shape)
            for batch in batches:
                for language in batch["lang"].unique():
                    group = batch.filter(pc.equal(batch["lang"], language))
                    row = model.languages.index(language.as_py())
                    for word_slice, lattice in model._lattices(group["word"]):
                        counts[row] += lattice.expected_counts(
                            model.probabilities[row],
                            group["count"][word_slice].to_numpy(),
                        )
            flat_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": flat_indices, "uses": counts.ravel()[flat_indices]}
            )

        totals = (
            map_batches(words, accumulate_counts, "cell long, uses double")
            .groupBy("cell")
            .sum("uses")
            .toArrow()
        )
        broadcast_model.unpersist()
        flat_indices, piece_counts = (column.to_numpy() for column in totals.columns)
        return np.bincount(flat_indices, piece_counts, self.probabilities.size).reshape(
            self.probabilities.shape
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and prepend a space to match the vocabulary's word-initial pieces."""
    return pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts.of(batch["text"])
    languages = batch["lang"].dictionary_encode()
    language_indices = np.repeat(
        languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
    )
    packed_keys, counts = np.unique(
        language_indices << 32 | words.codes, return_counts=True
    )
    normalized = _normalize_words(words.distinct).take(packed_keys & 0xFFFFFFFF)
    return pa.record_batch(
        {
            "lang": languages.dictionary.take(packed_keys >> 32),
            "word": normalized,
            "count": counts,
        }
    )
