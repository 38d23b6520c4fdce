"""Synthetic documents, edge-case rows and reference implementations for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from couponcast.llm.tokens import read_tokenizer
from couponcast.sources.tables import create_small_dataframe, text_columns

COLUMNS = {"doc_id": "bigint", **text_columns("text", "lang", "source")}
# Names that the operators use for their temporary columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key",
    "original",
    "node",
    "digest",
    "group",
    "stretch",
    "before",
    "left",
    "count",
    "found",
    "odd.name",
)

_SYLLABLES = "ka ri mo ten su la vin po de nu gra fi".split()


def generate_prose(
    seed: object, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate sentences of pseudo-words and English stop words, with a few sentences per line."""
    rng = random.Random(repr(seed))
    parts = []
    starts_sentence = True
    for _ in range(num_words):
        pseudo_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "a", "is", "of", "and"])
            if rng.random() < 0.3
            else pseudo_word
        )
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Randomly replace, delete or insert words in ``text``."""
    rng = random.Random(repr(seed))
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"edit{rng.randrange(40)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, empty, blank and very long text, extreme ids, and duplicate ids and rows."""
    duplicate_row = (9005, generate_prose("twice", 40), "en", "web")
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\n\r ", "en", None),
        (9004, generate_prose("long", 30_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (9006, generate_prose("one", 30), "en", "web"),
        (9006, generate_prose("other", 30), "en", "web"),
        (None, generate_prose("nameless", 30), None, None),
        (None, None, None, None),
        (-(2**63), "x" * 70_000, "en", "web"),
        (
            2**63 - 1,
            "naïve 😀 日本語のテキスト <|endoftext|>  don't\r\n\n\x00 12,5",
            "ja",
            "",
        ),
    ]


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Build one document row per text, with ids starting at 0 and a fixed language and source."""
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]


def documents(
    spark: SparkSession, rows: Sequence[tuple], columns: dict[str, str] = COLUMNS
) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    return (
        create_small_dataframe(spark, rows, columns)
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})
    )


def split_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_token_ids(
    texts: Sequence[str | None], eos_id: int, path: str | None = None
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    tokenizer = Tokenizer.from_str(read_tokenizer(path))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def weighted_jaccard(first: Counter, second: Counter) -> float:
    """Compute the exact weighted Jaccard similarity of two multisets."""
    intersection = (first & second).total()
    return (
        intersection / (first.total() + second.total() - intersection)
        if first or second
        else 1.0
    )


def brute_force_clusters(
    rows: Sequence[tuple], bags: Sequence[Counter], threshold: float
) -> Counter:
    """Pair each row's id with the lowest id in its connected component, using all-pairs similarity of ``bags``."""
    labels = list(range(len(rows)))
    for a, b in itertools.combinations(
        sorted(labels, key=lambda index: len(bags[index])), 2
    ):
        if labels[a] != labels[b] and weighted_jaccard(bags[a], bags[b]) >= threshold:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labelled_ids = [
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, reverse=True))
    return Counter(
        (row[0], min_id_by_label.get(label)) for label, row in zip(labels, rows)
    )
