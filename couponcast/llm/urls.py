"""Rule-based URL filtering, with a fallback classifier on the words in the host and path.

Hostnames often concatenate words, as in ``bestcasinodeals``, so they are segmented with a unigram model built from the
page text. A multinomial naive Bayes classifier then scores the host and path words. Word counts and weights are kept
in DataFrames and joined, so the vocabulary never has to fit in memory or be truncated.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.llm.frames import sanitize_text
from couponcast.llm.tasks import make_text_udf
from couponcast.operators.joins import lookup_join
from couponcast.session import materialize, materialize_with_metrics
from couponcast.sources.tables import create_small_dataframe

ALLOW, BLOCK = "allow", "block"
# Words that flag a host as gambling, adult content, drugs, piracy, spam or advertising.
SEED_WORDS = frozenset(
    "casino casinos poker bets betting gambling jackpot adult porn porno xxx escort pills viagra cialis "
    "warez keygen spam phishing malware ads adserver".split()
)
# Minimum relative frequency of a seed word during segmentation. Its count is always at least 1.
SEED_SHARE = 1e-5
# Longer letter sequences are excluded from the word counts.
MAX_WORD_LETTERS = 24
# Maximum hostname length. A longer letter sequence in a host is treated as a single out-of-vocabulary word.
MAX_NAME_LETTERS = 253
# An out-of-vocabulary word gets a count of 1, and its probability is divided by this factor for each letter.
UNKNOWN_LETTER_ODDS = 10

_LETTERS = r"\p{L}+"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, restricted to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlFilter:
    """Classifies URLs by the longest matching rule (the first on ties), falling back to a naive Bayes classifier.

    The classifier is trained on all URLs, labelled block if the segmented host contains any of the ``seed_words`` and
    allow otherwise. Words are deduplicated per URL, so repetition has no effect. Each word gets a pseudocount of
    ``smoothing``, split between the classes in proportion to their size, so a word with no evidence has zero weight.
    """

    rules: Sequence[UrlRule] = ()
    seed_words: frozenset[str] = SEED_WORDS
    smoothing: float = 1.0

    def judge(self, pages: DataFrame, label: Column | None = None) -> DataFrame:
        """Classify each row of ``pages`` (page_id, url, html) as allowed or blocked.

        Returns page_id, host, path, rule, verdict, host_words and log_odds. ``log_odds`` is the classifier's score for
        blocking. The classifier allows a URL if the score is 0 or less, or if there are no block examples. A non-null
        ``label`` overrides the training label derived from the seed words, with true meaning block.

        A URL that is null or lacks ``://`` gets an empty host and path and is scored on the class priors alone. Null
        ``html`` contributes no words. Duplicate rows are all counted, extra columns are ignored, and empty input
        returns no rows.
        """
        host, path = parse_host_and_path(F.col("url"))
        label = F.lit(None).cast("boolean") if label is None else label
        urls = materialize(
            pages.select(
                "page_id", host.alias("host"), path.alias("path"), label.alias("label")
            )
        )
        hosts = segment_hosts(
            urls.select("host").distinct(), word_counts(pages), self.seed_words
        )

        has_seed_word = F.arrays_overlap(
            "host_words", F.lit(sorted(self.seed_words)).cast("array<string>")
        )
        path_words = F.regexp_extract_all(F.lower("path"), F.lit(_LETTERS), 0)
        training_cols = {
            "row": F.monotonically_increasing_id(),
            "words": F.array_distinct(F.concat("host_words", path_words)),
            "label": F.coalesce("label", has_seed_word),
        }
        examples = materialize(
            lookup_join(urls, hosts, ["host"], ["page_id", "path"]).withColumns(
                training_cols
            )
        )
        scored = with_log_odds(examples, self.smoothing).withColumn(
            "fit", self._longest_rule()
        )
        verdict = F.coalesce(
            "fit.verdict", F.when(F.col("log_odds") > 0, BLOCK).otherwise(ALLOW)
        )
        return scored.select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            verdict.alias("verdict"),
            "host_words",
            "log_odds",
        )

    def _longest_rule(self) -> Column:
        expr = F.when(
            F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
        )
        for verdict, host, path in sorted(
            self.rules, key=lambda rule: -len(rule.host + rule.path)
        ):
            is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
                "path"
            ).startswith(path)
            expr = expr.when(
                is_match,
                F.struct(
                    F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")
                ),
            )
        return expr


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (from the first ``://`` to ``/``, ``?`` or ``#``, ASCII-lowercased) and the path after it."""
    host, path = (
        F.regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def word_counts(pages: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in the visible text of all pages."""
    words = F.regexp_extract_all(
        F.regexp_replace("html", _MARKUP, " "), F.lit(_LETTERS), 0
    )
    counts = (
        pages.select(F.explode(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return counts.where(F.length("word") <= MAX_WORD_LETTERS)


def segment_hosts(
    hosts: DataFrame, counts: DataFrame, seed_words: frozenset[str] = frozenset()
) -> DataFrame:
    """Segment the letters of each distinct ``host`` into ``host_words`` using unigram ``counts``, and materialize."""
    counts, metrics = materialize_with_metrics(counts, total=F.sum("count"))
    total = (metrics["total"] or 0) + len(seed_words) + 1
    seed_counts = [(word, math.ceil(total * SEED_SHARE)) for word in seed_words]
    counts = counts.union(
        create_small_dataframe(
            hosts.sparkSession, seed_counts, {"word": "string", "count": "long"}
        )
    )

    letter_runs = F.posexplode_outer(
        F.regexp_extract_all(F.lower("host"), F.lit(_LETTERS), 0)
    ).alias("place", "name")
    names = materialize(hosts.select("host", letter_runs))
    # Join each distinct name to the counts of only the words it contains.
    distinct = materialize(
        names.select("name")
        .dropna()
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    substrings = F.explode(make_text_udf(_substrings, "array<string>")("name")).alias(
        "word"
    )
    candidates = distinct.where(F.length("name") <= MAX_NAME_LETTERS).select(
        "id", substrings
    )
    matched = (
        candidates.join(counts, "word")
        .groupBy("id")
        .agg(F.collect_list(F.struct("word", "count")).alias("known"))
    )
    # Sort so that the higher count takes precedence when a seed word also appears in the pages.
    lexicons = distinct.join(matched, "id", "left").withColumn(
        "known", F.sort_array(F.coalesce("known", F.array()))
    )

    def segment_batch(texts: pa.Array, lexicon_batch: pa.Array) -> pa.Array:
        vocabs = (
            {entry["word"]: entry["count"] for entry in entries}
            for entries in lexicon_batch.to_pylist()
        )
        segmentations = (
            viterbi(name, vocab, total)
            for name, vocab in zip(texts.to_pylist(), vocabs)
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    words = make_text_udf(segment_batch, "array<string>")("name", "known").alias(
        "words"
    )
    segmented = lookup_join(
        names, materialize(lexicons.select("name", words)), ["name"], ["host"]
    )
    ordered_words = F.sort_array(
        F.collect_list(F.when(F.isnotnull("words"), F.struct("place", "words")))
    )
    return materialize(
        segmented.groupBy("host").agg(
            F.flatten(ordered_words["words"]).alias("host_words")
        )
    )


def viterbi(name: str, counts: dict[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of ``name``, where a word's probability is its count divided by ``total``."""
    log_total = math.log(total)
    letter_cost = math.log(UNKNOWN_LETTER_ODDS)
    # ``best[end]`` holds the minimum cost of segmenting ``name[:end]`` and the start index of its last word.
    best = [(0.0, 0)]
    # The same pair for segmentations ending in an out-of-vocabulary word, which can still be extended.
    unknown = (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(unknown, (best[-1][0] + log_total, end - 1))
        unknown = (cost + letter_cost, start)
        starts = (
            start
            for start in range(max(end - MAX_WORD_LETTERS, 0), end)
            if name[start:end] in counts
        )
        known = (
            (best[start][0] + log_total - math.log(counts[name[start:end]]), start)
            for start in starts
        )
        best.append(min([unknown, *known]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def with_log_odds(examples: DataFrame, smoothing: float) -> DataFrame:
    """Fit multinomial naive Bayes on materialized ``examples`` (row, words, label); add positive-class ``log_odds``."""
    num_words, label = F.size("words"), F.col("label")
    num_blocked, num_allowed, blocked_words, allowed_words = examples.agg(
        F.count_if(label),
        F.count_if(~label),
        F.sum(F.when(label, num_words)),
        F.sum(F.when(~label, num_words)),
    ).first()
    if not num_blocked or not num_allowed:
        return examples.withColumn(
            "log_odds", F.lit(math.inf if num_blocked else -math.inf)
        )

    # Smoothing is proportional to each class's word count, so the class totals cancel out of the likelihood ratio.
    share = max(blocked_words, 1) / (max(blocked_words, 1) + max(allowed_words, 1))
    weight = F.log1p(F.count_if(label) / (smoothing * share)) - F.log1p(
        F.count_if(~label) / (smoothing * (1 - share))
    )
    occurrences = examples.select("row", "label", F.explode("words").alias("word"))
    weights = materialize(occurrences.groupBy("word").agg(weight.alias("weight")))
    weighted = lookup_join(occurrences, weights, ["word"], ["row"])
    evidence = weighted.groupBy("row").agg(
        F.round(F.sum("weight"), 9).alias("evidence")
    )
    log_odds = F.coalesce("evidence", F.lit(0.0)) + math.log(num_blocked / num_allowed)
    return (
        examples.join(evidence, "row", "left")
        .withColumn("log_odds", log_odds)
        .drop("evidence")
    )


def _substrings(names: pa.Array) -> pa.Array:
    lengths = range(1, MAX_WORD_LETTERS + 1)
    substrings = (
        {name[i : i + n] for i in range(len(name)) for n in lengths}
        for name in names.to_pylist()
    )
    return pa.array(map(sorted, substrings), pa.list_(pa.string()))
