"""Quality filtering without hand-tuned thresholds per statistic: outliers within a peer group are dropped.

Only built-in SQL functions and aggregates are used, so no Python runs on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.llm import frames, robust
from couponcast.operators.joins import lookup_join
from couponcast.session import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW_WORDS = 5

# Document features, each mapped to its minimum standard deviation. Log and square-root transforms make lengths and
# ratios approximately normal.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.025,
    "sqrt((n_non_letters - n_symbols) / word_chars)": 0.05,
    "sqrt(n_stutters / n_words)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.1,
}
# Word length, capitals and punctuation vary more in short clean texts, so at this word count their variance is taken
# to be twice the peer group's. Symbols, consecutive repeated words and duplicate lines are rare in clean texts of any
# length and are not adjusted.
NOISY_WORDS = 30
NOISY_AXES = (0, 2, 3)

_NON_LOWERCASE_PATTERN = f"[^{string.ascii_lowercase}{string.whitespace}]+"


@dataclass(frozen=True)
class QualityRules:
    """Two base rules, followed by a robust outlier test on the documents that pass them.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    its words are in repeated n-grams. It is an outlier if the distance of its ``STATISTICS`` from its peer group's
    minimum covariance determinant (MCD) estimate has a tail probability below ``tail`` under a normal distribution.
    The peer group is the documents with the same language and source. Groups smaller than ``min_peers`` fall back to
    the language, and then to the whole corpus. A corpus smaller than that has no outliers.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    tail: float = 1e-9
    min_peers: int = 50

    def judge(self, docs: DataFrame) -> DataFrame:
        """Evaluate the rules on each row of ``docs`` (doc_id, text, lang, source).

        The result has doc_id, ``COUNT_COLUMNS``, base_failed, kept, distance and key. ``distance`` is the squared
        Mahalanobis distance, or null if the base rules failed or there are too few peers. Null or empty texts have no
        words and fail the base rules. A null language or source is treated as a distinct value. Duplicate rows are all
        counted and get identical results, other columns are ignored, and empty input returns no rows.
        """
        text_counts = materialize(
            compute_text_counts(
                docs.select("doc_id", "text", _row_key(), _peer_group_keys())
            )
        )
        too_short = F.col("n_words") < max(self.min_words, 1)
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        features = text_counts.withColumn("base_failed", too_short | too_repetitive)
        features = features.withColumn(
            "point", F.when(~F.col("base_failed"), F.array(*map(F.expr, STATISTICS)))
        )
        passed = features.where(~F.col("base_failed"))

        peer_groups = self._choose_peers(passed)
        active_groups = frames.broadcast_if_small(
            materialize(peer_groups.select("group").distinct())
        )
        points = materialize(
            passed.select(F.explode("groups").alias("group"), "point").join(
                active_groups, "group"
            )
        )
        estimates = robust.fit_robust_estimates(points, list(STATISTICS.values()))

        length_weight = f"sqrt(n_words / (n_words + {NOISY_WORDS}))"
        weights = [
            length_weight if axis in NOISY_AXES else "1"
            for axis in range(len(STATISTICS))
        ]
        scored = robust.with_mahalanobis_distance(
            lookup_join(features, peer_groups, ["groups"], ["key"]),
            estimates,
            len(STATISTICS),
            weights,
        )
        is_outlier = F.col("distance") > robust.chi_square_quantile(
            1 - self.tail, len(STATISTICS)
        )
        is_kept = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
        return scored.select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            is_kept.alias("kept"),
            "distance",
            "key",
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` that ``judge`` marks as kept, preserving all columns."""
        rejected_keys = materialize(
            self.judge(docs).where("NOT kept").select("key").distinct()
        )
        return frames.unwrap_columns(
            frames.wrap_columns(docs, key=_row_key()).join(
                frames.broadcast_if_small(rejected_keys), "key", "anti"
            )
        )

    def _choose_peers(self, df: DataFrame) -> DataFrame:
        """Map each ``groups`` array to its first ``group`` with at least ``min_peers`` rows."""
        group_counts = materialize(df.groupBy("groups").count())
        candidates = group_counts.select(
            "groups", "count", F.posexplode("groups").alias("level", "group")
        )
        eligible = materialize(
            candidates.groupBy("group")
            .agg(F.sum("count").alias("n"))
            .where(F.col("n") >= self.min_peers)
        )
        return materialize(
            candidates.join(eligible, "group")
            .groupBy("groups")
            .agg(F.min_by("group", "level").alias("group"))
        )


def compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with counts computed over the full text.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a repeated 5-gram, and ``n_stutters`` counts words equal to the preceding word.
    """
    text = F.col("text")
    other_columns = [name for name in df.columns if name != "text"]
    tokenized = df.withColumn("text", frames.sanitize_text()).select(
        *other_columns,
        frames.split_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        ).alias("lines"),
        # Strip ASCII lowercase and whitespace so the character class counts only scan the few remaining characters.
        F.concat_ws(
            "", F.regexp_extract_all(text, F.lit(_NON_LOWERCASE_PATTERN), 0)
        ).alias("unusual"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.length(F.regexp_replace("unusual", "[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace("unusual", r"\P{Lu}+", "")),
        "n_non_letters": F.length(F.regexp_replace("unusual", r"[\p{L}\p{M}]+", "")),
        "n_stutters": F.size(
            F.filter("words", lambda word, i: word == F.get("words", i - 1))
        ),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return tokenized.select(
        *other_columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. N-grams are compared by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, i - 1)["hash"], F.get(sorted_ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("start")),
        )
        n_covered = _evaluate_once(
            _evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_covered
        ).otherwise(0)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        ),
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, _evaluate_once(hashes, count_from_hashes)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element inside a higher-order function."""
    return F.transform(F.array(value), func)[0]


def _peer_group_keys() -> Column:
    """Build the row's peer group keys: language and source, language only, and the whole corpus."""
    language, source = ((F.isnull(name), name) for name in ("lang", "source"))
    return F.array(
        F.xxhash64(*language, *source), F.xxhash64(*language), F.lit(0)
    ).alias("groups")


def _row_key() -> Column:
    """Build a join key that distinguishes rows whose results could differ, even with null or duplicate ids."""
    return F.struct(
        "doc_id", F.xxhash64(_peer_group_keys()[0], "text").alias("content")
    ).alias("key")
