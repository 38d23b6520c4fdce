"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Articles and auxiliary verbs are common in prose but rare in menus, banners and link lists. A spot signature combines
one such anchor with a short chain of the content words that follow it, so a fingerprint captures a page's body text
and ignores its boilerplate.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponcast.llm import overlap
from couponcast.llm.arrays import (
    TokenizedTexts,
    parent_indices,
    splitmix64,
    hash_strings,
)
from couponcast.llm.bags import Bags
from couponcast.llm.frames import sanitize_text
from couponcast.llm.graph import connected_components
from couponcast.llm.tasks import map_slices, make_text_udf
from couponcast.session import materialize

# Articles and auxiliary verbs in English, French, German and Spanish, one language per line.
ANCHORS = frozenset("""
    a an the is are was were be been has have had do does did can will
    le la les un une des du est sont ont
    der die das den dem ein eine ist sind war hat wird
    el los las una es son fue ha
    """.split())
# Other function words in the same languages, skipped when building a chain.
STOP_WORDS = frozenset("""
    and or but of to in on at by for from with as that this it not he she they we you
    et ou de à au aux en dans sur par pour avec que qui ne pas ce il elle
    und oder von zu im auf mit für als sich nicht auch er sie
    y o del al con por para se no su lo como
    """.split())
# Signatures are sparse and each spans several words, so one edit lowers similarity far more than with word shingles.
THRESHOLD = 0.45
# Anchor-based signatures require a minimum anchor count and density. Prose has about one anchor per eight words,
# and a smaller number could all come from a single footer.
MIN_SPOTS = 8
MAX_WORDS_PER_SPOT = 20
# A text below this multiple of its required anchor count may have a near duplicate with too few anchors.
NARROW_MARGIN = 1.5

_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…"


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from each anchor and every ``spot_distance``-th content word after it, up to ``chain_length``."""

    anchors: frozenset[str] = ANCHORS
    stop_words: frozenset[str] = STOP_WORDS
    spot_distance: int = 2
    chain_length: int = 3

    def fingerprint(self, text: Column | str) -> Column:
        """Return the multiset of spot signatures for the full text, as an array of longs for ``overlap.jaccard``.

        Case and surrounding punctuation are ignored, and chains are truncated at the end of the text. Anchors with an
        empty chain are skipped. Texts with too few anchors for their length fall back to one signature per word, so
        short texts, lists and unknown languages don't falsely match. Null, empty and blank texts have an empty
        fingerprint.
        """
        return make_text_udf(lambda texts: self.bags(texts).as_sets(), "array<long>")(
            sanitize_text(text)
        )

    def classes(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Cluster ``docs`` (doc_id, text), returning doc_id, ``class_id``, ``kept`` and the text ``digest`` per row.

        Clusters are the connected components of fingerprint pairs with similarity of at least ``threshold``, with no
        false negatives. A cluster's id is its lowest doc_id, and that document is marked ``kept``. Only fingerprints in
        adjacent length partitions that share a rare signature are compared. A text with barely enough anchors also gets
        a per-word fallback fingerprint, so it still matches a near duplicate that has too few.

        Texts with an empty fingerprint form one cluster. Null ids sort last, and ties on id are broken by digest.
        Duplicate rows get identical results, other columns are ignored, and empty input returns no rows.
        """
        overlap.validate_threshold(threshold)

        def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            primary, fallback = (
                bags.as_sets() for bags in self._readings(batch["text"])
            )
            return (
                batch.drop_columns("text")
                .append_column("bag", primary)
                .append_column("spare", fallback)
            )

        digest = overlap.text_digest().alias("digest")
        rows = docs.select(
            F.col("doc_id").cast("long"), digest, sanitize_text().alias("text")
        )
        documents = materialize(
            map_slices(
                rows,
                fingerprint_batch,
                "doc_id long, digest binary, bag array<long>, spare array<long>",
            )
        )
        bag_columns = {
            "bag": F.expr("if(size(bag) > 0, bag, array(0L))"),
            "spare": F.col("spare"),
        }
        unique_texts = overlap.deduplicate_texts(documents, bag_columns)
        # Each fallback bag is a separate node with a negative id and an initial edge to its text's node.
        fallbacks = unique_texts.where("size(spare) > 0").selectExpr(
            "-1 - node AS node", "node AS other", "spare AS bag"
        )
        bags = unique_texts.select("node", "bag").union(fallbacks.drop("other"))
        prefix_index = overlap.build_prefix_index(bags, threshold)
        star_edges = overlap.build_star_edges(
            overlap.drop_singleton_buckets(
                prefix_index.where("indexed").select("bucket", "node")
            )
        )
        components = connected_components(
            overlap.verified(star_edges, bags, threshold).union(fallbacks.drop("bag"))
        )
        edges = components.union(
            overlap.find_remaining_edges(prefix_index, bags, components, threshold)
        )
        return overlap.assign_document_clusters(
            documents, unique_texts, connected_components(edges)
        )

    def bags(self, texts: pa.Array) -> Bags:
        """Compute the spot signatures of ``texts``, which must not contain nulls."""
        return self._readings(texts)[0]

    def _readings(self, texts: pa.Array) -> tuple[Bags, Bags]:
        """Return each text's primary signatures, and per-word fallback signatures if it has barely enough anchors."""
        words = TokenizedTexts.of(texts)
        normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), _PUNCTUATION)
        hashes = hash_strings(
            pc.if_else(pc.equal(normalized, ""), words.distinct, normalized)
        )[words.codes]
        text_indices = parent_indices(words.offsets)
        is_anchor = _is_in_vocabulary(normalized, self.anchors)[words.codes]
        is_content = ~_is_in_vocabulary(
            normalized, self.anchors | self.stop_words | {""}
        )[words.codes]
        content_positions = np.append(np.flatnonzero(is_content), len(hashes))
        last_content_index = np.cumsum(is_content) - 1

        def get_chain_hashes(
            spots: np.ndarray, step: int
        ) -> tuple[np.ndarray, np.ndarray]:
            positions = content_positions.take(
                last_content_index[spots] + step * self.spot_distance, mode="clip"
            )
            return (
                hashes.take(positions, mode="clip"),
                positions < words.offsets[text_indices[spots] + 1],
            )

        def build_signatures(is_spot: np.ndarray) -> Bags:
            spots = np.flatnonzero(is_spot)
            signatures = hashes[spots]
            for step in range(1, self.chain_length + 1):
                chain_hashes, in_bounds = get_chain_hashes(spots, step)
                signatures = np.where(
                    in_bounds, splitmix64(signatures) ^ chain_hashes, signatures
                )
            return Bags.counting(signatures, np.searchsorted(spots, words.offsets))

        anchor_positions = np.flatnonzero(is_anchor)
        is_anchor[anchor_positions] = get_chain_hashes(anchor_positions, 1)[1]
        anchor_counts = np.bincount(text_indices[is_anchor], minlength=len(texts))
        min_anchors = np.maximum(np.diff(words.offsets) / MAX_WORDS_PER_SPOT, MIN_SPOTS)
        too_few_anchors = anchor_counts < min_anchors
        is_borderline = ~too_few_anchors & (anchor_counts < NARROW_MARGIN * min_anchors)
        return build_signatures(
            is_anchor | too_few_anchors[text_indices]
        ), build_signatures(is_borderline[text_indices])


def _is_in_vocabulary(words: pa.Array, vocabulary: frozenset[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(vocabulary, words.type)).to_numpy(
        zero_copy_only=False
    )
