"""Text tokenization using a ``tokenizers`` definition file."""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from couponcast.llm.arrays import lengths_to_offsets, pack_ragged, unpack_ragged

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Size limit of each Python worker's fragment cache, in bytes of fragment text.
MAX_REMEMBERED = 2**23
# Encode in large batches: the larger the batch, the lower the fraction of distinct fragments.
ENCODER_SLICE = {"max_bytes": 2**23, "max_rows": 100_000}

# An optional space followed by letters from ASCII, Latin-1 and the two Latin Extended blocks.
_LATIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"
# A byte-level vocabulary maps printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLING = [
    0x100 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``$TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer definition. Jobs broadcast it, so executors don't need the file."""
    return resolve_vocabulary_path(path, DEFAULT_TOKENIZER).read_text(encoding="utf-8")


def crc32_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each sequence in a ragged array, with ids encoded as little-endian uint32."""
    ids = np.ascontiguousarray(ids, ID_TYPE)
    return np.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in itertools.pairwise(offsets.tolist())
        ],
        np.int64,
    )


class Encoder:
    """Batch encoder that exactly matches ``Tokenizer.encode`` with no special tokens added.

    Special token strings in the input are encoded as plain text.

    Byte-level BPE never merges across the start of a word, so texts are split there and each distinct fragment is
    encoded once, which is several times faster. Other tokenizer types encode each text in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_fragment = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and not (
                tokenizer.model.continuing_subword_prefix
                or tokenizer.model.end_of_word_suffix
            )
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # A byte-level vocabulary uses one character per byte, so a token's length is its size in bytes.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )
        self._known = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` as a ragged array of token ids, appending ``end_id`` to each. Texts must not be null."""
        ids, offsets = (
            self._encode_cut(texts)
            if self._by_fragment
            else unpack_ragged(self._encode_whole(texts), ID_TYPE)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(text_ids, ID_TYPE).tobytes() for text_ids in ids], pa.binary()
        )

    def _encode_cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack_ragged(texts)
        boundaries = _fragment_offsets(data, text_offsets)
        num_cached = len(self._known)
        # Put cached fragments first so they keep their dictionary indices and new fragments are appended.
        encoded = pa.concat_arrays(
            [self._known, pack_ragged(data, boundaries)]
        ).dictionary_encode()
        id_lookup = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_new(encoded.dictionary[num_cached:].cast(pa.string())),
            ]
        )
        # Frequent fragments tend to appear early, so evict the newest entries first.
        sizes = unpack_ragged(encoded.dictionary)[1][1:]
        cutoff = (
            np.searchsorted(sizes, MAX_REMEMBERED * 3 // 4)
            if sizes.max(initial=0) > MAX_REMEMBERED
            else len(sizes)
        )
        self._known, self._known_ids = encoded.dictionary[:cutoff], id_lookup[:cutoff]
        ids, offsets = unpack_ragged(
            id_lookup.take(encoded.indices[num_cached:]), ID_TYPE
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_new(self, fragments: pa.Array) -> pa.Array:
        """Encode uncached fragments. The pre-tokenizer never splits plain words, so they skip it for a 2x speedup."""
        is_word = pc.match_substring_regex(fragments, _LATIN_WORD)
        data, offsets = unpack_ragged(fragments.filter(is_word))
        mapped = data.tobytes().decode("latin-1").translate(_BYTE_SPELLING)
        tokenize = self._tokenizer.model.tokenize
        words = (
            mapped[start:end] for start, end in itertools.pairwise(offsets.tolist())
        )
        ids = np.array(
            [token.id for word in words for token in tokenize(word)], ID_TYPE
        )
        word_ids = pack_ragged(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        other_ids = self._encode_whole(fragments.filter(pc.invert(is_word)))
        # The concatenation is in stable-sort order by ``is_word``; invert that permutation to restore the input order.
        return pa.concat_arrays([other_ids, word_ids]).take(
            pc.sort_indices(pc.sort_indices(is_word))
        )


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the cached encoder shared by all tasks in a Python worker."""
    return Encoder(definition)


def _fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets in UTF-8 texts where the byte-level pre-tokenizer is guaranteed to split."""
    # Lead bytes of characters that can't be whitespace. Non-ASCII whitespace starts with C2, E1, E2 or E3.
    is_non_space = (
        ((data > 0x20) & (data < 0x7F))
        | ((data >= 0xC3) & (data <= 0xE0))
        | (data >= 0xE4)
    )
    is_non_space[text_offsets[text_offsets < len(data)]] = False
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punct_or_digit = (data >= ord("!")) & (data <= ord("@"))
    is_last_space = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_last_newline = (data[:-1] == ord("\n")) & is_non_space[1:]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_last_space | is_last_newline
    is_boundary[1:-1] |= is_last_newline | (is_letter[:-1] & is_punct_or_digit[1:])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
