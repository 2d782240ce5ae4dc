"""Batch encoding of texts into token ids with a Hugging Face tokenizer."""

from __future__ import annotations

import codecs
import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
    texts_from_bytes,
)

_REMEMBERED_BYTES = 16 << 20

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Latin, Greek or Cyrillic letters with an optional leading space, which the pre-tokenizer regex never splits.
_LETTERS_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# Byte-level BPE maps printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, caching them per distinct word.

    Byte-level BPE never merges across pre-tokenizer boundaries, so a text can safely be split at
    any of them. Only boundaries that can be determined from two adjacent bytes are used. For other
    tokenizer types, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_words = _splits_like_byte_level_bpe(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets that delimit each text."""
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            _mark_word_boundaries(data, is_boundary)
        boundaries = np.flatnonzero(is_boundary)
        dictionary_array = texts_from_bytes(data, boundaries).dictionary_encode()
        cache_indices = self._look_up(dictionary_array.dictionary)
        codes = dictionary_array.indices.to_numpy()
        token_counts = self._sizes[cache_indices][codes]
        ids = self._ids[
            concat_ranges(
                sizes_to_offsets(self._sizes)[cache_indices][codes], token_counts
            )
        ]
        return (
            ids,
            sizes_to_offsets(token_counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[
            pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        ] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids, token_counts = self._encode_words(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate(
            [self._sizes, token_counts]
        )
        return cache_indices[:-1]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word token counts. Letter-only words bypass the pre-tokenizer."""
        fast_path_mask = self._cuts_words & pc.match_substring_regex(
            words, _LETTERS_PATTERN
        ).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, use_fast_path in zip(
            words.to_numpy(zero_copy_only=False).tolist(), fast_path_mask.tolist()
        ):
            if use_fast_path:
                ids += [
                    token.id
                    for token in tokenize(
                        codecs.charmap_decode(word.encode(), "strict", _BYTE_SYMBOLS)[0]
                    )
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.diff(offsets)


def _splits_like_byte_level_bpe(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_split_safe = all(
        token["content"].startswith("<")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and set(token["content"]).isdisjoint(string.whitespace + ".,")
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and added_tokens_are_split_safe
    )


def _mark_word_boundaries(data: np.ndarray, is_boundary: np.ndarray) -> None:
    """Mark unambiguous word starts in place in ``is_boundary``, which already marks the start of each text."""
    current_bytes, next_bytes = data[:-1], data[1:]
    # "<" may start a special token, and the whitespace before a special token must not be split.
    is_word_start = _byte_class(bytes(range(0x21, 0x100))) & ~_byte_class(
        _UNICODE_SPACE_LEAD_BYTES + b"<"
    )
    is_last_space = (
        _byte_class(string.whitespace.encode())[current_bytes]
        & is_word_start[next_bytes]
        & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_space
    is_boundary[1:-1] |= is_last_space & (current_bytes != ord(" "))
    punctuation_indices = np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[
        punctuation_indices[
            _byte_class(string.ascii_letters.encode())[
                current_bytes[punctuation_indices]
            ]
        ]
        + 1
    ] = True


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))
