"""Tokenize texts and split long documents into chunks."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    group_indices,
    concat_ranges,
    sum_by_group,
)
from tallyhouse.llm.tasks import to_list_array
from tallyhouse.llm.texts import Texts, byte_class

_BLANK_BYTE_CLASS = byte_class(b" \n")
# UTF-8 lead bytes that never start a whitespace character.
_NON_SPACE_LEAD_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_CONTINUATION_BYTE_CLASS = byte_class(range(0x80, 0xC0))
# Indexed by code point. Code points from 0xC0 take two bytes in UTF-8, with lead byte 0xC3.
_IS_LETTER = np.array([chr(code_point).isalpha() for code_point in range(256)])
_PUNCTUATION_BYTE_CLASS = byte_class(b".,;:!?#$%&*)")
_PROBE_TEXT = (
    "It's odd.\n\n\nTwo   gaps , ok?! (fin). 12,5\tñandú\xa0 é 中文;\n ΟΔΟΣ end. \n"
)
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_BATCH = 1024


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, read once and broadcast so that executors do not need the file."""

    definition: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load and broadcast a ``tokenizers`` JSON file from the submitting machine."""
        return cls(spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")))

    def token_id(self, token: str) -> int | None:
        """Return the id of a token, or None if it is not in the vocabulary."""
        return _load_tokenizer(self.definition.value).token_to_id(token)

    def encoder(self, specials_as_text: bool) -> "Encoder":
        """Return the cached encoder shared by all tasks on this Python worker."""
        return _get_encoder(self.definition.value, specials_as_text)

    def offset_encoder(self, markers: tuple[str, ...]) -> "OffsetEncoder":
        """Like :meth:`encoder`, but with offsets and with ``markers`` added as special tokens."""
        return _get_offset_encoder(self.definition.value, markers)


class _TokenizedParts(NamedTuple):
    """Flattened token ``values``, with ``counts`` parts per text and ``lengths`` tokens per part."""

    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    values: np.ndarray


class Encoder:
    """Tokenizer wrapper that caches tokens per word and returns the same ids as full-text encoding.

    Texts are split at the boundaries that word-splitting tokenizers already use. If splitting
    changes the encoding of a probe text, the encoder falls back to encoding whole texts.
    """

    _VALUES_PER_TOKEN = 1

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.id_type = np.dtype(
            "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._known_words = pa.array([], pa.large_binary())
        self._known_tokens = self._encode_words(self._known_words)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # Whitespace before an added token is encoded as one trailing run, so do not split it.
        self._word_starts = byte_class(
            _NON_SPACE_LEAD_BYTES - {token.encode()[0] for token in added_tokens}
        )
        probe = Texts(
            [
                "   ".join(
                    [
                        _PROBE_TEXT,
                        *added_tokens,
                        "a".join(["", *added_tokens, _PROBE_TEXT]),
                    ]
                ).encode()
            ]
        )
        self.cuts_words = np.array_equal(
            self._joined(probe, self._by_words(probe)),
            self._joined(probe, self._whole(probe)),
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all texts and the token count of each text."""
        parts = self._by_words(texts) if self.cuts_words else self._whole(texts)
        return self._joined(texts, parts), sum_by_group(
            parts.lengths, counts_to_offsets(parts.counts)
        )

    def _tokens(self, encoding: Encoding) -> np.ndarray:
        """Convert an encoding to an array with one row per token."""
        return np.array(encoding.ids, self.id_type)[:, None]

    def _joined(self, texts: Texts, parts: _TokenizedParts) -> np.ndarray:
        return parts.values

    def _whole(self, texts: Texts) -> _TokenizedParts:
        strings = (text.decode(errors="replace") for text in texts.items)
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        tokens = list(map(self._tokens, encodings))
        lengths = np.fromiter(map(len, tokens), np.int64)
        return _TokenizedParts(
            np.ones_like(lengths), texts.starts, lengths, np.concatenate(tokens).ravel()
        )

    def _by_words(self, texts: Texts) -> _TokenizedParts:
        boundaries = _find_word_boundaries(texts, self._word_starts)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(texts.buffer)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        start_indices = np.searchsorted(boundaries, texts.starts)
        counts = np.searchsorted(boundaries, texts.ends) - start_indices
        word_indices = concat_ranges(start_indices, counts)
        word_tokens = self._look_up(words.dictionary).take(
            words.indices.take(word_indices)
        )
        lengths = np.diff(word_tokens.offsets.to_numpy()) // self._VALUES_PER_TOKEN
        return _TokenizedParts(
            counts, boundaries[word_indices], lengths, word_tokens.values.to_numpy()
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the tokens of each word, encoding cache misses. ``words`` must be distinct."""
        indices = pc.index_in(self._known_words, words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        encoded_batches = [
            self._encode_words(new_words.slice(start, _WORDS_PER_BATCH))
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        ]
        word_tokens = pa.concat_arrays(
            [self._known_tokens.filter(indices.is_valid()), *encoded_batches]
        )
        # Frequent words are cached early, so no eviction is needed once the cache is full.
        if self._known_words.nbytes + self._known_tokens.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_tokens = pa.concat_arrays(
                [self._known_tokens, *encoded_batches]
            )
        return word_tokens.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            self._tokens(encoding).ravel(),
            self._VALUES_PER_TOKEN * counts_to_offsets(counts),
        )


class OffsetEncoder(Encoder):
    """Encoder that returns an ``(id, start, end)`` row per token, using the tokenizer's offsets.

    Texts must be valid UTF-8. Offsets are code point positions in the concatenated texts.
    """

    _VALUES_PER_TOKEN = 3

    def _tokens(self, encoding: Encoding) -> np.ndarray:
        offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int32).reshape(
            -1, 2
        )
        return np.column_stack([np.array(encoding.ids, np.int32), offsets])

    def _joined(self, texts: Texts, parts: _TokenizedParts) -> np.ndarray:
        continuation_counts = np.searchsorted(
            np.flatnonzero(texts.flags(_CONTINUATION_BYTE_CLASS)), parts.starts
        )
        separator_counts = group_indices(parts.counts) + 1
        char_offsets = (parts.starts - continuation_counts - separator_counts).astype(
            np.int32
        )
        tokens = parts.values.reshape(-1, self._VALUES_PER_TOKEN).copy(order="F")
        tokens[:, 1:] += np.repeat(char_offsets, parts.lengths)[:, None]
        return tokens


@dataclass(frozen=True)
class Pieces:
    """Documents chunked without truncation: chunk ``n`` is ``ids[bounds[n]:bounds[n + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    document: np.ndarray
    number: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, encoder: Encoder, eos_id: int, max_length: int
    ) -> "Pieces":
        """Encode each text, append ``eos_id`` and split into chunks of up to ``max_length`` ids."""
        ids, counts = encoder.encode(texts)
        ids = np.insert(ids, np.cumsum(counts), eos_id)
        counts = counts + 1
        chunk_counts = -(-counts // max_length)
        doc_indices = group_indices(chunk_counts)
        chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(
            counts[doc_indices] - chunk_indices * max_length, max_length
        )
        return cls(ids, counts_to_offsets(lengths), doc_indices, chunk_indices)

    @property
    def lengths(self) -> np.ndarray:
        """The number of token ids in each chunk."""
        return np.diff(self.bounds)


def _find_word_boundaries(texts: Texts, word_start_class: bytes) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits fall before the space or newline that precedes a word, also after it if it is a
    newline, and before punctuation that follows a letter.
    """
    data = np.frombuffer(texts.buffer, np.uint8)
    is_boundary = np.zeros(len(texts.buffer), bool)
    is_boundary[:-1] = (
        texts.flags(_BLANK_BYTE_CLASS)[:-1] & texts.flags(word_start_class)[1:]
    )
    is_boundary[1:] |= is_boundary[:-1] & (data[:-1] == ord("\n"))
    punct_offsets = np.flatnonzero(texts.flags(_PUNCTUATION_BYTE_CLASS))
    prev_bytes = data[punct_offsets - 1].astype(np.int64)
    is_accented = data[punct_offsets - 2] == 0xC3
    is_boundary[
        punct_offsets[
            _IS_LETTER[
                np.where(
                    is_accented, prev_bytes | 0x40, prev_bytes * (prev_bytes < 0x80)
                )
            ]
        ]
    ] = True
    is_boundary[texts.starts], is_boundary[texts.ends] = True, True
    return np.flatnonzero(is_boundary)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable post-processing so that no special tokens are added and offsets include spaces.
    tokenizer.post_processor = None
    return tokenizer


@lru_cache(maxsize=1)
def _get_offset_encoder(definition: str, markers: tuple[str, ...]) -> OffsetEncoder:
    tokenizer = _load_tokenizer(definition)
    tokenizer.add_special_tokens(list(markers))
    return OffsetEncoder(tokenizer)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, specials_as_text: bool) -> Encoder:
    tokenizer = _load_tokenizer(definition)
    tokenizer.encode_special_tokens = specials_as_text
    return Encoder(tokenizer)
