"""Vectorised word splitting and shingling over texts stored in one contiguous byte buffer."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import counts_to_offsets, mix, concat_ranges, window_hashes

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPANS_PER_BATCH = 1 << 15


def byte_class(members: Iterable[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


NOT_WHITE_SPACE = byte_class(set(range(256)) - set(WHITE_SPACE))


def to_utf8_bytes(column) -> list[bytes]:
    """Convert an Arrow text column to a list of bytes, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Texts:
    """Concatenated texts. Text ``i`` is ``buffer[starts[i]:ends[i]]``, surrounded by newlines."""

    def __init__(self, items: list[bytes]):
        self.items = items
        self.buffer = b"\n".join([b"", *items, b"\n" * 8])
        self.lengths = np.fromiter(map(len, items), np.int64, len(items))
        self.ends = np.cumsum(self.lengths + 1)
        self.starts = self.ends - self.lengths

    @classmethod
    def of(cls, column, lower: bool = False) -> "Texts":
        """Build from an Arrow column, optionally lowercasing ASCII letters."""
        items = to_utf8_bytes(column)
        return cls([item.lower() for item in items] if lower else items)

    def flags(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the buffer bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.buffer.translate(byte_table), bool)

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that group ascending buffer ``positions`` by text."""
        return np.append(np.searchsorted(positions, self.starts), len(positions))

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        buffer = self.buffer
        return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def octets(self, positions, lengths) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) at each position as a little-endian uint64."""
        strided_view = np.ndarray(
            len(self.buffer) - 7, "<u8", self.buffer, strides=(1,)
        )
        return strided_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes."""
        hashes = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
            batch = slice(batch_start, batch_start + _SPANS_PER_BATCH)
            hashes[batch] = self._hashes(starts[batch], ends[batch] - starts[batch])
        return hashes

    def _hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        hashes = mix(self.octets(starts, lengths)) + lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), n_extra_chunks)
        chunks = self.octets(starts[span_idx] + offsets, lengths[span_idx] - offsets)
        chunk_hashes = mix(mix(chunks) + offsets.astype(np.uint64))
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(n_extra_chunks)[:-1]
        )
        return mix(hashes)


class Words:
    """Words indexed consecutively across texts. Text ``i`` has ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Texts, word_byte_table: bytes = NOT_WHITE_SPACE):
        self.texts = texts
        self._inside = texts.flags(word_byte_table)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = texts.bounds(self.starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start indices, hashes and per-text counts of all ``width``-word n-grams."""
        counts = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return starts, window_hashes(self.hashes, width)[starts], counts

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`windows`, but pad a text of 1 to ``width - 1`` words to one full window."""
        padded_counts = np.where(self.counts > 0, np.maximum(self.counts, width), 0)
        padded = np.insert(
            self.hashes, np.repeat(self.bounds[1:], padded_counts - self.counts), 0
        )
        counts = np.maximum(padded_counts - width + 1, 0)
        hashes = window_hashes(padded, width)[
            concat_ranges(counts_to_offsets(padded_counts)[:-1], counts)
        ]
        return concat_ranges(self.bounds[:-1], counts), hashes, counts

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return each span's words joined by single spaces. Spans must be non-empty."""
        normalised, offsets = self._spaced
        byte_spans = zip(offsets[starts].tolist(), offsets[ends].tolist())
        return [normalised[start : end - 1] for start, end in byte_spans]

    @cached_property
    def _spaced(self) -> tuple[bytes, np.ndarray]:
        data = np.frombuffer(self.texts.buffer, np.uint8).copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), counts_to_offsets(self.ends - self.starts + 1)
