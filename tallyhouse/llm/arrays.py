"""NumPy helpers for ragged arrays, spans and hashes. Spans are half-open: ``[start, end)``."""

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = (values ^ (values >> 30)) * _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window ``hashes[n:n + window_size]``."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        combined = hashes[:-step] * _FIRST
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined
        current_size = current_size + step
    return mix(hashes)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[n]`` consecutive integers starting at ``starts[n]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each group; groups may be empty."""
    return np.diff(counts_to_offsets(values)[offsets])


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(is_first(values)), len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_spans(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
