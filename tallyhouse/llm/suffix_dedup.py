"""Byte-level substring deduplication using a distributed merge sort of suffixes.

Each block of documents sorts its suffixes and shuffles them as front-coded runs to buckets,
hash-partitioned by their leading bytes. Each bucket merges its runs with a loser tree, which also
yields the longest common prefix (LCP) of adjacent suffixes, and scans the result for duplicates.
Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (IPDPS 2020).
Three optimisations keep the shuffle close to the input size without changing the result:

* Sparse suffix array. Each window of ``length`` bytes selects an anchor (a minimizer) from its
  content alone, so identical windows select the same anchor and adjacent windows usually share one.
  Only suffixes at anchors are sorted. Each is truncated at the end of its last window and carries
  a lead: the bytes from the start of its first window to the anchor.
* Hash prefilter. As in the paper, duplicate detection on hashes runs first. A suffix is not
  shuffled if its leading bytes, called its core, are unique in the corpus.
* Skew handling. If a core is a hot key, occurring in many different contexts, its windows are
  sorted as separate suffixes. These spread across all buckets, so no task receives the whole key.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.llm import sorted_runs
from tallyhouse.llm.arrays import (
    span_coverage_mask,
    merge_spans,
    mix,
    concat_ranges,
    run_offsets,
    sum_by_group,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, Blocks
from tallyhouse.llm.census import REQUEST_SCHEMA, GlobalKeyAggregator
from tallyhouse.llm.tasks import Columns, to_list_array, map_groups
from tallyhouse.llm.texts import Texts

_UNIQUE, _SHARED, _CROWDED = range(3)
# Sentinel core length: the row's starts and shared fields hold the offsets and lengths of spans
# duplicated within their own block, which the merge passes through unchanged.
_RESOLVED_MARKER = 0
_ANCHORS_PER_BATCH = 1 << 15
_RUN_FIELDS = ("core", "bucket", "starts", "shared", "tails", "leads")
_RUN_SCHEMA = (
    "core int, bucket int, starts array<int>, shared array<int>, "
    "tails array<binary>, leads array<binary>"
)
_REPEAT_SCHEMA = "block int, start long, end long"
_CLEANED_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, "
    "spans array<struct<start: long, end: long>>"
)


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 200,
    crowd: int = 512,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document; matches never cross
    document boundaries. Returns one row per input row with ``doc_id``, ``kept`` (the remaining
    bytes, possibly split mid-character), ``n_bytes``, ``n_removed`` and the maximal removed
    ``spans`` as zero-based, end-exclusive byte offsets. ``crowd`` (the hot key threshold) and
    ``block_bytes`` only affect partitioning.

    Null text is treated as empty, and texts shorter than ``length`` are unchanged. Texts are never
    truncated. IDs are passed through, so they may be null or non-unique; duplicate rows count as
    duplicate text. Other columns are ignored, and empty input gives empty output.
    """
    if length < 2:
        raise ValueError("a repeat needs at least two bytes")
    blocks = Blocks.of(documents, block_bytes)
    sorter = _SuffixSort(length, crowd, blocks.count)
    core_responses = sorter.census.settle(
        blocks.map(sorter.ask_about_cores, REQUEST_SCHEMA)
    )
    window_responses = sorter.census.settle(
        blocks.join(core_responses, sorter.ask_about_crowds, REQUEST_SCHEMA)
    )
    responses = core_responses.withColumn("core", lit(sorter.core)).unionByName(
        window_responses.withColumn("core", lit(length))
    )
    runs = blocks.join(responses, sorter.make_runs, _RUN_SCHEMA)
    repeats = map_groups(runs, ["core", "bucket"], sorter.merge_runs, _REPEAT_SCHEMA)
    return blocks.join(repeats, _remove_duplicate_spans, _CLEANED_SCHEMA).drop("block")


class _Suffixes(NamedTuple):
    """Suffixes spanning ``anchors:ends``, each representing the windows in ``starts:ends``."""

    starts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray

    def take(self, mask: np.ndarray) -> "_Suffixes":
        return _Suffixes(*(offsets[mask] for offsets in self))

    def core_hashes(self, texts: Texts, core_length: int) -> np.ndarray:
        return texts.hashes(self.anchors, self.anchors + core_length)

    def distinct(self, texts: Texts) -> tuple["_Suffixes", "_Suffixes"]:
        """Return the deduplicated suffixes and all occurrences of those that have duplicates."""
        seen: dict[bytes, int] = {}
        strings = texts.slices(self.starts, self.ends)
        first_idx = np.fromiter(
            map(seen.setdefault, strings, range(len(strings))), np.int64
        )
        counts = np.bincount(first_idx, minlength=len(first_idx))
        return self.take(counts > 0), self.take(counts[first_idx] > 1)


@dataclass(frozen=True)
class _SuffixSort:
    """Executor-side steps of the suffix sort, in execution order."""

    length: int
    crowd: int
    buckets: int

    @property
    def core(self) -> int:
        """Core length: the number of bytes from an anchor that all of its windows contain."""
        return max(self.length // 5, 1)

    @property
    def census(self) -> GlobalKeyAggregator:
        return GlobalKeyAggregator(self.buckets, self._judge)

    def ask_about_cores(self, block: pa.Table) -> Columns:
        texts = Texts.of(block["text"])
        suffixes, _ = self._anchored(texts).distinct(texts)
        return self.census.ask(suffixes.core_hashes(texts, self.core))

    def ask_about_crowds(self, block: pa.Table, responses: pa.Table) -> Columns:
        texts = Texts.of(block["text"])
        _, windows, _ = self._triage(texts, responses)
        return self.census.ask(windows.core_hashes(texts, self.length))

    def make_runs(self, block: pa.Table, responses: pa.Table) -> Columns:
        texts = Texts.of(block["text"])
        is_core_response = pc.field("core") == self.core
        suffixes, windows, local_duplicates = self._triage(
            texts, responses.filter(is_core_response)
        )
        hashes = windows.core_hashes(texts, self.length)
        categories = self.census.answers(hashes, responses.filter(~is_core_response))
        windows, duplicate_windows = windows.take(categories != _UNIQUE).distinct(texts)

        starts, ends = merge_spans(
            np.append(local_duplicates.starts, duplicate_windows.starts),
            np.append(local_duplicates.ends, duplicate_windows.ends),
        )
        local_bucket = block["block"][0].as_py()
        rows = [
            (
                _RESOLVED_MARKER,
                local_bucket,
                starts.tolist(),
                (ends - starts).tolist(),
                [],
                [],
            ),
            *self._runs(texts, suffixes, self.core),
            *self._runs(texts, windows, self.length),
        ]
        return dict(zip(_RUN_FIELDS, zip(*rows)))

    def merge_runs(self, runs: pa.Table) -> Columns:
        core_length = runs["core"][0].as_py()
        rows = zip(*(runs[name].to_pylist() for name in ("block", *_RUN_FIELDS[2:])))
        if core_length == _RESOLVED_MARKER:
            repeats = [
                (block, start, start + length)
                for block, starts, lengths, _, _ in rows
                for start, length in zip(starts, lengths)
            ]
        else:
            decoded = [
                sorted_runs.decode(lcps, tails, zip(leads, repeat(block), starts))
                for block, starts, lcps, tails, leads in rows
            ]
            intervals = _find_lcp_intervals(sorted_runs.merge(decoded), core_length)
            repeats = [
                span
                for interval in intervals
                for span in _repeats(interval, self.length)
            ]
        blocks, starts, ends = np.array(repeats, np.int64).reshape(-1, 3).T
        return {"block": blocks, "start": starts, "end": ends}

    def _judge(self, counts: np.ndarray) -> np.ndarray:
        # The threshold allows for one copy of a string per block, as splitting would not help there.
        return np.digitize(counts, [2, max(self.crowd + self.buckets, 2)])

    def _anchored(self, texts: Texts) -> _Suffixes:
        """Anchor each window at its leftmost core whose leading bytes have the minimum hash."""
        n_candidates = self.length - self.core + 1
        anchors = np.empty(max(len(texts.buffer) - self.length - 8, 0), np.int32)
        for start in range(0, len(anchors), _ANCHORS_PER_BATCH):
            end = min(start + _ANCHORS_PER_BATCH, len(anchors))
            sort_keys = (
                mix(texts.octets(slice(start, end + n_candidates - 1), self.core)) << 32
            )
            sort_keys |= np.arange(start, end + n_candidates - 1, dtype=np.uint64)
            anchors[start:end] = _sliding_min(sort_keys, n_candidates).astype(np.uint32)
        has_window = texts.lengths >= self.length
        last_starts = texts.ends[has_window] - self.length
        anchors[
            ~span_coverage_mask(texts.starts[has_window], last_starts + 1, len(anchors))
        ] = -1
        offsets = run_offsets(anchors)
        starts = offsets[:-1]
        suffixes = _Suffixes(
            starts, anchors[starts].astype(np.int64), offsets[1:] - 1 + self.length
        )
        return suffixes.take(suffixes.anchors >= 0)

    def _triage(
        self, texts: Texts, responses: pa.Table
    ) -> tuple[_Suffixes, _Suffixes, _Suffixes]:
        """Return the suffixes to sort, the windows of hot cores, and the block-local duplicates."""
        suffixes, local_duplicates = self._anchored(texts).distinct(texts)
        categories = self.census.answers(
            suffixes.core_hashes(texts, self.core), responses
        )
        skewed = suffixes.take(categories == _CROWDED)
        starts = concat_ranges(
            skewed.starts, skewed.ends - skewed.starts - self.length + 1
        )
        windows = _Suffixes(starts, starts, starts + self.length)
        return suffixes.take(categories == _SHARED), windows, local_duplicates

    def _runs(
        self, texts: Texts, suffixes: _Suffixes, core_length: int
    ) -> Iterator[tuple]:
        buckets = suffixes.core_hashes(texts, core_length) % np.uint64(self.buckets)
        strings = texts.slices(suffixes.anchors, suffixes.ends)
        leads = texts.slices(suffixes.starts, suffixes.anchors)
        entries = sorted(
            zip(buckets.tolist(), strings, leads, suffixes.starts.tolist())
        )
        offsets = run_offsets(np.sort(buckets)).tolist()
        for start, end in zip(offsets, offsets[1:]):
            (bucket, *_), strings, leads, starts = zip(*entries[start:end])
            yield core_length, bucket, starts, *sorted_runs.front_code(strings), leads


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_lcp_intervals(
    entries: Iterable[sorted_runs.Entry], core_length: int
) -> Iterator[list]:
    """Yield groups of two or more consecutive sorted suffixes that share a core."""
    interval = []
    for entry in entries:
        if entry[0] < core_length:
            if len(interval) > 1:
                yield interval
            interval = []
        interval.append(entry)
    if len(interval) > 1:
        yield interval


def _repeats(
    interval: list[sorted_runs.Entry], length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the span covered by each suffix's duplicate windows, which all overlap at the core.

    A duplicate window ends within the common prefix of its suffix and an adjacent one. The leads
    usually match too; individual windows are compared only when they differ.
    """
    lcps = [*(entry[0] for entry in interval), 0]
    candidates = [
        lead + suffix[: max(prev_lcp, next_lcp)]
        for (prev_lcp, suffix, (lead, _, _)), next_lcp in zip(interval, lcps[1:])
    ]
    candidate_counts = Counter(candidates)
    windows, window_counts = {}, Counter()
    if min(candidate_counts.values()) == 1:
        for candidate in candidate_counts:
            windows[candidate] = [
                candidate[i : i + length] for i in range(len(candidate) - length + 1)
            ]
            window_counts.update(windows[candidate])
    for candidate, (_, _, (_, block, start)) in zip(candidates, interval):
        if candidate_counts[candidate] == 1:
            if matches := [
                i
                for i, window in enumerate(windows[candidate])
                if window_counts[window] > 1
            ]:
                yield block, start + matches[0], start + matches[-1] + length
        elif len(candidate) >= length:
            yield block, start, start + len(candidate)


def _remove_duplicate_spans(block: pa.Table, repeats: pa.Table) -> Columns:
    texts = Texts.of(block["text"])
    starts, ends = merge_spans(repeats["start"].to_numpy(), repeats["end"].to_numpy())
    span_offsets = texts.bounds(starts)
    text_starts = np.repeat(texts.starts, np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    gap_starts = np.append(texts.starts, ends)
    gap_ends = np.append(starts, texts.ends)
    gaps = texts.slices(np.sort(gap_starts), np.sort(gap_ends))
    gap_offsets = (span_offsets + np.arange(len(span_offsets))).tolist()
    return {
        "doc_id": block["doc_id"],
        "kept": [
            b"".join(gaps[start:end])
            for start, end in zip(gap_offsets, gap_offsets[1:])
        ],
        "n_bytes": texts.lengths,
        "n_removed": sum_by_group(ends - starts, span_offsets),
        "spans": to_list_array(spans, span_offsets),
    }
