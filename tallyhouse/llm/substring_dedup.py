"""Word-level substring deduplication using a compacted De Bruijn graph of the corpus.

Each n-gram of ``window`` words is an edge from its prefix (n-1)-gram to its suffix (n-1)-gram, and
a document is a walk through that graph. A node is a junction unless all walks through it share the
same incoming and outgoing edge. The graph does not branch between two junctions, so all edges
there have the same frequency and compact into one path, which is either fully duplicated or
unique. Compaction at junctions follows Minkin, Pham and Medvedev, "TwoPaCo" (Bioinformatics 2017),
and takes three joins regardless of path length:

1. Join junctions to the walks to split them into paths with source offsets.
2. Join paths to their occurrence counts. Paths are keyed by a 128-bit digest of the words at those
   offsets, so text is never removed based only on a node's short hash.
3. Join the repeated paths to the documents and remove them.

A node hash collision only adds a junction, which does not affect the result. A true junction is
missed with probability 2**-32, in which case a duplicate may remain.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import counts_to_offsets, merge_spans, mix, sum_by_group
from tallyhouse.llm.blocks import BLOCK_BYTES, Blocks
from tallyhouse.llm.census import REQUEST_SCHEMA, GlobalKeyAggregator
from tallyhouse.llm.tasks import Columns, to_list_array
from tallyhouse.llm.texts import Texts, Words
from tallyhouse.operators.joins import lookup_join

_JUNCTION_MARKER = 0
_PATH_SCHEMA = "path binary, length long, starts array<long>"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document. Words are split on ASCII
    whitespace and compared exactly. Returns one row per input row with ``doc_id``, ``text`` (the
    remaining words, joined by single spaces), ``n_words``, ``n_removed`` and the removed ``spans``
    as zero-based, end-exclusive word offsets.

    Null text is treated as empty, and no words are removed from texts shorter than the window.
    Texts are never truncated. IDs are passed through, so they may be null or non-unique; duplicate
    rows count as duplicate text. Other columns are ignored, and empty input gives empty output.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    blocks = Blocks.of(documents, block_bytes)
    aggregator = GlobalKeyAggregator(
        blocks.count, judge=_is_junction, combine=_merge_node_contexts
    )
    node_contexts = blocks.map(
        partial(_emit_node_contexts, aggregator, window), REQUEST_SCHEMA
    )
    paths = blocks.join(
        aggregator.settle(node_contexts),
        partial(_compact_paths, aggregator, window),
        _PATH_SCHEMA,
    )
    return blocks.join(
        _find_repeated_paths(paths), _remove_duplicate_spans, _CLEANED_SCHEMA
    ).drop("block")


def _emit_node_contexts(
    census: GlobalKeyAggregator, window: int, block: pa.Table
) -> Columns:
    """Emit each node occurrence with a hash of its preceding and following words."""
    words = Words(Texts.of(block["text"]))
    node_starts, node_hashes, counts = words.windows(window - 1)
    prev_hashes = words.hashes[node_starts - 1]
    next_hashes = words.hashes[np.minimum(node_starts + window - 1, len(words) - 1)]
    first_nodes, last_nodes = _walk_endpoints(counts)
    prev_hashes[first_nodes], next_hashes[last_nodes] = 0, 0
    context_hashes = (mix(mix(prev_hashes) + next_hashes) >> 32).astype(np.uint32)
    return census.ask(node_hashes, np.maximum(context_hashes, _JUNCTION_MARKER + 1))


def _merge_node_contexts(passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
    min_hashes = np.minimum.reduceat(passages, starts)
    return np.where(
        min_hashes == np.maximum.reduceat(passages, starts),
        min_hashes,
        _JUNCTION_MARKER,
    )


def _is_junction(passages: np.ndarray) -> np.ndarray:
    return passages == _JUNCTION_MARKER


def _walk_endpoints(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(counts[counts > 0])
    return offsets[:-1], offsets[1:] - 1


def _compact_paths(
    census: GlobalKeyAggregator, window: int, block: pa.Table, junctions: pa.Table
) -> Columns:
    """Return one row per distinct path in the block, with the start offset of each occurrence."""
    words = Words(Texts.of(block["text"]))
    node_starts, node_hashes, counts = words.windows(window - 1)
    first_nodes, last_nodes = _walk_endpoints(counts)
    is_path_start = census.answers(node_hashes, junctions).astype(bool)
    is_path_start[first_nodes], is_path_start[last_nodes] = True, True
    is_path_end = is_path_start.copy()
    is_path_start[last_nodes], is_path_end[first_nodes] = False, False
    starts = node_starts[is_path_start]
    ends = node_starts[is_path_end] + window - 1

    starts_by_path = defaultdict(list)
    digests = map(xxh3_128_digest, words.phrases(starts, ends))
    for digest, length, start in zip(
        digests, (ends - starts).tolist(), starts.tolist()
    ):
        starts_by_path[digest, length].append(start)
    return {
        "path": [digest for digest, _ in starts_by_path],
        "length": [length for _, length in starts_by_path],
        "starts": list(starts_by_path.values()),
    }


def _find_repeated_paths(paths: DataFrame) -> DataFrame:
    # Both sides of the join reuse this shuffle, so the paths are computed only once.
    paths = paths.repartition("block")
    is_repeated = (F.min("block") < F.max("block")) | (F.max(size("starts")) > 1)
    path_flags = paths.groupBy("path", "length").agg(is_repeated.alias("is_repeated"))
    return lookup_join(
        paths, path_flags.filter("is_repeated"), ["path", "length"], "inner"
    )


def _remove_duplicate_spans(block: pa.Table, paths: pa.Table) -> Columns:
    words = Words(Texts.of(block["text"]))
    starts = pc.list_flatten(paths["starts"]).to_numpy()
    counts = pc.list_value_length(paths["starts"]).to_numpy()
    starts, ends = np.sort(starts), np.sort(
        starts + np.repeat(paths["length"].to_numpy(), counts)
    )
    # Shift each span by its text index so that spans from adjacent texts are not merged.
    shift = words.text_of(starts)
    starts, ends = merge_spans(starts + shift, ends + shift)
    text_starts = words.bounds + np.arange(len(words.bounds))
    span_offsets = np.searchsorted(starts, text_starts)
    text_idx = np.searchsorted(text_starts, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - text_starts[text_idx], ends - text_starts[text_idx]], ["start", "end"]
    )
    return {
        "doc_id": block["doc_id"],
        "text": _join_remaining_words(words, starts - text_idx, ends - text_idx),
        "n_words": words.counts,
        "n_removed": sum_by_group(ends - starts, span_offsets),
        "spans": to_list_array(spans, span_offsets),
    }


def _join_remaining_words(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    gap_starts = np.sort(np.concatenate([words.bounds[:-1], ends]))
    gap_ends = np.sort(np.concatenate([starts, words.bounds[1:]]))
    has_words = gap_starts < gap_ends
    phrases = words.phrases(gap_starts[has_words], gap_ends[has_words])
    offsets = np.searchsorted(gap_starts[has_words], words.bounds).tolist()
    return [b" ".join(phrases[start:end]) for start, end in zip(offsets, offsets[1:])]
