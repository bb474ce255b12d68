"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of short shingles, ordered by ascending corpus frequency.
A document span that contains the window must contain all its shingles, so the prefix filter only
needs the rarest one. Documents are joined on these prefixes only. The shingle's offset in the
window then identifies a single candidate span. Length and position filters discard it if it falls
outside the document; otherwise it is verified by comparing its words with the window's. Based on
Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008).

Documents are scanned twice, to count shingles and to build probes. Full texts are not shuffled.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    flatten,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
)

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    group_indices,
    concat_ranges,
    window_hashes,
)
from tallyhouse.llm.blocks import select_id_and_text
from tallyhouse.llm.corpus import wrap_with_row_key, row_key
from tallyhouse.llm.screen import Screen
from tallyhouse.llm.tasks import Columns, to_list_array, map_batches
from tallyhouse.llm.texts import Texts, Words, byte_class
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize, materialized

_WORD_BYTE_CLASS = byte_class(
    [*(string.digits + string.ascii_lowercase).encode(), *range(0x80, 0x100)]
)
_SHINGLE_WORDS = 3
_WINDOW_SCHEMA = (
    "item_id string, phrase string, length int, width int, shingles array<long>"
)
_PROBE_SCHEMA = (
    "doc_id long, row_key string, n_words long, "
    "probes array<struct<shingle: long, position: long, lead: int, context: string>>"
)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find the words in each document that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; a shorter item forms a single window. Words are runs
    of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns one row per
    input row: ``doc_id``, ``n_words``, ``hit_words`` (zero-based word positions), ``n_hit``,
    ``items`` (matching item ids as sorted strings) and ``contaminated``.

    A null or empty document or item text has no words and matches nothing. Texts are never
    truncated. Document ids may be null or duplicated. Duplicate item ids are listed once, and an
    item with a null id produces hits but is not listed. Other columns are ignored. Empty
    ``documents`` returns no rows, and an empty ``benchmark`` produces no hits.
    """
    document_probes, matches = _find_window_matches(documents, benchmark, window)
    positions = sequence("start", col("start") + col("length") - 1)
    matches_by_document = matches.groupBy("row_key").agg(
        sort_array(array_distinct(flatten(collect_set(positions)))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("items"),
    )
    hit_words = coalesce("hit_words", array())
    return document_probes.join(matches_by_document, "row_key", "left").select(
        "doc_id",
        "n_words",
        hit_words.alias("hit_words"),
        size(hit_words).cast("long").alias("n_hit"),
        coalesce("items", array()).alias("items"),
        (size(hit_words) > 0).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    _, matches = _find_window_matches(documents, benchmark, window)
    contaminated = materialize(matches.select("row_key").distinct(), "contaminated")
    return (
        wrap_with_row_key(documents)
        .join(contaminated, "row_key", "left_anti")
        .select("row.*")
    )


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and probes, and every match of a benchmark window."""
    documents = select_id_and_text(documents)
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    item_windows = map_batches(
        items, partial(_build_benchmark_windows, window), _WINDOW_SCHEMA
    )
    with materialized(item_windows, "windows") as windows:
        num_windows, widths = windows.agg(count("*"), collect_set("width")).first()
        prefixes = materialize(
            _select_rarest_shingles(documents, windows, num_windows, widths), "prefixes"
        )
    build_probes = partial(
        _build_probes,
        Screen.of(prefixes.select("shingle"), num_windows),
        widths,
        window,
    )
    keyed_documents = documents.select("doc_id", row_key(), "text")
    document_probes = materialize(
        map_batches(keyed_documents, build_probes, _PROBE_SCHEMA), "probes"
    )

    start = col("position") - col("offset")
    in_bounds = (col("n_words") >= col("length")) & start.between(
        0, expr("n_words - length")
    )
    probes = document_probes.select("row_key", "n_words", inline("probes"))
    candidates = lookup_join(
        probes, prefixes, ["shingle"], "inner", in_bounds, spread_by="row_key"
    )
    slice_start = greatest(col("lead") - col("offset"), lit(0)) + 1
    candidate_phrase = array_join(
        F.slice(split("context", " "), slice_start, col("length")), " "
    )
    matches = candidates.filter(candidate_phrase == col("phrase"))
    return document_probes, matches.select(
        "row_key", start.alias("start"), "length", "item_id"
    )


def _select_rarest_shingles(
    documents: DataFrame, windows: DataFrame, num_windows: int, widths: list[int]
) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle not in the corpus."""
    window_keys = "item_id", "phrase", "length"
    shingles = windows.select(
        *window_keys, posexplode("shingles").alias("offset", "shingle")
    )
    screen = Screen.of(shingles.select("shingle"), num_windows)
    partial_counts = map_batches(
        documents.select("text"),
        partial(_count_shingles, screen, widths),
        "shingle long, found long",
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("found").alias("found"))
    with_frequency = lookup_join(shingles, frequencies, ["shingle"], spread_by="phrase")
    rarest = F.min(struct("found", "offset", "shingle")).alias("rarest")
    return (
        with_frequency.groupBy(*window_keys)
        .agg(rarest)
        .select(*window_keys, "rarest.*")
        .dropna(subset="found")
    )


def _split_words(piece: pa.RecordBatch) -> Words:
    return Words(Texts.of(piece["text"], lower=True), _WORD_BYTE_CLASS)


def _build_benchmark_windows(window: int, piece: pa.RecordBatch) -> Columns:
    words = _split_words(piece)
    starts, _, window_counts = words.shingles(window)
    item_indices = group_indices(window_counts)
    lengths = np.minimum(words.counts[item_indices], window)
    widths = np.minimum(lengths, _SHINGLE_WORDS)
    shingle_counts = lengths - widths + 1
    positions = concat_ranges(starts, shingle_counts)
    shingles = np.empty(shingle_counts.sum(), np.uint64)
    for width in set(widths.tolist()):
        width_mask = np.repeat(widths == width, shingle_counts)
        shingles[width_mask] = window_hashes(words.hashes, width)[positions[width_mask]]
    return {
        "item_id": piece["item_id"].take(item_indices),
        "phrase": words.phrases(starts, starts + lengths),
        "length": lengths,
        "width": widths,
        "shingles": to_list_array(
            shingles.view(np.int64), counts_to_offsets(shingle_counts)
        ),
    }


def _filter_shingles(
    words: Words, screen: Screen, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return start positions and hashes of shingles that pass the prefilter, in position order."""
    positions = np.empty(0, np.int64)
    shingles = np.empty(0, np.uint64)
    for width in widths:
        starts, hashes, _ = words.windows(width)
        passing = screen.passing(hashes)
        positions = np.append(positions, starts[passing])
        shingles = np.append(shingles, hashes[passing])
    order = np.argsort(positions)
    return positions[order], shingles[order].view(np.int64)


def _count_shingles(
    screen: Screen, widths: list[int], piece: pa.RecordBatch
) -> Columns:
    shingles, counts = np.unique(
        _filter_shingles(_split_words(piece), screen, widths)[1], return_counts=True
    )
    return {"shingle": shingles, "found": counts}


def _build_probes(
    screen: Screen, widths: list[int], window: int, piece: pa.RecordBatch
) -> Columns:
    """Build each document's candidate prefixes, with enough context to verify a window match."""
    words = _split_words(piece)
    positions, shingles = _filter_shingles(words, screen, widths)
    doc_indices = words.text_of(positions)
    context_starts = np.maximum(positions - window + 1, words.bounds[doc_indices])
    contexts = words.phrases(
        context_starts, np.minimum(positions + window, words.bounds[doc_indices + 1])
    )
    probes = pa.StructArray.from_arrays(
        [
            shingles,
            positions - words.bounds[doc_indices],
            positions - context_starts,
            pa.array(contexts, pa.binary()),
        ],
        ["shingle", "position", "lead", "context"],
    )
    return {
        "doc_id": piece["doc_id"],
        "row_key": piece["row_key"],
        "n_words": words.counts,
        "probes": to_list_array(probes, np.searchsorted(positions, words.bounds)),
    }
