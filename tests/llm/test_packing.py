"""Tests for tokenization, both packing strategies, and decoding token matrices back to text."""

import io
import random
from collections import Counter, defaultdict
from math import ceil

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm.best_fit import best_fit_decreasing
from tallyhouse.llm.corpus import resolve_tokenizer_path
from tallyhouse.llm.packing import pack_pieces, tokenize_pieces
from tallyhouse.llm.packing_plan import plan_bins
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.token_matrices import (
    build_token_matrices,
    unpack_segments,
    write_matrices,
)
from tallyhouse.llm.tokens import Encoder
from tests.llm.corpora import to_multiset, documents, generate_edge_case_rows

BYTES = resolve_tokenizer_path("byte_bpe_50k.json")
WORDS = resolve_tokenizer_path("word_bpe_49k.json")
WHITESPACE_AND_CONTROL_CHARS = "\xa0 　\x85\x1c\x00\t\r\n  "
FRAGMENTS = [*"aZs7.,!)'<é×ßΣİ中😀̸́", *WHITESPACE_AND_CONTROL_CHARS, "<|endoftext|>"]
LENGTHS = st.lists(st.integers(1, 60), max_size=80)


@pytest.fixture(scope="module", params=[(BYTES, True), (WORDS, False)])
def tokenizer_and_encoder(request):
    tokenizer = Tokenizer.from_file(request.param[0])
    tokenizer.encode_special_tokens = request.param[1]
    return tokenizer, Encoder(tokenizer)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, counts = encoder.encode(Texts([text.encode() for text in texts]))
    assert encoder.cuts_words
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    ids, _ = Encoder(tokenizer).encode(Texts([b"One, two.\nThree"]))
    assert ids.tolist() == tokenizer.encode("One, two.\nThree").ids


@given(LENGTHS)
def test_segment_tree_finds_best_fit_bin(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_capacity = min(
            (free for free in free_capacities if free >= length), default=60
        )
        free_capacities = list(
            (Counter(free_capacities) - Counter([best_capacity])).elements()
        ) + [best_capacity - length]
    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), 60)
    assert sorted(60 - np.bincount(bins, lengths)) == sorted(free_capacities)


@settings(deadline=None)
@given(LENGTHS, st.integers(1, 12), st.sampled_from([1, 10**9]))
def test_packing_plan_assigns_every_item_exactly_once(lengths, groups, copies):
    histogram = {length: count * copies for length, count in Counter(lengths).items()}
    assigned_counts = Counter()
    for bins in plan_bins(histogram, 60, groups):
        assert (
            0
            < sum(length * count for length, count in bins.content)
            == 60 - bins.free
            <= 60
        )
        for length, count in bins.content:
            assigned_counts[length] += count * bins.count
    assert assigned_counts == histogram


def test_packing_plan_beats_best_fit_decreasing_on_its_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    greedy_bins, _ = best_fit_decreasing(
        np.array(list(Counter(histogram).elements())), 1000
    )
    plan = plan_bins(histogram, 1000, groups=5, small_share=0.2)
    assert (greedy_bins.max() + 1, sum(bins.count for bins in plan)) == (1100, 900)


def assert_contiguous_packing(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_splits_only_oversized_documents_and_packs_tightly(spark):
    rows = generate_edge_case_rows()
    tokenizer = Tokenizer.from_file(WORDS)
    expected = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    packed_rows = pack_pieces(
        tokenize_pieces(documents(spark, rows), WORDS, end_id=1)
    ).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    assert (
        assert_contiguous_packing(packed_rows, 4096)
        <= ceil(sum(row.length for row in packed_rows) / 4096) + 1
    )


def test_packing_handles_skew_duplicate_rows_and_invalid_lengths(spark):
    rng = random.Random(1)
    lengths = [17] * 2000 + [rng.randint(1, 100) for _ in range(4000)] + [None, 0, 101]
    rows = [(n // 2, length, "old", "kept") for n, length in enumerate(lengths)]
    pieces_df = spark.createDataFrame(
        rows, "id long, length int, offset string, rank string"
    )
    packed_rows = pack_pieces(pieces_df, capacity=100).collect()
    assert to_multiset(packed_rows) == to_multiset(
        pack_pieces(pieces_df.repartition(3), capacity=100).collect()
    )
    assert to_multiset(
        (row.id, row.length, "old", row["rank"]) for row in packed_rows
    ) == to_multiset(rows)
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        101,
    }
    num_sequences = assert_contiguous_packing(
        [row for row in packed_rows if row.sequence_id is not None], 100
    )
    unrounded_plan = plan_bins(
        Counter(lengths[:-3]), 100, groups=len(lengths), small_share=0
    )
    assert num_sequences <= 1.005 * sum(bins.count for bins in unrounded_plan)


def test_written_matrices_round_trip_to_original_texts(spark, tmp_path):
    rows = [*dict(generate_edge_case_rows()).items(), (1000, "a <|endoftext|> b")]
    matrices_df = build_token_matrices(
        documents(spark, rows), BYTES, sequence_length=512, matrix_rows=4
    )
    stored_df = write_matrices(matrices_df, str(tmp_path / "matrices"))
    pieces = defaultdict(dict)
    for matrix in pq.read_table(tmp_path / "matrices").to_pylist():
        ids, positions = (
            np.load(io.BytesIO(matrix[column]))
            for column in ("input_ids", "position_ids")
        )
        assert (
            ids.shape == positions.shape == (len(matrix["cu_seqlens"]), 512)
            and len(ids) <= 4
        )
        for row, bounds in enumerate(matrix["cu_seqlens"]):
            expected_positions = [
                n for length in np.diff(bounds) for n in range(length)
            ]
            assert positions[row].tolist() == expected_positions + [0] * (
                512 - bounds[-1]
            )
            assert bounds[0] == 0 and (ids[row, bounds[-1] :] == 50256).all()
            for n, doc_id in enumerate(matrix["doc_ids"][row]):
                pieces[doc_id][matrix["starts"][row][n]] = ids[
                    row, bounds[n] : bounds[n + 1]
                ]
    tokenizer = Tokenizer.from_file(BYTES)
    for doc_id, text in rows:
        doc_tokens = np.concatenate(
            [part for _, part in sorted(pieces[doc_id].items())]
        ).tolist()
        assert sorted(pieces[doc_id]) == list(range(0, len(doc_tokens), 512))
        assert doc_tokens.index(50256) == len(doc_tokens) - 1 and tokenizer.decode(
            doc_tokens[:-1]
        ) == (text or "")
    assert to_multiset(
        unpack_segments(stored_df).select("doc_id", "start", "ids").collect()
    ) == to_multiset(
        (doc_id, start, ids.tobytes())
        for doc_id in pieces
        for start, ids in pieces[doc_id].items()
    )


@pytest.mark.parametrize("rows", [[], [(1, "same")] * 3])
def test_handles_empty_input_and_duplicate_rows(spark, rows):
    docs_df = documents(spark, rows)
    assert unpack_segments(build_token_matrices(docs_df, BYTES)).count() == len(rows)
    assert pack_pieces(
        tokenize_pieces(docs_df, WORDS, end_id=1)
    ).distinct().count() == len(rows)
