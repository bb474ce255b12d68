"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import sorted_runs
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_edge_case_rows,
    generate_overlapping_repeat_rows,
)


def compute_expected_span_dedup(sequences, width):
    """Yield (retained items, original length, removed count, removed spans) for each sequence."""
    counts = Counter(
        s[n : n + width] for s in sequences for n in range(len(s) - width + 1)
    )
    for sequence in sequences:
        duplicate_mask = [False] * len(sequence)
        for n in range(len(sequence) - width + 1):
            if counts[sequence[n : n + width]] > 1:
                duplicate_mask[n : n + width] = [True] * width
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(duplicate_mask)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained = [
            item
            for item, is_duplicate in zip(sequence, duplicate_mask)
            if not is_duplicate
        ]
        yield retained, len(sequence), sum(duplicate_mask), tuple(
            (run[0], run[-1] + 1) for run in runs
        )


def found(deduped_df):
    return to_multiset(
        (*row[:4], tuple(map(tuple, row.spans))) for row in deduped_df.collect()
    )


@pytest.mark.parametrize(
    "rows, window, block_bytes",
    [
        (generate_edge_case_rows(), 35, 20_000),
        (generate_edge_case_rows(), 2, 1 << 30),
        (generate_overlapping_repeat_rows(1), 7, 500),
        (generate_overlapping_repeat_rows(2), 6, 1 << 30),
        ([(1, None)], 35, 100),
        ([], 35, 100),
    ],
)
def test_removes_repeated_passages(spark, rows, window, block_bytes):
    words = [tuple((text or "").encode().split()) for _, text in rows]
    expected = [
        (doc_id, b" ".join(retained).decode(), *rest)
        for (doc_id, _), (retained, *rest) in zip(
            rows, compute_expected_span_dedup(words, window)
        )
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), window, block_bytes)
    assert found(deduped_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows, length, crowd, block_bytes",
    [
        (generate_edge_case_rows(), 200, 512, 20_000),
        (generate_edge_case_rows(), 200, 1, 1 << 20),
        (generate_overlapping_repeat_rows(3), 16, 512, 500),
        (generate_overlapping_repeat_rows(4), 18, 20, 500),
        (generate_overlapping_repeat_rows(5), 2, 0, 1 << 30),
        ([(1, "a" * 200), (2, "b" * 201), (3, "a" * 199), (4, None)], 200, 512, 100),
        ([], 200, 512, 100),
    ],
)
def test_removes_repeated_bytes(spark, rows, length, crowd, block_bytes):
    texts = [(text or "").encode() for _, text in rows]
    expected = [
        (doc_id, bytes(retained), *rest)
        for (doc_id, _), (retained, *rest) in zip(
            rows, compute_expected_span_dedup(texts, length)
        )
    ]
    deduped_df = remove_repeated_bytes(
        documents(spark, rows), length, crowd, block_bytes
    )
    assert found(deduped_df) == to_multiset(expected)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_all_passes_reuse_a_single_text_shuffle(spark, data_root, operator):
    deduped_df = operator(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1


def merge_runs(runs):
    decoded_runs = [
        sorted_runs.decode(*sorted_runs.front_code(sorted(run)), sorted(run))
        for run in runs
    ]
    return sorted_runs.merge(decoded_runs)


@given(st.lists(st.lists(st.text("ab\0", max_size=6).map(str.encode)), max_size=9))
def test_loser_tree_yields_sorted_strings_with_common_prefix_lengths(runs):
    strings = sorted(string for run in runs for string in run)
    prefix_lengths = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    assert list(merge_runs(runs)) == list(zip(prefix_lengths, strings, strings))


def test_loser_tree_scans_common_prefix_only_for_first_entry_of_each_run(monkeypatch):
    prefix = b"p" * 100
    original_common_prefix = sorted_runs.common_prefix
    start_offsets = []
    entries = merge_runs(
        [[prefix + bytes([n, run]) for n in range(50)] for run in range(8)]
    )

    def common_prefix_spy(left, right, start):
        start_offsets.append(start)
        return original_common_prefix(left, right, start)

    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    assert len(list(entries)) == 400
    assert sum(start < len(prefix) for start in start_offsets) == 7


def test_preserves_invalid_utf8_bytes(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert (
        remove_repeated_passages(invalid_utf8_df).selectExpr("hex(text)").first()[0]
        == "61FF2062"
    )
