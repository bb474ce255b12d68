"""Test the prefix-filtered contamination join against brute-force n-gram matching."""

import re

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    generate_edge_case_rows,
    prose,
    generate_overlapping_repeat_rows,
)

PASSAGE = prose(1, 60).split()
BENCHMARK_ITEMS = [
    (2, " ".join(PASSAGE[:25])),
    (10, ", ".join(PASSAGE[20:31]).replace("w", "W")),
    (10, " ".join(PASSAGE[45:55])),
    (11, " ".join(PASSAGE[50:59]) + " elsewhere"),
    (12, "ONE-two"),
    (13, "😀"),
    (14, "la " * 12),
    (None, prose(7, 80)),
    (15, None),
    (16, "?!"),
]


def words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_contamination(rows, items, ngram_size):
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for n in range(max(len(tokens) - ngram_size + 1, 1) if tokens else 0):
            ngram_index.setdefault(tuple(tokens[n : n + ngram_size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        tokens = words(text)
        hit_positions = set()
        hit_item_ids = set()
        for length in set(map(len, ngram_index)):
            for n in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tuple(tokens[n : n + length])):
                    hit_positions.update(range(n, n + length))
                    hit_item_ids.update(map(str, item_ids - {None}))
        yield doc_id, len(tokens), tuple(sorted(hit_positions)), len(
            hit_positions
        ), tuple(sorted(hit_item_ids)), bool(hit_positions)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "1 AS doc_id"
    )


@pytest.mark.parametrize(
    "rows, items, width, threshold",
    [
        (generate_edge_case_rows(), BENCHMARK_ITEMS, 10, "10m"),
        (
            generate_overlapping_repeat_rows(1),
            generate_overlapping_repeat_rows(2, 8),
            7,
            "-1",
        ),
        (generate_edge_case_rows()[:9], [], 10, "10m"),
        ([], BENCHMARK_ITEMS, 10, "10m"),
    ],
)
def test_contamination_matches_brute_force(
    spark, configure, rows, items, width, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, items), width
    ).collect()
    hashable = [[tuple(v) if isinstance(v, list) else v for v in row] for row in actual]
    assert to_multiset(hashable) == to_multiset(
        compute_expected_contamination(rows, items, width)
    )


def test_only_contaminated_rows_are_dropped(spark):
    rows = generate_edge_case_rows()
    clean_rows = [
        row
        for row, (*_, is_contaminated) in zip(
            rows, compute_expected_contamination(rows, BENCHMARK_ITEMS, 10)
        )
        if not is_contaminated
    ]
    actual = drop_contaminated(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert 0 < len(clean_rows) < len(rows)
    assert to_multiset(actual) == to_multiset(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in clean_rows
    )
