"""Tests for line deduplication and its sorted-run index."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.line_dedup import (
    dedup_lines,
    drop_frequent_lines,
    hash_document_lines,
)
from tallyhouse.llm.line_index import LineIndex
from tests.llm.corpora import CONFLICTING_COLUMNS, to_multiset, documents, prose


def generate_duplicate_line_rows():
    rng = random.Random(1)
    pool = [prose(n, 9) for n in range(25)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "short",
        "",
    ]
    transforms = [str, str.upper, lambda line: f" \t{line}\r"]
    texts = [
        "\n".join(
            rng.choice(transforms)(line)
            for line in rng.choices(pool, k=rng.randrange(7))
        )
        for _ in range(80)
    ]
    long_text = "\n".join([pool[0], "kept"] * 40_000)
    edge_cases = [
        (200, pool[1]),
        (200, pool[1]),
        (200, pool[2]),
        (None, pool[1]),
        (-1, long_text),
        (-2, None),
    ]
    return [*enumerate(texts), *edge_cases]


def compute_expected_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[line_key].append(doc_id)
    keeper_by_line = {
        line_key: max(n for n in doc_ids if n is not None)
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= 40 and len(doc_ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if keeper_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def found(deduped_df):
    return to_multiset(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )


@pytest.mark.parametrize(
    "rows, batches",
    [(generate_duplicate_line_rows(), 4), (generate_duplicate_line_rows(), 1), ([], 4)],
)
def test_keeps_frequent_lines_only_in_highest_doc_id(spark, rows, batches):
    deduped_df = dedup_lines(documents(spark, rows), batches=batches)
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_dropped",
    ]
    assert found(deduped_df) == to_multiset(compute_expected_line_dedup(rows))


def test_index_add_is_order_independent_and_idempotent(spark, tmp_path):
    rows, levels = generate_duplicate_line_rows(), []
    for batch_id in (0, 1, 1, 2, 3, 4):
        index = LineIndex(spark, str(tmp_path / "it's"), fanout=2)
        index.add(
            str(batch_id), hash_document_lines(documents(spark, rows[batch_id::5]))
        )
        levels.append(index.levels())
    assert levels == [[0], [1], [1], [1, 0], [2], [2, 0]]
    corpus_df = documents(spark, rows)
    assert found(
        drop_frequent_lines(corpus_df, hash_document_lines(corpus_df), index)
    ) == to_multiset(compute_expected_line_dedup(rows))
    for path in tmp_path.glob("*/runs/*/*.parquet"):
        hashes = pq.read_table(path)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    with pytest.raises(ValueError, match="counts up to 5"):
        LineIndex(spark, index.folder, min_documents=9).frequent()


def test_index_add_skips_frequent_lines_indexed_with_higher_doc_id(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    frequent_line = prose(1, 20)
    index.add(
        "new",
        hash_document_lines(
            documents(spark, [(n, frequent_line) for n in range(10, 15)])
        ),
    )
    index.add(
        "old",
        hash_document_lines(documents(spark, [(1, frequent_line), (2, prose(2, 20))])),
    )
    run_tables = [pq.read_table(path) for path in tmp_path.glob("runs/*/*.parquet")]
    assert sorted(
        doc_id for table in run_tables for doc_id in table["keeper"].to_pylist()
    ) == [2, 14]
