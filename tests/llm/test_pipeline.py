"""Tests that each corpus pipeline stage removes the cases it targets and preserves the rest."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    replace_random_words,
    prose,
)

SHARED_LINE, ITEM = prose(1, 12), prose(2, 20)
CLEAN_DOCS = [(n, prose(100 + n, 120)) for n in range(30)] + [(None, prose(3, 20_000))]
LOW_QUALITY_DOCS = [
    (100 + n, prose(200 + n, 120).replace(" ", "### ")) for n in range(10)
]
SHORT_DOCS = [(200, None), (201, ""), (202, "too short")]
SHARED_LINE_DOCS = [
    (300 + n, f"{prose(300 + n, 120)}\n{SHARED_LINE}") for n in range(5)
]
DUPLICATE_DOCS = [
    (400, CLEAN_DOCS[0][1]),
    (401, replace_random_words(CLEAN_DOCS[1][1], 1, 1)),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [(500, f"{prose(4, 100)} {ITEM}")]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [
        (doc_id, int((doc_id, text) in CLEAN_DOCS))
        for doc_id, text in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    corpus_df = documents(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + SHORT_DOCS
        + SHARED_LINE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    )
    tables = {
        "documents": corpus_df.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    line_deduped_docs = [
        (doc_id, text.split("\n")[0]) for doc_id, text in SHARED_LINE_DOCS[:-1]
    ] + SHARED_LINE_DOCS[-1:]
    expected = [
        CLEAN_DOCS + SHARED_LINE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + line_deduped_docs + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_DOCS + line_deduped_docs + CONTAMINATED_DOCS,
        CLEAN_DOCS + line_deduped_docs,
    ]
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_dtypes = docs_df.dtypes
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    for (name, stage), rows in zip(corpus_pipeline.STAGES, expected):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == input_dtypes
        assert to_multiset(docs_df.collect()) == to_multiset(
            (*row, *extra_values, len(row[1])) for row in rows
        )
    first_pieces_df = (
        corpus_pipeline.run(spark, folder).filter("piece = 0").select("doc_id")
    )
    assert to_multiset(first_pieces_df.collect()) == to_multiset(
        row[:1] for row in expected[-1]
    )


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_each_stage_handles_empty_input_and_null_or_empty_text(spark, folder, rows):
    docs_df = documents(spark, rows)
    counts = [
        stage(spark, docs_df, folder).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, *[len(rows)] * 4]
