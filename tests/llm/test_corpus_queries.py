"""Test the built-in corpus queries on sample data against SQL and Python reference implementations."""

import html
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries, statements
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import to_multiset
from tests.llm.test_repeats import compute_expected_span_dedup


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.substring_dedup, statements.SUBSTRING_DEDUP_SQL),
        (queries.jaccard_components, statements.JACCARD_COMPONENTS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.line_dedup, statements.LINE_DEDUP_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    corpus_dir = str(data_root / "sf0.01")
    assert_same_rows(query(spark, corpus_dir).toArrow(), run_sql(statement, corpus_dir))


def test_suffix_array_dedup_matches_brute_force(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = compute_expected_span_dedup(
        [text.encode() for text in table["text"]], 200
    )
    assert to_multiset(
        queries.suffix_array_dedup(spark, str(data_root / "sf0.001")).collect()
    ) == to_multiset(
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            sha256(bytes(retained_bytes)).hexdigest(),
        )
        for doc_id, (retained_bytes, size, num_removed, spans) in zip(
            table["doc_id"], expected
        )
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_html_main_text_extracts_full_article(spark, data_root, size):
    def extract_article_text(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = pq.read_table(data_root / size / "pages.parquet").to_pylist()
    actual_df = queries.html_main_text(spark, str(data_root / size)).select(
        "page_id", "text"
    )
    assert to_multiset(actual_df.collect()) == to_multiset(
        (page["page_id"], extract_article_text(page["html"])) for page in pages
    )


@pytest.mark.parametrize(
    "query, sequence, capacity, waste",
    [
        (queries.sequence_packing, "sequence_id", 4096, 0.001),
        (queries.packed_token_matrices, "matrix_id, row", 2048, 0.003),
    ],
)
def test_packed_sequences_have_minimal_padding(
    spark, data_root, query, sequence, capacity, waste
):
    packed_df = query(spark, str(data_root / "sf0.1"))
    num_tokens, num_sequences = packed_df.selectExpr(
        "sum(length)", f"count(DISTINCT {sequence})"
    ).first()
    assert (
        (1 - waste) * num_sequences * capacity <= num_tokens <= num_sequences * capacity
    )
