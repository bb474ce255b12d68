"""Tests that every corpus operator returns the same rows when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext

from tallyhouse.llm import queries, tasks
from tallyhouse.llm.chat import digest_conversations, format_conversations
from tallyhouse.llm.corpus import read_table, resolve_tokenizer_path
from tests.llm.corpora import to_multiset


def chat_digests(spark, data_dir):
    turns_df = read_table(spark, data_dir, "conversations")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    return digest_conversations(
        format_conversations(turns_df, tokenizer_path, section_turns=4), tokenizer_path
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_rules,
        queries.html_main_text,
        chat_digests,
        queries.packed_token_matrices,
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.jaccard_components,
        queries.benchmark_contamination,
        queries.sequence_packing,
        queries.line_dedup,
    ],
)
def test_task_retry_in_every_step_does_not_change_results(
    spark, data_root, tmp_path, monkeypatch, query
):
    data_dir = str(data_root / "sf0.001")
    original_table_fn = tasks._table
    failure_marker = tmp_path / "failed"

    def fail_first_attempt(columns, schema):
        task_context = TaskContext.get()
        if task_context.partitionId() == task_context.attemptNumber() == 0:
            failure_marker.touch()
            raise OSError("a failure that is made up for the test")
        return original_table_fn(columns, schema)

    expected = to_multiset(query(spark, data_dir).collect())
    monkeypatch.setattr(tasks, "_table", fail_first_attempt)
    assert to_multiset(query(spark, data_dir).collect()) == expected
    assert expected and failure_marker.exists()
