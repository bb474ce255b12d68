"""Tests for versioned tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize, materialized, new_scratch_path
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import txn, values

FIRST, SECOND = "2026-04-01", "2026-04-02"


@pytest.fixture
def table(warehouse, make):
    warehouse.facts.replace(
        make.facts(txn("a"), txn("b", event_date=SECOND)).drop("channel")
    )
    return warehouse.facts


def test_unpublished_table_cannot_be_read(warehouse, make):
    warehouse.facts.stage(make.facts(txn("a")))
    assert not warehouse.facts.exists()
    with pytest.raises(FileNotFoundError):
        warehouse.facts.read()


def test_replace_overwrites_all_rows_and_retains_previous_version(table, make):
    table.replace(make.facts(txn("c")))
    assert values(table.read(), "transaction_id") == ["c"]
    assert values(table.read(version=1), "transaction_id") == ["a", "b"]


def test_failed_write_leaves_table_unchanged(table, make):
    df = table.balanced(make.facts(txn("c"), txn("d", event_date=SECOND)))
    failing_expr = assert_true(col("transaction_id") == "c", "disk full")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.stage(
                df.withColumn("channel", failing_expr.cast("string")), arranged=True
            )
        )
    assert values(table.read(), "transaction_id") == ["a", "b"]


def test_partition_overwrite_preserves_files_in_other_partitions(table, make):
    unaffected_files = table.read(days=[FIRST]).inputFiles()
    new_version = table.overwrite_days(
        make.facts(txn("c", event_date=SECOND)), [SECOND]
    )
    assert values(table.read(), "transaction_id") == ["a", "c"]
    assert table.read(days=[FIRST]).inputFiles() == unaffected_files
    assert table.changed_days(1, new_version) == [SECOND]


def test_read_scans_only_requested_partitions(table):
    (scanned_file,) = table.read(days=[SECOND, "2030-01-01"]).inputFiles()
    assert f"event_date={SECOND}" in scanned_file
    assert table.read(days=[]).dtypes == table.read().dtypes


def test_added_column_is_null_in_existing_files(table, make):
    existing_files = set(table.read().inputFiles())
    table.append(make.facts(txn("c", channel="web")))
    assert values(table.read(), "transaction_id", "channel") == [
        ("a", None),
        ("b", None),
        ("c", "web"),
    ]
    assert existing_files < set(table.read().inputFiles())


def test_append_rejects_column_type_change(table, make):
    with pytest.raises(TypeError, match="amount"):
        table.append(make.facts(txn("c")).withColumn("amount", lit(1.5)))


def test_restore_creates_new_version_with_original_rows_and_metadata(table, make):
    table.append(make.facts(txn("c")), loaded="c")
    assert table.restore(1) == 3
    assert values(table.read(), "transaction_id") == ["a", "b"]
    assert [version.notes for version in table.history()] == [{}, {"loaded": "c"}, {}]
    with pytest.raises(ValueError, match="no version 0"):
        table.restore(0)


def test_unused_folders_are_unreferenced_by_retained_versions(table, make):
    (replaced_file,) = table.read(days=[SECOND]).inputFiles()
    table.overwrite_days(make.facts(), [SECOND])
    (unused_folder,) = table.unused_folders()
    assert unused_folder in replaced_file
    assert table.unused_folders(keep_versions=2) == []


def test_version_number_cannot_be_reused(spark, table):
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{table.root}/versions/00000001.json", "{}")
    assert table.read().count() == 2


def test_sql_query_returns_latest_published_version(spark, make, tmp_path):
    table = Warehouse(spark, str(tmp_path), "books").facts
    table.replace(make.facts(txn("a"), txn("b", event_date=SECOND)).drop("channel"))
    table.overwrite_days(
        make.facts(txn("c", event_date=SECOND, channel="web")), [SECOND]
    )
    table.stage(make.facts(txn("unpublished")))
    assert values(spark.sql("SELECT * FROM books.fact_transactions")) == values(
        table.read()
    )


def test_materialize_writes_to_shared_scratch_dir(spark):
    (path,) = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_materialized_context_cleans_up_only_its_own_files(spark):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(spark.range(3), "kept")
    with materialized(spark.range(3), "passing") as temp_df:
        assert temp_df.count() == 3
        assert any(scratch_dir.glob("passing-*"))
    assert not any(scratch_dir.glob("passing-*"))
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
