"""End-to-end tests for the batch job and CLI, using a file-based landing zone."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.cli import main
from tallyhouse.plans.full_run import (
    RunDates,
    run_fact_stage,
    summarize_outputs,
    run_warehouse,
)
from tallyhouse.plans.incremental_run import run_increment
from tallyhouse.sources.landing import LandingZone, ManifestError
from tests.builders import (
    AS_OF,
    LOAD_DATE,
    customer,
    write_landing_file,
    line,
    txn,
    values,
    version,
)
from tests.failures import stopped_before_publishing

DATES = RunDates(AS_OF, LOAD_DATE, date(2026, 4, 16))
DATE_OPTIONS = ["--extract-date=2026-04-01", "--change-date=2026-04-16"]


@pytest.fixture
def zone(tmp_path) -> Path:
    root = tmp_path / "landing"
    write_landing_file(
        root / "transactions",
        "2026-04-01",
        line("a"),
        line("a"),
        line("b", currency="eur"),
    )
    write_landing_file(
        root / "transactions", "2026-04-02", line("c", currency="GBP", channel="web")
    )
    customers = [customer("ann"), customer("bo")]
    (root / "customers.json").write_text("\n".join(map(json.dumps, customers)))
    (root / "customer_changes.json").write_text(json.dumps(customer("ann", "gold")))
    manifest_entry = {
        "date": "2026-04-01",
        "expected_row_count": 4,
        "expected_sum_amount": 20.0,
        "bad_records_injected": 1,
        "duplicates_injected": 1,
    }
    (root / "manifest.json").write_text(json.dumps([manifest_entry], indent=2))
    return root


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args, status: int = 0) -> dict:
        assert main([str(arg) for arg in args]) == status
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_missing_input_fails_before_writing(spark, zone, warehouse):
    (zone / "manifest.json").unlink()
    with pytest.raises(FileNotFoundError, match="manifest.json"):
        run_warehouse(spark, str(zone), warehouse.root, DATES, "never_created")
    assert not Path(warehouse.root).exists()
    assert not spark.catalog.databaseExists("never_created")


@pytest.mark.parametrize("job", [run_warehouse, run_increment])
def test_truncated_manifest_fails_before_writing(spark, zone, warehouse, job):
    (zone / "manifest.json").write_text((zone / "manifest.json").read_text()[:-30])
    with pytest.raises(ManifestError, match="manifest.json"):
        job(spark, str(zone), warehouse.root, DATES, "never_created")
    assert not Path(warehouse.root).exists()


def test_published_outputs_are_readable_without_tallyhouse(
    spark, zone, tmp_path, command
):
    output_dir = tmp_path / "published"
    args = "publish", zone, "plain", output_dir, *DATE_OPTIONS
    assert command(*args, "--as-of=2026-03-01")["total_quarantined"] == 4
    assert command(*args, "--as-of=2026-04-30")["total_quarantined"] == 1
    (zone / "manifest.json").write_text("[")
    with pytest.raises(ManifestError):
        command(*args, "--as-of=2026-03-01")

    report = (output_dir / "reconciliation_report.json").read_text()
    assert (
        report.startswith('{\n  "')
        and json.loads(report)["details"][0]["status"] == "OK"
    )
    quarantine_jsonl = "".join(
        path.read_text() for path in output_dir.glob("quarantine/**/*.json")
    )
    assert [
        json.loads(text)["transaction_id"] for text in quarantine_jsonl.splitlines()
    ] == ["b"]
    tables = [
        (table.name, table.tableType) for table in spark.catalog.listTables("plain")
    ]
    assert tables == [("dim_customer", "EXTERNAL"), ("fact_transactions", "EXTERNAL")]
    assert values(spark.sql("SHOW PARTITIONS plain.fact_transactions")) == [
        "event_date=2026-04-01"
    ]
    assert values(spark.table("plain.fact_transactions"), "transaction_id") == [
        "a",
        "c",
    ]
    assert spark.table("plain.dim_customer").count() == 3


def test_existing_managed_table_is_not_overwritten(
    spark, zone, warehouse, make, command
):
    spark.sql("CREATE NAMESPACE taken")
    spark.range(3).write.saveAsTable("taken.dim_customer")
    output_dir = zone.parent / "published"
    with pytest.raises(FileExistsError, match="taken.dim_customer is MANAGED"):
        command(
            "publish", zone, "taken", output_dir, "--as-of=2026-04-30", *DATE_OPTIONS
        )
    assert not output_dir.exists()

    warehouse.facts.replace(make.facts(txn("a")))
    with pytest.raises(AnalysisException, match="already exists"):
        command("export", warehouse.root, "facts", "taken.dim_customer")
    assert values(spark.table("taken.dim_customer")) == [0, 1, 2]


def test_merge_preserves_history_and_reconciles_only_incoming_data(
    zone, warehouse, make, command
):
    newer_txn = txn("a", event_date="2026-03-05", event_timestamp="2026-04-20T00:00:00")
    warehouse.facts.replace(make.facts(newer_txn, *map(txn, "xyz")).drop("channel"))
    warehouse.dimension.replace(
        make.dimension(version("k", "ann", "silver", "2026-01-01"))
    )
    for _ in range(2):
        result = command(
            "merge", zone, warehouse.root, "--as-of=2026-04-30", *DATE_OPTIONS
        )
        assert result == {"loaded_rows": 1, "stale_rows": 1}
        assert values(warehouse.facts.read(), "transaction_id") == list("acxyz")
        assert values(
            warehouse.dimension.read(), "customer_id", "effective_from", "tier"
        ) == [
            ("ann", "2026-01-01", "silver"),
            ("ann", "2026-04-01", "bronze"),
            ("ann", "2026-04-16", "gold"),
            ("bo", "2026-04-01", "bronze"),
        ]
        assert values(warehouse.report.read(), "total_sink_rows", "days_ok") == [(2, 1)]
        assert warehouse.quarantine.read().count() == 1


def test_completed_run_leaves_no_checkpoint_files(spark, zone, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    run_warehouse(spark, str(zone), warehouse.root, DATES).collect()
    assert set(checkpoint_dir.glob("*")) == paths_before


def test_change_date_must_be_after_extract_date():
    with pytest.raises(ValueError):
        RunDates(AS_OF, LOAD_DATE, LOAD_DATE)


def test_rerun_completes_interrupted_run(spark, zone, warehouse):
    with stopped_before_publishing(warehouse.dimension):
        run_warehouse(spark, str(zone), warehouse.root, DATES)
    assert warehouse.facts.exists()
    assert not warehouse.dimension.exists() and not warehouse.report.exists()

    run_warehouse(spark, str(zone), warehouse.root, DATES)
    assert warehouse.facts.version().number == 1
    assert values(summarize_outputs(warehouse)) == [
        ("dimension", 3, None),
        ("facts", 2, "20.00"),
        ("quarantine", 1, "10.00"),
        ("report", 1, "20.00"),
    ]
    (report_path,) = Path(warehouse.report.root).glob("data/*/part-*.json")
    assert [
        day["status"] for day in json.loads(report_path.read_text())["details"]
    ] == ["OK"]


def test_fact_stage_rebuilds_only_when_inputs_change(zone, warehouse):
    landing_zone = LandingZone(str(zone))
    assert run_fact_stage(warehouse, landing_zone, DATES) == run_fact_stage(
        warehouse, landing_zone, DATES
    )
    write_landing_file(
        zone / "transactions", "2026-04-02", line("d"), name="second.json"
    )
    assert run_fact_stage(warehouse, landing_zone, DATES).fact_rows == 3
    assert warehouse.facts.version().number == 2


def test_cli_load_and_maintenance_workflow(spark, zone, warehouse, command):
    root = warehouse.root
    as_of_arg = "--as-of=2026-04-30"
    namespace_arg = "--namespace=bank"
    assert command("run", zone, root, as_of_arg, *DATE_OPTIONS, namespace_arg) == {
        "raw_rows": 4,
        "clean_rows": 3,
        "quarantined_rows": 1,
        "duplicates_removed": 1,
        "fact_rows": 2,
        "fact_usd": "22.70",
        "dim_rows": 3,
        "dim_current": 2,
        "dim_historical": 1,
        "days_checked": 1,
        "days_ok": 1,
        "days_mismatch": 0,
    }
    assert command("report", root)["details"][0]["sink_sum"] == "20.00"
    assert command("reconcile", zone, root) == {"passed": True, "failing_days": []}

    write_landing_file(
        zone / "transactions", "2026-04-03", line("a", amount=11), line("d")
    )
    assert command("load", zone, root, as_of_arg, namespace_arg) == {
        "loaded_days": ["2026-04-03"]
    }
    assert command("replay", zone, root, as_of_arg, namespace_arg) == {"recovered": 1}
    assert command("compact", root, "facts", namespace_arg) == {
        "compacted_days": ["2026-04-01"]
    }
    assert values(
        spark.sql("SELECT count(*), sum(amount) FROM bank.fact_transactions")
    ) == [(4, "41.00")]
    (failing_day,) = command("reconcile", zone, root, status=1)["failing_days"]
    assert failing_day["status"] == "ROW_MISMATCH"

    command("restore", root, "facts", 1, namespace_arg)
    assert command("history", root, "facts")["unused_folders"]
    assert command("export", root, "facts", "bank.copy") == {"rows": 2}
    assert command("merge-changes", zone, root, "--change-date=2026-04-20") == {
        "version": 2
    }


def test_cli_runs_query_by_name(command, data_root, tmp_path):
    archive_dir = data_root / "sf0.001"
    assert command("query", "tier_mix_projection", archive_dir, tmp_path / "out") == {
        "rows": 100
    }
    with pytest.raises(SystemExit, match="choose from amount_outliers"):
        command("query", "no_such_query", archive_dir, tmp_path / "other")
