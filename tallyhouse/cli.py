"""Command-line interface. Each command runs one job and prints its result as a line of JSON."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.reconcile import reconcile_days_strictly
from tallyhouse.plans import dimension, maintenance
from tallyhouse.plans.erasure import erase_customers
from tallyhouse.plans.full_run import RunDates, run_warehouse
from tallyhouse.plans.incremental_run import run_increment
from tallyhouse.plans.increments import load_new_days
from tallyhouse.plans.ingest import replay_quarantine
from tallyhouse.plans.publish import publish_run
from tallyhouse.plans.retention import archive_days
from tallyhouse.queries.catalogue import discover_queries
from tallyhouse.schemas import ERASURE_REQUEST
from tallyhouse.sources import catalog, landing
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], dict]

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "input": {
        "help": "landing zone with transactions, customers, changes and manifest"
    },
    "warehouse": {"help": "root folder of the warehouse"},
    "namespace": {"help": "catalog namespace of the fact table and the dimension"},
    "output": {"help": "folder for the quarantine, the report and the tables' files"},
    "requests": {"help": "JSON lines with customer_id and request_date"},
    "table": {
        "help": "a table of the warehouse, such as facts, dimension or quarantine"
    },
    "version": {"type": int, "help": "a version number from the table's history"},
    "target": {"help": "name of the catalog table to create or replace"},
    "query": {"help": "name of a ready-made query"},
    "archive": {"help": "folder of archived Parquet tables"},
    "result": {"help": "new folder for the result, as Parquet"},
    "--as-of": {
        "help": "last valid date; today by default",
        "default": date.today(),
        **_DATE_ARG_OPTIONS,
    },
    "--extract-date": {
        "help": "day of the customer extract",
        "required": True,
        **_DATE_ARG_OPTIONS,
    },
    "--change-date": {
        "help": "day on which the changes take effect",
        "required": True,
        **_DATE_ARG_OPTIONS,
    },
    "--before": {
        "help": "first day that stays in the fact table",
        "required": True,
        **_DATE_ARG_OPTIONS,
    },
    "--namespace": {"help": "catalog namespace that shows the facts and the dimension"},
    "--provider": {
        "default": "parquet",
        "help": "table format, such as iceberg or delta",
    },
    "--keep": {
        "type": int,
        "default": 1,
        "help": "how many versions must stay readable",
    },
}
_RUN_DATE_FLAGS = ("--as-of", "--extract-date", "--change-date")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a check failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tallyhouse {args.command}")
    spark = builder.config("spark.ui.enabled", args.web_ui).getOrCreate()
    result = args.run(spark, args)
    print(json.dumps(result, default=str))
    return 0 if result.get("passed", True) else 1


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tallyhouse", description="Run a transaction warehouse.")
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's monitoring pages"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, namespace=None)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


@_register_command("run", "input", "warehouse", *_RUN_DATE_FLAGS, "--namespace")
def _run(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild quarantine, facts, customer dimension and reconciliation report."""
    totals = run_warehouse(
        spark, args.input, args.warehouse, _get_run_dates(args), args.namespace
    )
    return totals.first().asDict()


@_register_command(
    "publish", "input", "namespace", "output", *_RUN_DATE_FLAGS, "--provider"
)
def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild all outputs as plain catalog tables and files at fixed paths."""
    locations = args.input, args.namespace, args.output
    report = json.loads(
        publish_run(spark, *locations, _get_run_dates(args), args.provider)
    )
    return {name: value for name, value in report.items() if name != "details"}


@_register_command("merge", "input", "warehouse", *_RUN_DATE_FLAGS, "--namespace")
def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Merge a landing zone into the stored facts and customer history, and reconcile it."""
    daily_stats = run_increment(
        spark, args.input, args.warehouse, _get_run_dates(args), args.namespace
    )
    return (
        daily_stats.agg(*[F.sum(name).alias(name) for name in daily_stats.columns[1:]])
        .first()
        .asDict()
    )


@_register_command("archive", "warehouse", "--before", "--namespace")
def _archive(spark: SparkSession, args: Namespace) -> dict:
    """Archive old date partitions of the fact table and carry their balances forward."""
    return {"archived_days": archive_days(_get_warehouse(spark, args), args.before)}


@_register_command("erase", "requests", "warehouse", "--as-of", "--namespace")
def _erase(spark: SparkSession, args: Namespace) -> dict:
    """Redact personal data for customers who requested erasure, and list the old files to delete."""
    requests = spark.read.json(args.requests, ERASURE_REQUEST, mode="FAILFAST")
    folders_to_delete = erase_customers(
        _get_warehouse(spark, args), requests, args.as_of
    )
    return {"passed": not folders_to_delete, "folders_to_delete": folders_to_delete}


@_register_command("load", "input", "warehouse", "--as-of", "--namespace")
def _load(spark: SparkSession, args: Namespace) -> dict:
    """Load the date partitions that are not yet in the fact table."""
    zone = LandingZone(args.input)
    extract = landing.read_customers(spark, zone.customers)
    loaded_days = load_new_days(
        _get_warehouse(spark, args), zone.transactions, extract, args.as_of
    )
    return {"loaded_days": loaded_days}


@_register_command(
    "merge-changes", "input", "warehouse", "--change-date", "--namespace"
)
def _merge_changes(spark: SparkSession, args: Namespace) -> dict:
    """Apply the change feed to the customer dimension."""
    changes = landing.read_changes(spark, LandingZone(args.input).changes)
    return {
        "version": dimension.merge_feed(
            _get_warehouse(spark, args), changes, args.change_date
        )
    }


@_register_command("replay", "input", "warehouse", "--as-of", "--namespace")
def _replay(spark: SparkSession, args: Namespace) -> dict:
    """Repair malformed codes in quarantined records and load the recovered rows."""
    extract = landing.read_customers(spark, LandingZone(args.input).customers)
    return {
        "recovered": replay_quarantine(
            _get_warehouse(spark, args), extract, args.as_of
        ).count()
    }


@_register_command("reconcile", "input", "warehouse")
def _reconcile(spark: SparkSession, args: Namespace) -> dict:
    """Check that the fact table's row counts and amounts match the manifest exactly."""
    manifest = landing.read_manifest(spark, LandingZone(args.input).manifest)
    daily_results = reconcile_days_strictly(
        _get_warehouse(spark, args).facts.read(), manifest
    )
    failing_days = sorted(daily_results.filter("status <> 'OK'").collect())
    return {
        "passed": not failing_days,
        "failing_days": [row.asDict() for row in failing_days],
    }


@_register_command("report", "warehouse")
def _report(spark: SparkSession, args: Namespace) -> dict:
    """Print the reconciliation report of the last full run."""
    return _get_warehouse(spark, args).report.read().first().asDict(recursive=True)


@_register_command("compact", "warehouse", "table", "--namespace")
def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact the small files that repeated loads have left in a table."""
    table = _table(spark, args)
    if table.day_column:
        return {"compacted_days": maintenance.compact(table)}
    return {"version": maintenance.compact_unpartitioned(table)}


@_register_command("history", "warehouse", "table", "--keep")
def _history(spark: SparkSession, args: Namespace) -> dict:
    """List a table's versions and the folders that the latest versions no longer reference."""
    table = _table(spark, args)
    versions = {version.number: version.published_at for version in table.history()}
    return {"versions": versions, "unused_folders": table.unused_folders(args.keep)}


@_register_command("restore", "warehouse", "table", "version", "--namespace")
def _restore(spark: SparkSession, args: Namespace) -> dict:
    """Restore a table to an earlier version."""
    return {"version": _table(spark, args).restore(args.version)}


@_register_command("export", "warehouse", "table", "target", "--provider")
def _export(spark: SparkSession, args: Namespace) -> dict:
    """Export a table's current version to a new managed table in the session's catalog."""
    table = _table(spark, args)
    df = table.balanced(table.read())
    catalog.save_as_table(df, args.target, args.provider, table.day_column)
    return {"rows": spark.table(args.target).count()}


@_register_command("query", "query", "archive", "result")
def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a predefined query over an archive and write the result as Parquet."""
    _resolve_choice("query", args.query, discover_queries())(
        spark, args.archive
    ).write.parquet(args.result)
    return {"rows": spark.read.parquet(args.result).count()}


def _get_run_dates(args: Namespace) -> RunDates:
    return RunDates(args.as_of, args.extract_date, args.change_date)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.namespace)


def _table(spark: SparkSession, args: Namespace) -> Table:
    return _resolve_choice("table", args.table, _get_warehouse(spark, args).tables())


def _resolve_choice(kind: str, name: str, choices: dict):
    if name not in choices:
        raise SystemExit(
            f"no {kind} named {name}; choose from {', '.join(sorted(choices))}"
        )
    return choices[name]
