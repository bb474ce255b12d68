"""Warehouse table definitions and their storage layout."""

from pyspark.sql import SparkSession

from tallyhouse.sources import catalog
from tallyhouse.sources.buckets import BucketedTable
from tallyhouse.sources.tables import Table


class Warehouse:
    """The output tables stored under one ``root`` directory.

    With a ``namespace`` (created if missing), the fact table and customer dimension are also
    registered in the catalog as ``<namespace>.fact_transactions`` and ``<namespace>.dim_customer``.

    Streaming jobs bucket tables that have no date partitions and rewrite only affected buckets.
    Set ``buckets`` high enough to keep each under 1 GB; changing it requires one full rewrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        buckets: int = 16,
    ):
        self.spark = spark
        self.root = root
        self.namespace = namespace
        self.buckets = buckets
        if namespace:
            catalog.ensure_namespace(spark, namespace, f"{root}/catalog")

        self.facts = self._in_catalog("fact_transactions", "event_date")
        self.dimension = self._in_catalog("dim_customer")
        self.current_customers = self.table("current_customers")
        self.change_log = self.table("customer_change_log")
        self.load_log = self.table("load_log")
        self.held_facts = self.table("held_facts", "event_date")
        self.dropped_versions = self.table("dropped_customer_versions")
        self.applied_changes = self.table("applied_changes", "change_date")
        self.archived_facts = self.table("archived_facts", "event_date")
        self.forward_balances = self.table("forward_balances")
        self.daily_totals = self.table("daily_totals")
        self.activity_sketches = self.table("activity_sketches")
        self.id_filter = self.table("transaction_id_filter")

        # Written by the streaming jobs.
        self.clean = self.table("clean_transactions", "source_day")
        self.timely = self.table("timely_transactions", "source_day")
        self.late = self.table("late_transactions", "source_day")
        self.tiered_transactions = self.table("tiered_transactions", "event_date")
        self.fact_ids = self.table("fact_ids")
        self.tiered_ids = self.table("tiered_transaction_ids")
        self.sessions = self.table("customer_sessions", "end_day")
        self.counted_records = self.table("counted_records", "event_day")
        self.hourly_totals = self.table("hourly_totals")
        self.batch_tallies = self.table("batch_tallies")
        self.batch_states = self.table("batch_states")
        self.limit_alerts = self.table("limit_alerts")

        # Stored as JSON to be human-readable.
        self.quarantine = Table(spark, f"{root}/quarantine", "source_day", "json")
        self.rejected_customers = Table(
            spark, f"{root}/rejected_customers", None, "json"
        )
        self.rejected_changes = Table(spark, f"{root}/rejected_changes", None, "json")
        self.report = Table(spark, f"{root}/reconciliation_report", None, "json")

    def table(self, name: str, day_column: str | None = None) -> Table:
        """Return the named Parquet table in this warehouse."""
        return Table(self.spark, f"{self.root}/{name}", day_column)

    def bucketed(self, table: Table, key: str) -> BucketedTable:
        """Wrap a table that has no date partitions so it is bucketed by ``key``."""
        return BucketedTable(table, key, self.buckets)

    def tables(self) -> dict[str, Table]:
        """Return the standard tables by attribute name, including those not yet written."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }

    def _in_catalog(self, name: str, day_column: str | None = None) -> Table:
        view = f"{self.namespace}.{name}" if self.namespace else None
        return Table(self.spark, f"{self.root}/{name}", day_column, view=view)
