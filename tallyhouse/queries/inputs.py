"""Shared query inputs: archived data, landing files exported from it, and a scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.dedup import get_latest_transactions
from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.validation import get_valid_records, validate
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.queries.period import AS_OF
from tallyhouse.sources import export, landing
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.landing import LandingZone
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, namespace: str | None = None) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), namespace)


class Inputs(Archive):
    """An archive with helpers to run the initial pipeline stages and export landing files."""

    def validated(self, as_of: date = AS_OF) -> DataFrame:
        """Return the incoming transactions with their validation results."""
        return validate(self.transactions(), as_of)

    def clean(self) -> DataFrame:
        """Return the valid incoming transactions, including duplicates."""
        return get_valid_records(self.validated())

    def latest(self) -> DataFrame:
        """Return the latest valid record for each incoming transaction."""
        return get_latest_transactions(self.clean())

    def new_facts(self) -> DataFrame:
        """Transform the incoming transactions into fact rows."""
        raw = self.transactions()
        return to_facts(self.clean(), self.customers(), sample_from=raw, ids_from=raw)

    def landed_lines(self) -> DataFrame:
        """Export the raw feed to daily directories and read it back with the declared schema."""
        path = new_scratch_path(self.spark, "lines")
        export.export_lines(self.json_lines(), path)
        return landing.read_transactions(self.spark, path)

    def landed_customers(self) -> DataFrame:
        """Export the customer extract as JSON Lines and read it back with the declared schema."""
        path = new_scratch_path(self.spark, "customers")
        export.export_records(self.customers(), path)
        return landing.read_customers(self.spark, path)

    def landed_changes(self) -> DataFrame:
        """Export the change records as JSON Lines and read them back with the declared schema."""
        path = new_scratch_path(self.spark, "changes")
        export.export_records(self.changes(), path)
        return landing.read_changes(self.spark, path)

    def landed_manifest(self) -> DataFrame:
        """Export the manifest as JSON arrays and read it back with the declared schema."""
        path = new_scratch_path(self.spark, "manifest")
        export.export_manifest(self.manifest(), path)
        return landing.read_manifest(self.spark, path)

    def landing_zone(self, gzip_manifest: bool = True) -> LandingZone:
        """Export all four inputs of a full run to a new landing zone."""
        zone = LandingZone(new_scratch_path(self.spark, "landing"))
        run_concurrently(
            self.spark,
            lambda: export.export_transactions(self.transactions(), zone.transactions),
            lambda: export.export_records(self.customers(), zone.customers),
            lambda: export.export_records(self.changes(), zone.changes),
            lambda: export.export_manifest(
                self.manifest(), zone.manifest, gzip_manifest
            ),
        )
        return zone
