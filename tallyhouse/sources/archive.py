"""Readers for archived inputs and tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse import schemas


@dataclass(frozen=True)
class Archive:
    """Archive reader that uses explicit schemas to avoid inferring them from Parquet footers."""

    spark: SparkSession
    root: str

    def transactions(self) -> DataFrame:
        """Read unvalidated transactions with their delivery day and batch ID."""
        return self._read("raw_transactions", schemas.DELIVERED_TRANSACTION)

    def json_lines(self) -> DataFrame:
        """Read the unparsed lines of the JSON feed, which has no manifest."""
        return self._read("raw_json_lines", schemas.JSON_LINE)

    def customers(self) -> DataFrame:
        """Read the full customer extract."""
        return self._read("raw_customers", schemas.CUSTOMER)

    def changes(self) -> DataFrame:
        """Read dated customer change records."""
        return self._read("customer_changes", schemas.CUSTOMER_CHANGE)

    def deletions(self) -> DataFrame:
        """Read customer deletions from the change feeds, with their effective dates."""
        return self._read("customer_deletions", schemas.CUSTOMER_DELETION)

    def erasure_requests(self) -> DataFrame:
        """Read customer requests for PII erasure."""
        return self._read("erasure_requests", schemas.ERASURE_REQUEST)

    def manifest(self) -> DataFrame:
        """Read the control totals reported by the source systems."""
        return self._read("source_manifest", schemas.MANIFEST)

    def facts(self) -> DataFrame:
        """Read the fact table written by previous loads."""
        return self._read("stored_facts", schemas.FACT_WITHOUT_CHANNEL)

    def dimension(self) -> DataFrame:
        """Read the SCD Type 2 customer dimension written by previous loads."""
        return self._read("stored_dim_customer", schemas.CUSTOMER_VERSION)

    def quotes(self) -> DataFrame:
        """Read daily market exchange rates."""
        return self._read("fx_rates", schemas.FX_QUOTE)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.parquet")
