"""Customer ledger, activity and identity resolution queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import activity, identity, ledger
from tallyhouse.queries.period import QUARTER_END
from tallyhouse.sources.archive import Archive


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ledger entry per stored fact, with the customer's running balance."""
    return ledger.running_balance(Archive(spark, data_dir).facts())


def customer_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements with customer details as of each month end."""
    archive = Archive(spark, data_dir)
    return ledger.build_monthly_statements(archive.facts(), archive.dimension())


def customer_rolling_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's daily volume with trailing 7-day and 30-day totals."""
    return ledger.compute_rolling_volume(Archive(spark, data_dir).facts())


def fx_position_revaluation(
    spark: SparkSession, data_dir: str, day: date = QUARTER_END
) -> DataFrame:
    """Revalue net positions per customer and currency at the closing rate, with the FX gain."""
    archive = Archive(spark, data_dir)
    return ledger.revalue_positions(archive.facts(), archive.quotes(), day)


def dormant_customers(
    spark: SparkSession, data_dir: str, day: date = QUARTER_END
) -> DataFrame:
    """Find existing customers with no transactions in the 30 days up to ``day``."""
    archive = Archive(spark, data_dir)
    return activity.find_dormant_customers(archive.dimension(), archive.facts(), day)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the month first seen."""
    archive = Archive(spark, data_dir)
    return activity.compute_cohort_retention(archive.dimension(), archive.facts())


def customer_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates by fuzzy matching customer names within each city."""
    return identity.find_similar_names(Archive(spark, data_dir).customers())


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a cluster of accounts linked by shared emails or addresses."""
    return identity.find_linked_accounts(Archive(spark, data_dir).customers())
