"""Customer tier queries that require SCD Type 2 dimension history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import tiers
from tallyhouse.operators.temporal import join_as_of
from tallyhouse.queries.period import QUARTER_END
from tallyhouse.sources.archive import Archive


def tier_at_transaction_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored fact to the customer version and tier effective on its event date."""
    archive = Archive(spark, data_dir)
    return join_as_of(archive.facts(), archive.dimension(), ["tier"]).selectExpr(
        "transaction_id",
        "customer_id",
        "event_date",
        "amount_usd",
        "customer_sk",
        "tier AS tier_at_event",
        "match_kind",
    )


def tier_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per tier for each day of the dimension history."""
    return tiers.count_tiers_by_day(Archive(spark, data_dir).dimension())


def tier_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tier changes for each customer."""
    return tiers.changes(Archive(spark, data_dir).dimension())


def tier_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly tier transitions, including customer entries and exits."""
    return tiers.count_tier_transitions(Archive(spark, data_dir).dimension())


def tier_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast customers per tier over two years from the last quarter's monthly transitions."""
    month_ends = [date(2025, 12, 31), date(2026, 1, 31), date(2026, 2, 28), QUARTER_END]
    return tiers.forecast_tier_mix(Archive(spark, data_dir).dimension(), month_ends)


def tier_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the volume misattributed by using the tier denormalized at load time."""
    archive = Archive(spark, data_dir)
    return tiers.compare_tier_attribution(archive.facts(), archive.dimension())


def volume_around_tier_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's volume in the two weeks before and after a tier change."""
    archive = Archive(spark, data_dir)
    return tiers.compute_volume_around_tier_changes(
        archive.dimension(), archive.facts()
    )
