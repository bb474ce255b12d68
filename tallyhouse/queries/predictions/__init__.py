"""Models trained on archived data and evaluated on held-out rows or days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.anomaly import score_transactions
from tallyhouse.models.channel import backfill_channels
from tallyhouse.models.forecast import forecast_counts
from tallyhouse.models.segments import segment_customers
from tallyhouse.models.upgrades import score_upgrade_propensity
from tallyhouse.operators.fx import convert_at_booking_rates
from tallyhouse.queries.inputs import Inputs


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by merchant category mix."""
    return segment_customers(Inputs(spark, data_dir).facts())


def channel_backfill_model(
    spark: SparkSession, data_dir: str, train_through: date = date(2026, 4, 26)
) -> DataFrame:
    """Predict each new transaction's channel, holding out deliveries after ``train_through``."""
    return backfill_channels(Inputs(spark, data_dir).latest(), train_through)


def tier_upgrade_propensity(
    spark: SparkSession, data_dir: str, month_end: date = date(2026, 2, 28)
) -> DataFrame:
    """Return each customer's probability of a tier upgrade next month and the actual outcome."""
    inputs = Inputs(spark, data_dir)
    return score_upgrade_propensity(inputs.dimension(), inputs.facts(), month_end)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 17)
) -> DataFrame:
    """Forecast two weeks of daily counts per currency and transaction type, alongside actuals."""
    return forecast_counts(Inputs(spark, data_dir).facts(), cutoff)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each new transaction from its customer's historical facts."""
    inputs = Inputs(spark, data_dir)
    return score_transactions(inputs.facts(), convert_at_booking_rates(inputs.latest()))
