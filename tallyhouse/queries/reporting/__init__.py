"""Transaction volume reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import volume
from tallyhouse.queries.inputs import Inputs


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume by month, country, tier and transaction type, with all subtotals."""
    return volume.build_volume_cube(Inputs(spark, data_dir).facts())


def channel_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming transactions by day and type, pivoted by channel."""
    return volume.compute_channel_mix(Inputs(spark, data_dir).latest())


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by volume for each country and month."""
    return volume.get_top_customers(Inputs(spark, data_dir).facts())


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per currency and type, flagging outliers against the weekday baseline."""
    return volume.detect_weekday_anomalies(Inputs(spark, data_dir).facts())
