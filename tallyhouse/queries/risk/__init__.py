"""Queries that select stored facts for risk review or audit."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import risk
from tallyhouse.sources.archive import Archive


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that duplicate another within two minutes under a different ID."""
    return risk.find_duplicate_charges(Archive(spark, data_dir).facts())


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose customer made five or more within a one-hour window."""
    return risk.velocity(Archive(spark, data_dir).facts())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find USD amount outliers within each merchant category, using exact quartiles."""
    return risk.find_outliers(Archive(spark, data_dir).facts())


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample: all high-value facts and 1% of the rest."""
    return risk.stratified_sample(Archive(spark, data_dir).facts())
