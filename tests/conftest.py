"""Shared pytest fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.sources.warehouse import Warehouse
from tests.builders import DataFrameBuilder

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "catalog"),
        "spark.sql.shuffle.partitions": 8,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        "spark.driver.memory": "4g",
        # A half-hour UTC offset plus DST exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # These settings only reduce the fixed overhead of running many small jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.sql.artifact.isolation.enabled": False,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 1024,
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample archives ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def make(spark) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def large_sources(monkeypatch) -> None:
    """Patch the source size to 1 TiB so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr("tallyhouse.operators.sizing.source_bytes", lambda df: 2**40)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
