"""Helpers for comparing Spark query results with reference SQL run on the same archive."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallyhouse.queries.catalogue import Query


@contextmanager
def running(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Run the queries in a thread pool, since a single small query leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for name, query in queries.items()
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_queries(
    request: pytest.FixtureRequest, queries: Mapping[str, Query]
) -> dict[str, Query]:
    """Return the queries matching the ``name`` parameter of the requesting module's selected tests."""
    tests = [item for item in request.session.items if item.module is request.module]
    names = {
        item.callspec.params.get("name") for item in tests if hasattr(item, "callspec")
    }
    return {name: query for name, query in queries.items() if name in names}


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL with the Parquet files in ``data_dir`` and ``tables`` registered as views."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Only doubles get a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        ]
        for row in zip(*table.to_pydict().values())
    ]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )
