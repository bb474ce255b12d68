"""Register Parquet tables in the catalog so SQL users can query them without this library."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files


class ParquetSource(NamedTuple):
    """A Parquet directory with its stored columns and active partitions, if any."""

    folder: str
    columns: Collection[str]
    partitioned_by: str | None
    partitions: Sequence[str] | None


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace at ``location`` if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_qualified_name(namespace)} LOCATION :location",
        args={"location": files.qualify_path(spark, location)},
    )


def save_as_table(
    df: DataFrame, name: str, provider: str = "parquet", day_column: str | None = None
) -> None:
    """Save ``df`` as a managed table in any format the catalog supports.

    Fails if the table exists, because replacing a managed table would delete its data files.
    """
    df.write.saveAsTable(name, provider, mode="errorifexists", partitionBy=day_column)


def require_replaceable(spark: SparkSession, name: str) -> None:
    """Raise if the table exists and is not external. External tables keep their files on drop."""
    if spark.catalog.tableExists(_quote_qualified_name(name)):
        table_type = spark.catalog.getTable(_quote_qualified_name(name)).tableType
        if table_type != "EXTERNAL":
            raise FileExistsError(
                f"{name} is {table_type}, not an external table; drop or rename it"
            )


def swap_table(spark: SparkSession, staging_table: str, name: str) -> None:
    """Rename ``staging_table`` to ``name``, which must be unused or refer to an external table.

    An existing external table is dropped, but its data files are preserved.
    """
    require_replaceable(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {_quote_qualified_name(name)}")
    spark.sql(
        f"ALTER TABLE {_quote_qualified_name(staging_table)} RENAME TO {_quote_qualified_name(name)}"
    )


def replace_view(
    spark: SparkSession,
    view: str,
    column_types: Mapping[str, str],
    sources: Sequence[ParquetSource],
) -> None:
    """Create or replace a view over the Parquet sources in a single catalog operation."""
    selects = []
    for source in sources:
        relation = (
            f"parquet.{_quote_identifier(files.qualify_path(spark, source.folder))}"
        )
        select = (
            f"SELECT {_build_select_list(column_types, source.columns)} FROM {relation}"
        )
        if source.partitioned_by:
            partition_values = ", ".join(f"'{value}'" for value in source.partitions)
            select += f" WHERE {_quote_identifier(source.partitioned_by)} IN ({partition_values})"
        selects.append(select)
    query = " UNION ALL ".join(selects) or build_empty_select(column_types)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_qualified_name(view)} AS {query}")


def build_empty_select(column_types: Mapping[str, str]) -> str:
    """Build a SELECT statement that has the given column types and returns no rows."""
    return f"SELECT {_build_select_list(column_types, ())} LIMIT 0"


def _build_select_list(
    column_types: Mapping[str, str], stored_columns: Collection[str]
) -> str:
    return ", ".join(
        f"CAST({_quote_identifier(name) if name in stored_columns else 'NULL'} AS {dtype}) AS {_quote_identifier(name)}"
        for name, dtype in column_types.items()
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_qualified_name(name: str) -> str:
    return ".".join(_quote_identifier(part) for part in name.split("."))
