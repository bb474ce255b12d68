"""Queries that process customer requests to erase personal data."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.operators.enrich import DENORMALIZED_ATTRIBUTES
from tallyhouse.operators.feeds import validate_changes
from tallyhouse.operators.privacy import due_customers, flag_for_erasure
from tallyhouse.operators.validation import get_rejected_records, validate
from tallyhouse.plans.erasure import erase_customers
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.queries.inputs import Inputs, create_warehouse
from tallyhouse.queries.period import AS_OF, EXTRACT_DATE
from tallyhouse.schemas import CUSTOMER
from tallyhouse.sources.landing import decode_transactions


def customer_erasure(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Apply due erasures and return all dimension, fact, quarantine and rejected change rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_warehouse(spark)
    validated_lines = validate(decode_transactions(inputs.json_lines()), as_of)
    _, rejected_changes = validate_changes(inputs.changes(), EXTRACT_DATE)
    table_specs = {
        "dimension": (warehouse.dimension, inputs.dimension(), "customer_sk"),
        "facts": (warehouse.facts, inputs.facts(), "transaction_id"),
        "quarantine": (
            warehouse.quarantine,
            get_rejected_records(validated_lines),
            "transaction_id",
        ),
        "rejects": (warehouse.rejected_changes, rejected_changes, "change_id"),
    }
    run_concurrently(
        spark, *[partial(table.replace, df) for table, df, _ in table_specs.values()]
    )
    erase_customers(warehouse, inputs.erasure_requests(), as_of)

    column_renames = {
        fact_col: dim_col for dim_col, fact_col in DENORMALIZED_ATTRIBUTES.items()
    }
    table_dfs = [
        table.read()
        .withColumnsRenamed(column_renames)
        .withColumns(
            {"store": lit(table_name), "record_id": col(key_col).cast("string")}
        )
        for table_name, (table, _, key_col) in table_specs.items()
    ]
    output_columns = ["store", "record_id", *CUSTOMER.names, "amount", "amount_usd"]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    customers_to_erase = due_customers(inputs.erasure_requests(), as_of)
    flagged = flag_for_erasure(
        combined.select(*output_columns, col("raw_line").alias("line")),
        customers_to_erase,
    )
    is_raw_line_erased = (col("store") == "quarantine") & isnull("line")
    is_erased = (col("is_due") | is_raw_line_erased).alias("erased")
    return flagged.select(*output_columns, col("line").alias("raw_line"), is_erased)
