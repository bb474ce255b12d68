"""Profile incoming data to detect feed changes before they affect downstream metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    ln,
    stack,
    trim,
    when,
)
from pyspark.sql.types import NumericType, StructType

from tallyhouse.functions.columns import optimization_barrier, count_or_zero
from tallyhouse.functions.json_text import (
    decode_members,
    decoded_value,
    member_types,
    skeleton,
)
from tallyhouse.schemas import MONEY
from tallyhouse.sources.scratch import materialize


def profile_columns(
    df: DataFrame,
    group_col: str,
    text_cols: Sequence[str],
    amount_cols: Sequence[str] = (),
) -> DataFrame:
    """Profile null, blank and exact distinct counts, range and max length per ``group_col`` value.

    Rows are pre-aggregated by value, so one scan covers all columns and neither a large group
    nor a frequent value causes skew.
    """
    null_text = lit(None).cast("string")
    null_amount = lit(None).cast(MONEY)
    stack_rows = [(name, col(name), null_amount) for name in text_cols]
    stack_rows += [(name, null_text, col(name)) for name in amount_cols]
    unpivoted_df = df.select(
        group_col,
        stack(
            lit(len(stack_rows)),
            *[expr for name, *values in stack_rows for expr in (lit(name), *values)]
        ),
    ).toDF(group_col, "column_name", "text", "amount")

    text, count = col("text"), col("count")
    is_null = text.isNull() & isnull("amount")
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy(group_col, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_or_zero(F.sum(when(is_null, count))).alias("null_count"),
            count_or_zero(F.sum(when(trim(text) == "", count))).alias("blank_count"),
            count_if(~is_null).alias("distinct_count"),
            coalesce(F.min(text), F.min("amount").cast("string")).alias("min_value"),
            coalesce(F.max(text), F.max("amount").cast("string")).alias("max_value"),
            F.max(length(text)).alias("max_length"),
        )
    )


def detect_schema_drift(lines: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return each top-level JSON key and value type in ``raw_line``, with first and last day seen.

    ``expected_schema`` has string and numeric fields; ``verdict`` is ``ok``, ``wrong_type`` or
    ``undeclared``.
    """
    structure_counts = lines.groupBy(skeleton(col("raw_line")).alias("skeleton")).agg(
        F.count("*").alias("line_count"),
        F.min("source_day").alias("first_day"),
        F.max("source_day").alias("last_day"),
    )
    observed_fields = (
        structure_counts.withColumn(
            "envelope", optimization_barrier(decode_members(col("skeleton")))
        )
        .withColumn("members", decoded_value(col("envelope")))
        .select(
            "line_count", "first_day", "last_day", inline(member_types(col("members")))
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    field_name = col("field_name")
    json_type = col("json_type")
    numeric_fields = [
        field.name
        for field in expected_schema
        if isinstance(field.dataType, NumericType)
    ]
    expected_type = when(field_name.isin(numeric_fields), "number").otherwise("string")
    status = (
        when(~field_name.isin(expected_schema.names), "undeclared")
        .when((json_type == "null") | (json_type == expected_type), "ok")
        .otherwise("wrong_type")
    )
    return observed_fields.withColumn("verdict", status)


def compute_distribution_drift(
    baseline_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) of text columns and each value's contribution.

    Add-one smoothing keeps the result finite for values that appear on only one side.
    """
    unpivoted_df = (
        baseline_df.select(*columns, lit(False).alias("is_new"))
        .unionByName(new_df.select(*columns, lit(True).alias("is_new")))
        .unpivot("is_new", list(columns), "column_name", "column_value")
    )
    value_counts = materialize(
        unpivoted_df.groupBy("column_name", "column_value").agg(
            count_if(~col("is_new")).alias("base_count"),
            count_if("is_new").alias("new_count"),
        ),
        "value-counts",
    )
    base_smoothed = col("base_count") + 1
    new_smoothed = col("new_count") + 1
    base_share = col("base_share")
    new_share = col("new_share")
    # Both broadcast tables have one row per profiled column.
    totals = value_counts.groupBy("column_name").agg(
        F.sum(base_smoothed).alias("base_total"), F.sum(new_smoothed).alias("new_total")
    )
    psi_by_value = (
        value_counts.join(broadcast(totals), "column_name")
        .withColumn("base_share", base_smoothed / col("base_total"))
        .withColumn("new_share", new_smoothed / col("new_total"))
        .withColumn("drift", (new_share - base_share) * ln(new_share / base_share))
        .drop("base_total", "new_total")
    )
    psi_by_column = psi_by_value.groupBy("column_name").agg(
        F.sum("drift").alias("column_drift")
    )
    return psi_by_value.join(broadcast(psi_by_column), "column_name")
