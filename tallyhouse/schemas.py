"""Explicit schemas for inputs and tables. Input readers never use schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
RATE = DecimalType(12, 6)

_STRING = StringType()
_DATE = DateType()
_LONG = LongType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order; a repeated name overrides the type."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its SQL type, like ``dict(df.dtypes)``."""
    return {field.name: field.dataType.simpleString() for field in schema}


# Source transaction format: dates are unparsed strings, and older files have no channel.
RAW_TRANSACTION = build_schema(
    transaction_id=_STRING,
    customer_id=_STRING,
    amount=MONEY,
    currency=_STRING,
    transaction_type=_STRING,
    merchant_category=_STRING,
    event_date=_STRING,
    event_timestamp=_STRING,
    channel=_STRING,
)
DELIVERED_TRANSACTION = build_schema(RAW_TRANSACTION, source_day=_DATE, batch_id=_LONG)
JSON_LINE = build_schema(line_id=_LONG, source_day=_DATE, raw_line=_STRING)
TRANSACTION = build_schema(
    RAW_TRANSACTION, event_date=_DATE, event_timestamp=TimestampType()
)
FACT = build_schema(
    TRANSACTION,
    customer_name=_STRING,
    customer_country=_STRING,
    customer_tier=_STRING,
    amount_usd=MONEY,
)
# Includes the delivery day to resolve conflicts between stored facts and later duplicates.
DATED_FACT = build_schema(FACT, source_day=_DATE)
FACT_WITHOUT_CHANNEL = StructType([field for field in FACT if field.name != "channel"])

CUSTOMER = build_schema(
    customer_id=_STRING,
    name=_STRING,
    email=_STRING,
    address=_STRING,
    city=_STRING,
    country=_STRING,
    tier=_STRING,
)
CUSTOMER_CHANGE = build_schema(
    build_schema(change_id=_LONG), CUSTOMER, change_date=_DATE
)
CUSTOMER_DELETION = build_schema(
    deletion_id=_LONG, customer_id=_STRING, change_date=_DATE
)
ERASURE_REQUEST = build_schema(
    request_id=_LONG, customer_id=_STRING, request_date=_DATE
)
CUSTOMER_VERSION = build_schema(
    build_schema(customer_sk=_STRING),
    CUSTOMER,
    effective_from=_DATE,
    effective_to=_DATE,
    is_current=BooleanType(),
)

MANIFEST = build_schema(
    batch_id=_LONG,
    manifest_date=_STRING,
    expected_row_count=IntegerType(),
    expected_sum_amount=DoubleType(),
    bad_records_injected=IntegerType(),
    duplicates_injected=IntegerType(),
)
# Manifest files use the key "date". Counts are longs, as one entry may cover a large daily feed.
MANIFEST_FILE = build_schema(
    batch_id=_LONG,
    date=_STRING,
    expected_row_count=_LONG,
    expected_sum_amount=DoubleType(),
    bad_records_injected=_LONG,
    duplicates_injected=_LONG,
)

FX_QUOTE = build_schema(
    quote_id=_LONG, currency=_STRING, rate_date=_DATE, rate_to_usd=RATE
)
