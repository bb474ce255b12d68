"""Small inputs for tests. A row names only what matters; the rest is made up for the tests.

Dates, times and amounts are written as text, both in inputs and in :func:`values`.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from tallyhouse import schemas

AS_OF = date(2026, 4, 30)
LOAD_DATE = date(2026, 4, 1)
OPEN_END_DATE = "9999-12-31"

_TRANSACTION_DEFAULTS = {
    "customer_id": "ann",
    "amount": "10.00",
    "currency": "USD",
    "transaction_type": "payment",
    "merchant_category": "retail",
    "event_date": "2026-04-01",
    "event_timestamp": "2026-04-01T12:00:00",
}
_PARSERS = {
    DateType: date.fromisoformat,
    TimestampType: lambda text: datetime.fromisoformat(text).replace(
        tzinfo=timezone.utc
    ),
    DecimalType: Decimal,
}


def txn(transaction_id: str | None, **fields) -> dict:
    """Build a valid transaction, usable as either a raw row or a fact row."""
    row = {"transaction_id": transaction_id, **_TRANSACTION_DEFAULTS, **fields}
    return {
        "source_day": "2026-04-01",
        "batch_id": 1,
        "amount_usd": row["amount"],
        **row,
    }


def transaction_at(transaction_id: str, timestamp: str, **fields) -> dict:
    """Build a transaction whose event date and source day default to the date of ``timestamp``."""
    date_fields = {"event_date": timestamp[:10], "source_day": timestamp[:10]}
    return txn(transaction_id, event_timestamp=timestamp, **date_fields | fields)


def line(transaction_id: str | None, **fields) -> str:
    """Build a valid transaction serialized as a JSON line."""
    return json.dumps(
        {
            "transaction_id": transaction_id,
            **_TRANSACTION_DEFAULTS,
            "amount": 10,
            **fields,
        }
    )


def customer(customer_id: str | None, tier: str | None = "bronze", **fields) -> dict:
    contact = {"name": "A. Sample", "email": "a@example.com", "address": "1 Test Way"}
    location = {"city": "Leeds", "country": "GB"}
    return {"customer_id": customer_id, **contact, **location, "tier": tier, **fields}


def change(
    change_id: int, customer_id: str | None, tier: str | None, day: str, **fields
) -> dict:
    return customer(customer_id, tier, change_id=change_id, change_date=day, **fields)


def version(
    surrogate_key: str,
    customer_id: str,
    tier: str | None,
    start_date: str,
    end_date=OPEN_END_DATE,
    **fields,
) -> dict:
    validity = {
        "effective_from": start_date,
        "effective_to": end_date,
        "is_current": end_date == OPEN_END_DATE,
    }
    return customer(customer_id, tier, customer_sk=surrogate_key, **validity | fields)


def entry(
    day: str | None, rows: int | None, amount, bad=0, duplicates=0, batch_id=1
) -> dict:
    return dict(
        zip(schemas.MANIFEST.names, [batch_id, day, rows, amount, bad, duplicates])
    )


def quote(quote_id: int, currency: str, day: str, rate: str | None) -> dict:
    return dict(zip(schemas.FX_QUOTE.names, [quote_id, currency, day, rate]))


def build_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with ``schema``. Missing columns are null and extra ones are ignored."""

    def cast_value(value, field):
        parse = _PARSERS.get(type(field.dataType))
        return parse(str(value)) if parse and value is not None else value

    records = [
        {field.name: cast_value(row.get(field.name), field) for field in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples (nulls first), or as scalars if there is one column."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.replace(tzinfo=None).isoformat()
        return str(value) if isinstance(value, date | Decimal) else value

    table = (rows.selectExpr(*columns) if columns else rows).toArrow()
    records = zip(*[column.to_pylist() for column in table.columns])
    sorted_records = sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
    return [
        tuple(map(normalize_value, row)) if len(row) > 1 else normalize_value(row[0])
        for row in sorted_records
    ]


def write_landing_file(
    landing_dir: Path, day: str, *lines: str, name: str = "part.json"
) -> None:
    """Write the lines to a file in the partition directory for ``day``."""
    (landing_dir / f"day={day}").mkdir(parents=True, exist_ok=True)
    (landing_dir / f"day={day}" / name).write_text(
        "\n".join(lines) + "\n", encoding="utf-8"
    )


@dataclass(frozen=True)
class DataFrameBuilder:
    """Build test DataFrames with the library's schemas."""

    spark: SparkSession

    def frame(
        self, schema: StructType | str, rows: Iterable[Mapping | tuple]
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        records = [
            row if isinstance(row, Mapping) else dict(zip(schema.names, row))
            for row in rows
        ]
        return self.spark.createDataFrame(build_arrow_table(schema, records), schema)

    def raw(self, *rows: Mapping) -> DataFrame:
        return self.frame(schemas.DELIVERED_TRANSACTION, rows)

    def clean(self, *rows: Mapping) -> DataFrame:
        return self.frame(
            schemas.build_schema(schemas.DELIVERED_TRANSACTION, schemas.TRANSACTION),
            rows,
        )

    def facts(self, *rows: Mapping) -> DataFrame:
        return self.frame(schemas.FACT, rows)

    def lines(self, *texts: str) -> DataFrame:
        return self.frame(
            schemas.JSON_LINE, [(n, LOAD_DATE, text) for n, text in enumerate(texts)]
        )

    def customers(self, *rows: Mapping) -> DataFrame:
        return self.frame(schemas.CUSTOMER, rows)

    def changes(self, *rows: Mapping) -> DataFrame:
        return self.frame(schemas.CUSTOMER_CHANGE, rows)

    def dimension(self, *rows: Mapping) -> DataFrame:
        return self.frame(schemas.CUSTOMER_VERSION, rows)

    def manifest(self, *rows: Mapping) -> DataFrame:
        return self.frame(schemas.MANIFEST, rows)

    def quotes(self, *rows: Mapping) -> DataFrame:
        return self.frame(schemas.FX_QUOTE, rows)
