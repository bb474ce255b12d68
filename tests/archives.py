"""Test archive generation: an empty archive, and one in which almost every row is an edge case.

All data is synthetic, including the corrupted lines. Values are sampled from small pools,
so ties, duplicate keys, nulls and overlapping validity periods are common.
"""

import json
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallyhouse import schemas
from tallyhouse.domain import CHANNELS, CURRENCIES, TIERS
from tests.builders import OPEN_END_DATE, build_arrow_table, entry, quote

_SCHEMAS = {
    "raw_transactions": schemas.DELIVERED_TRANSACTION,
    "raw_json_lines": schemas.JSON_LINE,
    "raw_customers": schemas.CUSTOMER,
    "customer_changes": schemas.CUSTOMER_CHANGE,
    "customer_deletions": schemas.CUSTOMER_DELETION,
    "erasure_requests": schemas.ERASURE_REQUEST,
    "source_manifest": schemas.MANIFEST,
    "stored_facts": schemas.FACT_WITHOUT_CHANNEL,
    "stored_dim_customer": schemas.CUSTOMER_VERSION,
    "fx_rates": schemas.FX_QUOTE,
}
_MAX_AMOUNT = "9999999999999999.99"
# The last two sort one way by code point and the other way in UTF-16.
_EDGE_CASE_STRINGS = ["", " ", "null", 'a"b\\', "x\ny\r", "é", "é", "～", "\U0001f600"]
_EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "2026",
    "2026-4",
    "2026-4-7",
    " 2026-04-02 ",
    "2026-04-02T9",
]
_EDGE_CASE_DATES += [
    "2026-02-30",
    "2026-05-01",
    "20260402",
    "02/04/2026",
    "1500-03-01",
    "1969-12-31",
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "pending",
    "10:00",
    "2026-04",
    "2026-04-02 10:00:00.25",
]
_EDGE_CASE_TIMESTAMPS += [
    "2026-04-02T15:30:00+05:30",
    "2026-04-02T10:00:00Z",
    "2026-04-02T25:00:00",
]
_EDGE_CASE_TIMESTAMPS += ["2026-03-08T02:30:00", "1969-12-31T23:59:59"]
_EDGE_CASE_AMOUNTS = [
    '"12.5"',
    "1e2",
    "0.005",
    "0.004",
    "1e30",
    '"abc"',
    "true",
    "[1]",
    _MAX_AMOUNT,
]
_EDGE_CASE_JSON_FIELDS = [
    '"amount": 7',
    '"Amount": 1',
    '"tags": ["a"]',
    '"device": {"os": "x"}',
]
_EDGE_CASE_JSON_FIELDS += [
    '"customer_id": 42',
    '"ch\\u0061nnel": "web"',
    '"currency": null',
    '"": false',
]
_INVALID_JSON_RECORDS = [
    "",
    "  ",
    "null",
    "[]",
    "12",
    '"text"',
    "{'amount': 1}",
    '{"amount": 1,}',
    "{}",
]


def write_archive(archive_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every archive table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            build_arrow_table(schema, tables.get(name, [])),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of an edge-case archive, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    facts = [
        rng.fact(txn_id)
        for txn_id in _EDGE_CASE_STRINGS + [f"t{n}" for n in range(90, 500)]
    ]
    facts += [
        rng.charged_again(fact, f"again{n}") for n, fact in enumerate(facts[:40] * 2)
    ]
    return {
        "raw_transactions": rng.with_repeats([rng.delivered() for _ in range(400)]),
        "raw_json_lines": [
            {"line_id": n, "source_day": rng.source_day(), "raw_line": text}
            for n, text in enumerate(rng.with_repeats([rng.line() for _ in range(300)]))
        ],
        "raw_customers": rng.with_repeats([rng.customer() for _ in range(40)]),
        "customer_changes": [rng.change(n * 7 - 100) for n in range(120)],
        "source_manifest": rng.with_repeats([rng.entry() for _ in range(150)]),
        "stored_facts": facts,
        "stored_dim_customer": [rng.version(f"k{n}") for n in range(150)],
        "fx_rates": [rng.quote(n) for n in range(40)],
        "customer_deletions": [rng.change(n) | {"deletion_id": n} for n in range(40)],
        "erasure_requests": [rng.request(n) for n in range(15)],
    }


class _RandomRowGenerator(Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate: float = 0.15):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def text(self, *typical_values: str) -> str | None:
        return self.mostly(typical_values, [None] * 5 + _EDGE_CASE_STRINGS, 0.25)

    def with_repeats(self, rows: list) -> list:
        return self.sample(
            rows + self.choices(rows[:20], k=len(rows) // 5), len(rows) * 6 // 5
        )

    def near(self, *base_dates: str) -> date:
        return date.fromisoformat(self.choice(base_dates)) + timedelta(
            days=self.randint(-1, 1)
        )

    def customer_id(self) -> str:
        return self.mostly(
            ["hot"] * 15 + [f"c{n}" for n in range(30)],
            ["C1", " c1", *_EDGE_CASE_STRINGS],
        )

    def source_day(self) -> date:
        return self.near("2026-04-02", "2026-04-16", "2026-04-27")

    def delivered(self) -> dict:
        day = self.near("2026-03-31", "2026-04-16", "2026-04-29")
        return {
            "transaction_id": self.mostly(
                [f"t{n}" for n in range(150)], [None, *_EDGE_CASE_STRINGS]
            ),
            "customer_id": self.mostly([self.customer_id()], [None], 0.03),
            "amount": self.mostly(
                ["10.00", "0.01", "12.50"], [None, "0", "-0.05", _MAX_AMOUNT]
            ),
            "currency": self.mostly(CURRENCIES, [None, "", " eur", "usd", "JPY"]),
            "transaction_type": self.mostly(
                ["deposit", "payment"], [None, "Deposit ", "refund"]
            ),
            "merchant_category": self.text("retail", "atm"),
            "event_date": self.mostly([str(day)], _EDGE_CASE_DATES, 0.2),
            "event_timestamp": self.mostly(
                [f"{day}T10:00:00"], _EDGE_CASE_TIMESTAMPS, 0.5
            ),
            "channel": self.text(*CHANNELS),
            "source_day": self.source_day(),
            "batch_id": self.randint(-2, 150),
        }

    def line(self) -> str:
        row = self.delivered()
        fields = {name: json.dumps(row[name]) for name in schemas.RAW_TRANSACTION.names}
        fields["amount"] = self.mostly([row["amount"] or "null"], _EDGE_CASE_AMOUNTS)
        parts = [
            f'"{name}": {value}'
            for name, value in fields.items()
            if self.random() > 0.02
        ]
        parts += self.sample(_EDGE_CASE_JSON_FIELDS, self.choice([0, 0, 1, 2]))
        text = "{" + ", ".join(self.sample(parts, len(parts))) + "}"
        corrupted = [
            text[:-1],
            text[:40],
            f"{text} x",
            text + text,
            f"[{text}]",
            f"\t{text} ",
        ]
        return self.mostly([text], corrupted + _INVALID_JSON_RECORDS, 0.2)

    def customer(self) -> dict:
        return {
            "customer_id": self.mostly([self.customer_id()], [None], 0.05),
            "name": self.text("Ann Lee", "ann lea ", "Anna Lee", "Al", "Bö Ek"),
            "email": self.text(
                *[f"U{n}@example.com" for n in range(30)], " u1@example.com"
            ),
            "address": self.mostly(
                ["1 Test Way"], [None, "", "2 Test Way", "3 Test Way"], 0.4
            ),
            "city": self.mostly(["Leeds"], [None, "", " LEEDS", "York"], 0.3),
            "country": self.text("GB", "NA"),
            "tier": self.mostly(TIERS[:3], [None, "Gold", "platinum"], 0.25),
        }

    def change(self, change_id: int) -> dict:
        day = self.near("2026-03-01", "2026-04-01", "2026-04-16", "2026-04-29")
        return self.customer() | {"change_id": change_id, "change_date": day}

    def request(self, request_id: int) -> dict:
        day = self.near("2026-04-30")
        return self.customer() | {"request_id": request_id, "request_date": day}

    def version(self, surrogate_key: str) -> dict:
        boundary_dates = [
            "2025-12-31",
            "2026-01-31",
            "2026-03-01",
            "2026-03-15",
            "2026-03-31",
        ]
        end_date = self.mostly([self.near(*boundary_dates[1:])], [OPEN_END_DATE], 0.4)
        return self.customer() | {
            "customer_sk": surrogate_key,
            "customer_id": self.mostly(
                [self.customer_id()], ["idle", "stranger"], 0.05
            ),
            "effective_from": self.near(*boundary_dates, boundary_dates[0]),
            "effective_to": end_date,
            "is_current": self.mostly([end_date == OPEN_END_DATE], [True, False]),
        }

    def fact(self, transaction_id: str) -> dict:
        day = self.near(
            "2026-01-31", "2026-03-01", "2026-03-08", "2026-03-16", "2026-03-31"
        )
        seconds = self.choice(
            [-60, 0, 0, 60, 120, 120.5, 1800, 3600, 3601, 5402, 36000]
        )
        timestamp = datetime(day.year, day.month, day.day) + timedelta(seconds=seconds)
        amount = self.mostly(
            ["10.00", "500.00", "1000.00"], ["0", "-700.00", "10000", _MAX_AMOUNT]
        )
        return {
            "transaction_id": transaction_id,
            "customer_id": self.mostly(
                [self.customer_id()], ["idle" if day.month < 3 else "new"]
            ),
            "amount": amount,
            "currency": self.mostly(["USD", "EUR"], ["INR", "JPY", ""]),
            "transaction_type": self.mostly(
                ["payment"], ["deposit", "deposit", "Deposit"], 0.3
            ),
            "merchant_category": self.text("retail", "atm"),
            "event_date": day,
            "event_timestamp": self.mostly([timestamp], [None]),
            "customer_name": self.text("Ann Lee"),
            "customer_country": self.text("GB"),
            "customer_tier": self.text(*TIERS),
            "amount_usd": amount,
        }

    def charged_again(self, fact: dict, transaction_id: str) -> dict:
        delay = timedelta(seconds=self.choice([0, 0.5, 120, 120.001]))
        timestamp = fact["event_timestamp"] and fact["event_timestamp"] + delay
        return fact | {"transaction_id": transaction_id, "event_timestamp": timestamp}

    def entry(self) -> dict:
        def sample_count() -> int | None:
            return self.mostly([0, 1, 2, 3], [None, -1, 2**31 - 1])

        day = self.mostly(
            [str(self.near("2026-03-31", "2026-04-20"))], _EDGE_CASE_DATES
        )
        amount = self.mostly(
            [10.0, 22.5], [None, float("nan"), float("inf"), 1.005, -0.125]
        )
        return entry(
            day,
            sample_count(),
            amount,
            sample_count(),
            sample_count(),
            self.randint(0, 160),
        )

    def quote(self, quote_id: int) -> dict:
        day = self.near("2026-03-02", "2026-03-31", "2026-04-16")
        rate = self.mostly(["1.085", "0.012345", "1.5"], [None, "0", "-1"], 0.3)
        return quote(
            quote_id, self.choice(["EUR", "GBP", "JPY", "eur"]), str(day), rate
        )
