"""Tests for reading and writing landing files. The malformed lines are synthetic test data."""

import json
from datetime import date

import pytest

from tallyhouse.operators.enrich import to_facts
from tallyhouse.operators.profiling import detect_schema_drift
from tallyhouse.operators.validation import get_valid_records, validate
from tallyhouse.plans.dimension import build_dimension
from tallyhouse.schemas import RAW_TRANSACTION
from tallyhouse.sources import export, landing
from tests.builders import AS_OF, customer, entry, write_landing_file, line, txn, values


def test_source_day_comes_from_partition_path_and_missing_channel_is_null(
    spark, tmp_path
):
    write_landing_file(tmp_path, "2026-04-15", line("old"), "", " \t")
    write_landing_file(
        tmp_path, "2026-04-16", line("new", channel="web", memo="not declared")
    )
    result_df = landing.read_transactions(spark, str(tmp_path))
    assert values(
        result_df, "transaction_id", "channel", "source_day", "is_corrupt"
    ) == [
        ("new", "web", "2026-04-16", False),
        ("old", None, "2026-04-15", False),
    ]


def test_reads_only_requested_partitions(spark, tmp_path):
    write_landing_file(tmp_path, "2026-04-15", line("old"))
    write_landing_file(tmp_path, "2026-04-16", line("new"))
    days = landing.list_delivery_days(spark, str(tmp_path))
    assert days == [date(2026, 4, 15), date(2026, 4, 16)]
    (input_file,) = landing.read_transactions(
        spark, str(tmp_path), days[1:]
    ).inputFiles()
    assert "day=2026-04-16" in input_file


def test_malformed_lines_are_flagged_corrupt_and_keep_raw_text(make):
    valid_line = line("t")
    lines = [
        valid_line[:-1],
        valid_line + valid_line,
        f"{valid_line} x",
        f"[{valid_line}]",
        "null",
        "7",
        "{'amount': 1}",
    ]
    lines += [
        f"{valid_line},{valid_line}",
        f"{valid_line},null]}}",
        f'{valid_line}],"items":[{valid_line}',
    ]
    lines += ['{"amount": NaN}', '{"amount": 1,}']
    result_df = landing.decode_transactions(make.lines(*lines))
    assert values(result_df, "raw_line", "transaction_id", "amount", "is_corrupt") == [
        (text, None, None, True) for text in sorted(lines)
    ]


def test_amounts_round_to_cents_and_invalid_amount_preserves_other_fields(make):
    cases = {
        "12.5": "12.50",
        '"12.50"': "12.50",
        "1.239": "1.24",
        "-0.005": "-0.01",
        "0.004999999999999999999": "0.00",
        "1.5e2": "150.00",
        "9999999999999999.99": "9999999999999999.99",
        "10000000000000000": None,
        '"1,000"': None,
        '""': None,
        "true": None,
    }
    lines = [
        f'{{"amount": {raw}, "transaction_id": {json.dumps(raw)}}}' for raw in cases
    ]
    result_df = landing.decode_transactions(make.lines(*lines))
    assert values(result_df, "transaction_id", "amount", "is_corrupt") == [
        (raw, amount, amount is None) for raw, amount in sorted(cases.items())
    ]


def test_json_keys_are_case_sensitive_and_duplicates_use_last_value(make):
    text = r'{"Currency": "EUR", "customer_id": 42, "channel": "a", "channel": "é\n"}'
    result_df = landing.decode_transactions(make.lines(text))
    assert values(result_df, "currency", "customer_id", "channel") == [
        (None, "42", "é\n")
    ]


def test_non_string_values_keep_raw_json_text(make):
    literals = [
        "1.10",
        "1e3",
        "-0",
        "0",
        "12345678.50",
        "0.12345678901234567890123",
        "1E999",
        "true",
    ]
    literals += [
        '{"a": 1.50, "channel": [1.0]}',
        r'[ "x,:]}\"", 2.50 ,"é\u00e9"]',
        "{ }",
        "9" * 30,
    ]
    other_fields = r'"memo": {"channel": 1}, "currency": "a\": 1.0,", "amount": 1.005, "event_date": null'
    lines = [
        f' {{"channel": 0, "ch\\u0061nnel" :\t{literal} , {other_fields}}} '
        for literal in literals
    ]
    result_df = landing.decode_transactions(make.lines(*lines))
    assert values(
        result_df, "channel", "currency", "amount", "event_date", "is_corrupt"
    ) == [(literal, 'a": 1.0,', "1.01", None, False) for literal in sorted(literals)]


def test_numerically_equal_ids_are_not_deduplicated(make):
    lines_df = make.lines(
        *[line("?").replace('"?"', number) for number in ("1.10", "1.1")]
    )
    valid_df = get_valid_records(validate(landing.decode_transactions(lines_df), AS_OF))
    assert values(to_facts(valid_df, make.customers()), "transaction_id") == [
        "1.1",
        "1.10",
    ]


def test_transactions_round_trip_through_daily_partitions(spark, make, tmp_path):
    raw_df = make.raw(
        txn(
            "a", merchant_category='two\nlines, "quoted"', amount="9999999999999999.99"
        ),
        txn(None, source_day="2026-04-02", amount=None, currency=""),
        {"source_day": "2026-04-02"},
    )
    export.export_transactions(raw_df, f"{tmp_path}/out")
    columns = [*RAW_TRANSACTION.names, "source_day"]
    result_df = landing.read_transactions(spark, f"{tmp_path}/out")
    assert values(result_df, *columns) == values(raw_df, *columns)


def test_customers_round_trip_through_json_lines(spark, make, tmp_path):
    customers_df = make.customers(
        customer("a", None, address="x\r\ny", country="NA"), {}, customer("")
    )
    export.export_records(customers_df, f"{tmp_path}/out")
    result_df = landing.read_customers(spark, f"{tmp_path}/out")
    assert values(result_df) == values(customers_df, "*", "string(NULL)")


def test_corrupt_customers_and_changes_are_rejected_with_raw_text(
    spark, warehouse, tmp_path
):
    valid_line = '{"customer_id":"c","tier":"gold"}'
    truncated_line = '{"customer_id":"d","tier":"go'
    invalid_date_line = '{"customer_id":"e","change_date":"soon"}'
    (tmp_path / "customers").write_text(f"{valid_line}\r\n\n{truncated_line}\n{{}}")
    (tmp_path / "changes").write_text(f"{truncated_line}\n{invalid_date_line}")
    customers_df = landing.read_customers(spark, f"{tmp_path}/customers")
    changes_df = landing.read_changes(spark, f"{tmp_path}/changes")
    build_dimension(
        warehouse, customers_df, changes_df, date(2026, 4, 1), date(2026, 4, 16)
    )
    columns = "corrupt_line", "reject_reason"
    assert values(warehouse.dimension.read(), "customer_id") == ["c"]
    assert values(warehouse.rejected_customers.read(), *columns) == [
        (None, "null_customer_id"),
        (truncated_line, "corrupt"),
    ]
    assert values(warehouse.rejected_changes.read(), *columns) == [
        (truncated_line, "corrupt"),
        (invalid_date_line, "corrupt"),
    ]


@pytest.mark.parametrize(
    "text", ['[{"date": "x"}', '{"date": "x"}', "", "[] x", "[][]", "[{}, 5]"]
)
def test_malformed_manifest_error_includes_file_name(spark, tmp_path, text):
    (tmp_path / "sound.json").write_text("[]")
    (tmp_path / "the culprit.json").write_text(text)
    with pytest.raises(landing.ManifestError, match="the culprit.json"):
        landing.read_manifest(spark, str(tmp_path))


def test_read_manifest_tolerates_invalid_or_missing_fields(spark, tmp_path):
    text = '\ufeff [{"date": "someday", "expected_row_count": null}, {"expected_row_count": 3}]\n'
    (tmp_path / "manifest.json").write_text(text, encoding="utf-8")
    manifest_df = landing.read_manifest(spark, str(tmp_path))
    assert values(manifest_df, "manifest_date", "expected_row_count") == [
        (None, 3),
        ("someday", None),
    ]


def test_large_manifest_is_split_into_multiple_json_arrays(spark, make, tmp_path):
    manifest_df = make.manifest(
        *[entry("2026-04-01", n, None) for n in range(10_001)]
    ).coalesce(1)
    export.export_manifest(manifest_df, f"{tmp_path}/out")
    arrays = [json.loads(path.read_text()) for path in tmp_path.glob("out/part-*")]
    assert sorted(map(len, arrays)) == [1, 10_000]
    assert arrays[0][0]["date"] == "2026-04-01"
    assert values(landing.read_manifest(spark, f"{tmp_path}/out")) == values(
        manifest_df
    )


def test_error_lists_all_missing_inputs(spark, tmp_path):
    write_landing_file(tmp_path / "transactions", "2026-04-01", line("t"))
    with pytest.raises(
        FileNotFoundError, match="customers.json.*changes.json.*manifest.json"
    ):
        landing.LandingZone(str(tmp_path)).require_complete(spark)


def test_schema_drift_checks_only_top_level_keys_of_well_formed_objects(make):
    lines_df = make.lines(
        '{"amount": "12", "device": {"os": "x"}, "k10": 1, "k10": [], "currency" : null}',
        r'{"amount": 1050.75e10, "currency": "a\":\"b"}',
        r'{"amount": 1, "currency": "bad \x escape"}',
        '{"amount": 007}',
        '{"amount": 1, "currency": "cut off',
    )
    drift_df = detect_schema_drift(lines_df, RAW_TRANSACTION)
    assert values(drift_df, "field_name", "json_type", "line_count", "verdict") == [
        ("amount", "number", 1, "ok"),
        ("amount", "string", 1, "wrong_type"),
        ("currency", "null", 1, "ok"),
        ("currency", "string", 1, "ok"),
        ("device", "object", 1, "undeclared"),
        ("k10", "array", 1, "undeclared"),
    ]
