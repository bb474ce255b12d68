"""Tests that sketch estimates stay within their documented error bounds."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from math import ceil, floor
from random import Random

from tallyhouse.operators import sketches
from tallyhouse.plans import summaries
from tests.builders import txn, values


def test_estimates_active_customers_from_stored_daily_sketches(warehouse, make):
    rng = Random(1)
    days = [date(2026, 1, 1) + timedelta(n) for n in (0, 1, 6, 7, 29, 30)]
    events = [
        ("NA", rng.choice(days), f"c{rng.randrange(9000)}") for _ in range(20_000)
    ]
    events += [(None, days[0], ""), (None, days[1], ""), (None, days[1], " ")]
    facts_df = make.frame(
        "customer_country string, event_date date, customer_id string", events
    )
    summaries.write_activity_sketches(
        warehouse, facts_df.filter("event_date <= '2026-01-07'")
    )
    summaries.write_activity_sketches(
        warehouse, facts_df.filter("event_date >= '2026-01-07'")
    )

    rows = summaries.active_customers(warehouse).collect()
    assert {row[:2]: row.txn_count for row in rows} == Counter(
        event[:2] for event in events
    )
    for row in rows:
        country_activity = [
            ((row.event_date - day).days, customer_id)
            for country, day, customer_id in events
            if country == row[0]
        ]
        for window_days in (1, 7, 30):
            exact_count = len(
                {
                    customer_id
                    for age_days, customer_id in country_activity
                    if 0 <= age_days < window_days
                }
            )
            assert (
                abs(row[f"active_{window_days}d"] - exact_count) <= 0.05 * exact_count
            )


def test_estimated_quantiles_are_input_values_within_rank_error(make):
    rng = Random(2)
    amounts_by_key = {
        "many": sorted(
            Decimal(rng.randrange(-500, 10**7)) / 100 for _ in range(60_000)
        ),
        "two": [Decimal("0.01"), Decimal("9999999999999999.99")],
        None: [Decimal("5.00")],
    }
    rows = [
        (key, amount) for key, amounts in amounts_by_key.items() for amount in amounts
    ]
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    df = make.frame("key string, amount decimal(18,2)", rows)
    estimates = sketches.estimate_amount_quantiles(
        df, ["key"], "amount", quantiles
    ).collect()
    assert {row.key: row.txn_count for row in estimates} == Counter(
        key for key, _ in rows
    )
    for row in estimates:
        for name, q in quantiles.items():
            min_rank = floor((q - 0.001) * row.txn_count)
            max_rank = ceil((q + 0.001) * row.txn_count) + 1
            assert row[name] in amounts_by_key[row.key][max(min_rank, 1) - 1 : max_rank]


def test_heavy_hitters_include_all_frequent_items_and_exclude_rare_items(make):
    counts = {"hot": 7000, "": 200, "light": 99} | {
        f"rare{n}": 1 for n in range(12_701)
    }
    rows = [(1, item) for item, count in counts.items() for _ in range(count)]
    rows += [(1, None)] * 500 + [(2, None)]
    Random(3).shuffle(rows)
    df = make.frame("day int, item string", rows)
    heavy_hitters = values(sketches.find_heavy_hitters(df, "day", "item", share=0.01))
    assert [row[:3] for row in heavy_hitters] == [(1, 20_000, ""), (1, 20_000, "hot")]
    assert all(
        abs(estimate - counts[item]) <= 0.005 * 20_000
        for _, _, item, estimate in heavy_hitters
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(warehouse, make):
    stored_ids = ["", " ", "é", *[f"stored{n}" for n in range(4000)]]
    unseen_ids = [f"STORED{n}" for n in range(4000)]
    summaries.write_id_bloom_filter(warehouse, make.facts(*map(txn, stored_ids)))
    probed_df = summaries.probe_id_bloom_filter(
        warehouse, make.facts(*map(txn, stored_ids + unseen_ids))
    )
    maybe_stored = dict(values(probed_df, "transaction_id", "maybe_stored"))
    assert all(maybe_stored[txn_id] is True for txn_id in stored_ids)
    assert sum(maybe_stored[txn_id] for txn_id in unseen_ids) <= 0.01 * len(unseen_ids)
    assert warehouse.id_filter.read().count() <= ceil(len(stored_ids) / 4)
