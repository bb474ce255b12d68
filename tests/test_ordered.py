"""Tests for running aggregates and exact quantiles, checked against an in-memory sort."""

from collections import defaultdict
from fractions import Fraction
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, floor

from tallyhouse.operators.ordered import (
    compute_exact_quantiles,
    with_preceding_aggregates,
)
from tests.builders import values

SCHEMA = "id int, key string, moment int, amount int"
_random = Random(7)
ROWS = [
    (
        n,
        _random.choice(["hot", "hot", None, f"k{n % 40}"]),
        _random.choice([None, 5, 5, 5, n % 50]),
        _random.randint(-20, 200),
    )
    for n in range(1500)
]


@pytest.mark.parametrize("partitions", [1, 8, 200, 20_000])
def test_running_aggregates_are_exact_across_partitions_ties_and_nulls(
    make, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    expected = []
    preceding_amounts = defaultdict(list)
    for row_id, key, _, amount in sorted(
        ROWS, key=lambda row: (row[2] is not None, row[2], row[0])
    ):
        expected.append(
            (
                row_id,
                sum(preceding_amounts[key]),
                max(preceding_amounts[key], default=None),
            )
        )
        preceding_amounts[key].append(amount)

    amount = col("amount")
    result_df = with_preceding_aggregates(
        make.frame(SCHEMA, ROWS),
        ["key"],
        ["moment", "id"],
        {"sum": amount},
        {"top": amount},
    )
    assert values(result_df, "id", "sum", "top") == sorted(expected)


def test_exact_quantiles_match_nearest_rank_values(make):
    quantiles = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    amounts_by_key = defaultdict(list)
    for _, key, _, amount in sorted(ROWS, key=lambda row: row[3]):
        amounts_by_key[key].append(amount)

    amount = col("amount")
    result_df = compute_exact_quantiles(
        make.frame(SCHEMA, ROWS), ["key"], amount, floor(amount / 16), quantiles
    )
    assert set(values(result_df)) == {
        (
            key,
            len(amounts),
            *[amounts[ceil(q * len(amounts)) - 1] for q in quantiles.values()],
        )
        for key, amounts in amounts_by_key.items()
    }
