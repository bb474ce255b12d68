"""Tests that the bitmap prefilter used to reduce shuffle volume never changes results."""

import pytest

from tallyhouse.operators import sieve
from tallyhouse.operators.dedup import get_latest_transactions
from tallyhouse.operators.merge import with_ids, without_ids
from tests.builders import txn, values


@pytest.fixture(autouse=True, params=[1, 20], ids=["crowded", "roomy"])
def bitmap_size(request, monkeypatch):
    monkeypatch.setattr(sieve, "_WORD_BITS", request.param)


@pytest.fixture
def rows(make):
    return make.clean(
        *[txn(f"t{n % 200}", amount=n + 1) for n in range(260)], txn(None), txn(None)
    )


@pytest.fixture
def named(make):
    return make.clean(*[txn(f"t{n // 2}") for n in range(300, 500)], txn(None))


def test_prefiltered_semi_and_anti_joins_match_plain_joins(rows, named):
    for filter_fn, how in ((with_ids, "left_semi"), (without_ids, "left_anti")):
        assert values(filter_fn(rows, named)) == values(
            rows.join(named, "transaction_id", how)
        )


def test_overlap_preserves_all_join_matches(rows, named):
    def collect_matches(left, right):
        return values(left.join(right.select("transaction_id"), "transaction_id"))

    assert collect_matches(*sieve.overlap(rows, named)) == collect_matches(rows, named)


def test_prefiltered_deduplication_matches_plain_deduplication(rows):
    assert values(get_latest_transactions(rows, rows)) == values(
        get_latest_transactions(rows)
    )
