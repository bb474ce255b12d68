"""Tests for point-in-time queries, including histories with overlaps, gaps and inverted ranges."""

from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.analytics import tiers
from tallyhouse.operators.temporal import join_as_of, get_snapshot_as_of
from tests.builders import txn, values, version

HISTORY = [
    version("long", "ann", "bronze", "2026-01-01", "2026-01-04"),
    version("inside", "ann", "gold", "2026-01-02", "2026-01-03"),
    version("after gap", "ann", None, "2026-01-06"),
    version("inverted", "bo", "gold", "2026-01-03", "2026-01-02"),
]


def test_snapshot_returns_one_row_when_versions_overlap(make):
    snapshot = get_snapshot_as_of(make.dimension(*HISTORY), date(2026, 1, 3))
    assert values(snapshot, "customer_sk") == ["inside"]


def test_tier_counts_include_customer_once_per_day_and_skip_gaps(make):
    assert values(tiers.count_tiers_by_day(make.dimension(*HISTORY))) == [
        ("2026-01-01", "bronze", 1, 1.0),
        ("2026-01-02", "gold", 1, 1.0),
        ("2026-01-03", "gold", 1, 1.0),
        ("2026-01-04", "bronze", 1, 1.0),
        ("2026-01-06", None, 1, 1.0),
    ]


def test_city_change_is_not_reported_as_tier_change(make):
    city_change = version("moved", "ann", "gold", "2026-01-04", city="York")
    assert values(tiers.changes(make.dimension(*HISTORY, city_change))) == [
        ("ann", "2026-01-02", 1, "bronze", "gold", 1, "up"),
        ("ann", "2026-01-06", 2, "gold", None, 4, "other"),
    ]


_DAYS = [date(2026, 1, 27) + timedelta(n) for n in range(10)]
_PERIODS = st.tuples(
    st.sampled_from("abcdef"),
    st.sampled_from(_DAYS),
    st.sampled_from([*_DAYS, date.max]),
)


@settings(max_examples=4, deadline=None, database=None)
@given(periods=st.lists(_PERIODS, min_size=12, max_size=30))
def test_as_of_join_matches_brute_force_lookup(make, periods):
    versions = [(f"{n:02d}", *period) for n, period in enumerate(periods)]

    def find_expected_match(customer_id: str, day: date) -> tuple:
        customer_versions = [
            (start, sk, end) for sk, cid, start, end in versions if cid == customer_id
        ]
        active_versions = [
            (start, sk) for start, sk, end in customer_versions if start <= day <= end
        ]
        if active_versions:
            return max(active_versions)[1], "matched"
        return None, "no_version" if customer_versions else "unknown_customer"

    lookup_keys = [(cid, day) for cid in "abcdefg" for day in _DAYS]
    facts = make.facts(
        *[txn("t", customer_id=cid, event_date=day) for cid, day in lookup_keys]
    )
    dimension = make.dimension(
        *[version(sk, cid, None, *date_range) for sk, cid, *date_range in versions]
    )
    joined_df = join_as_of(facts, dimension, ["tier"])
    assert values(
        joined_df, "customer_id", "event_date", "customer_sk", "match_kind"
    ) == [(cid, str(day), *find_expected_match(cid, day)) for cid, day in lookup_keys]
