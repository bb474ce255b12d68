"""Tests for fuzzy name matching (checked against brute force) and account linking."""

from itertools import combinations
from random import Random

import pytest

from tallyhouse.analytics.identity import find_linked_accounts
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.similarity import find_similar_pairs
from tests.builders import customer, values
from tests.plans import count_shuffled_rows


def edit_distance(left: str, right: str) -> int:
    prev_row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@pytest.mark.parametrize("crowd", [0, 4, 1000])
def test_similar_pairs_match_brute_force_regardless_of_blocking_keys(make, crowd):
    rng = Random(3)
    words = {
        "".join(rng.choices("ab\U0001f600", k=rng.randint(1, 9))) for _ in range(250)
    }
    rows = [(rng.choice(["north", "south"]), word) for word in sorted(words)]
    all_pairs = [
        (block, left, right, edit_distance(left, right))
        for (block, left), (other_block, right) in combinations(rows, 2)
        if block == other_block
    ]
    result_df = find_similar_pairs(make.frame("block string, text string", rows), crowd)
    assert values(result_df) == sorted(pair for pair in all_pairs if pair[3] <= 2)


def test_long_names_with_common_prefix_match_with_bounded_shuffle(make):
    rng = Random(4)
    prefix, *suffixes = ("".join(rng.choices("abcdefgh", k=200)) for _ in range(151))
    names = {prefix[:100] + suffix for suffix in suffixes}
    for name in sorted(names):
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(name))
            name = name[:pos] + rng.choice(["", "x", "x" + name[pos]]) + name[pos + 1 :]
        names.add(name)
    names_df = make.frame(
        "block string, text string", [("city", name) for name in names]
    )
    all_pairs_df = names_df.join(names_df.toDF("block", "other"), "block").filter(
        "text < other"
    )
    distances_df = all_pairs_df.selectExpr(
        "*", "levenshtein(text, other, 2) AS distance"
    )
    result_df = find_similar_pairs(names_df)
    assert values(result_df) == values(distances_df.filter("distance > 0")) != []
    assert count_shuffled_rows(result_df) < 600 * len(names)


def test_chain_and_star_graphs_each_form_one_component(make):
    chain_edges = [(n, n + 1) for n in range(200)]
    star_edges = [(1000, n) for n in range(1000, 1100)] * 2
    result_df = connected_components(
        make.frame("a int, b int", [*chain_edges, *star_edges, (5000, 5000)])
    )
    components = {}
    for node, component in values(result_df):
        components.setdefault(component, []).append(node)
    assert list(components.values()) == [list(range(201)), list(range(1000, 1100))]


def test_account_linking_is_transitive_and_ignores_blank_values(make):
    customers_df = make.customers(
        customer("a", email="X@example.com ", address="1"),
        customer("b", email="x@example.com", address="2"),
        customer("c", email=None, address=" 2", city="LEEDS"),
        customer("d", email="", address="2", city="York"),
        customer("e", email=" ", address="3", city=None),
        customer(None, email="x@example.com", address="2", city="York"),
    )
    assert values(find_linked_accounts(customers_df)) == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
