"""Test the block-matrix Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.llm.jaccard import JaccardJoin, drop_near_duplicates
from tallyhouse.llm.tiles import build_full_tiles
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    to_multiset,
    documents,
    replace_random_words,
    generate_edge_case_rows,
    prose,
)


def get_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[n : n + width]) for n in starts)


def meets_jaccard_threshold(left, right, threshold_pct=80):
    return bool(left) and 100 * len(left & right) >= threshold_pct * len(left | right)


def find_connected_components(shingle_sets, threshold_pct=80):
    """Return, for each shingle set, the indices of all sets in its connected component."""
    components = [{n} for n in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        if b not in components[a] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], threshold_pct
        ):
            merged = components[a] | components[b]
            for n in merged:
                components[n] = merged
    return components


def generate_similarity_chain(length):
    """Generate a chain of texts with shuffled IDs, each similar only to its adjacent texts."""
    words = prose(9, 60 + 4 * length).split()
    ids = random.Random(0).sample(range(2000, 3000), length)
    return [
        (doc_id, " ".join(words[4 * n : 4 * n + 60])) for n, doc_id in enumerate(ids)
    ]


def generate_small_token_sets(seed):
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqr"
    return [(n, " ".join(rng.sample(letters, rng.randint(1, 9)))) for n in range(120)]


def generate_near_threshold_texts(count):
    """Generate truncated, edited copies of one text on both sides of the similarity threshold."""
    words = prose(1, 150).split()
    return [
        (n, replace_random_words(" ".join(words[n % 11 :]), n, 1 + n % 6))
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "rows, width, percent, panel_entries",
    [
        (generate_edge_case_rows() + generate_similarity_chain(60), 5, 80, 400),
        (generate_small_token_sets(1), 1, 60, 30),
        (generate_near_threshold_texts(500), 5, 80, 15_000),
        ([], 5, 80, 400),
    ],
)
def test_components_and_pairs_match_brute_force(
    spark, rows, width, percent, panel_entries
):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    expected = [
        (
            doc_id,
            len(shingles),
            min(
                (rows[n][0] for n in component if rows[n][0] is not None), default=None
            ),
        )
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, find_connected_components(shingle_sets, percent)
        )
    ]
    join = JaccardJoin.of(
        documents(spark, rows), width, percent, panel_entries, block_bytes=20_000
    )
    assert to_multiset(join.components().collect()) == to_multiset(expected)
    expected_pairs = [
        pair
        for pair in combinations(set(shingle_sets), 2)
        if meets_jaccard_threshold(*pair, percent)
    ]
    actual_pairs = join.pairs().select("overlap", "similarity").collect()
    assert to_multiset(actual_pairs) == to_multiset(
        (len(a & b), len(a & b) / len(a | b)) for a, b in expected_pairs
    )


def test_link_counts_include_exact_duplicates_and_match_brute_force(spark):
    rows = (
        generate_edge_case_rows()
        + generate_near_threshold_texts(200)
        + generate_near_threshold_texts(30)
    )
    shingle_sets = [get_shingles(text) for _, text in rows]
    expected = [
        (
            doc_id,
            sum(meets_jaccard_threshold(shingles, other) for other in shingle_sets)
            - bool(shingles),
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    join = JaccardJoin.of(documents(spark, rows), panel_entries=6000)
    assert to_multiset(join.link_counts().collect()) == to_multiset(expected)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    words = prose(1, 14).split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[:10])
    rows = [
        (5, " ".join(words)),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
        (4, below_threshold),
    ]
    rows += [(3, "other"), (6, None), (7, None), (7, None), (8, " ")]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    expected = [(3, at_threshold), *rows[4:]]
    assert to_multiset(deduplicated_df.collect()) == to_multiset(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in expected
    )


def test_large_near_duplicate_component_needs_few_tiles(spark, monkeypatch):
    original = prose(1, 200)
    rows = [(n, replace_random_words(original, n, 1)) for n in range(1500)]
    join = JaccardJoin.of(documents(spark, rows), panel_entries=2000)
    original_multiply = JaccardJoin._multiply
    tile_counts = []

    def multiply_spy(self, tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_multiply(self, tiles_df, *args)

    monkeypatch.setattr(JaccardJoin, "_multiply", multiply_spy)
    assert {row.component_id for row in join.components().collect()} == {0}
    num_panels = join.panels.count()
    assert num_panels > 100 and sum(tile_counts) < 15 * num_panels


def test_prunes_comparisons_between_outliers_and_large_component(spark, monkeypatch):
    original = prose(1, 200)
    rows = [
        (n, replace_random_words(original, n, 7 if n % 3 == 0 else 1))
        for n in range(6000)
    ]
    join = JaccardJoin.of(documents(spark, rows), panel_entries=20_000)
    original_multiply = JaccardJoin._multiply
    tile_costs = []

    def multiply_spy(self, tiles_df, *args):
        tile_costs.append(tiles_df.agg(F.sum("share")).first()[0])
        return original_multiply(self, tiles_df, *args)

    monkeypatch.setattr(JaccardJoin, "_multiply", multiply_spy)
    component_sizes = to_multiset(join.components().select("component_id").collect())
    assert max(component_sizes.values()) >= 4000 and len(component_sizes) > 1500
    num_panels = join.panels.count()
    assert num_panels > 100 and sum(tile_costs) < 10 * num_panels


def test_hot_panel_tiles_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(n, replace_random_words(prose(1, 200), n, 1)) for n in range(1500)]
    join = JaccardJoin.of(documents(spark, rows), panel_entries=1000)
    hot_panel = lit(join.panels.first().panel).alias("heavy")
    skewed_tiles_df = build_full_tiles(
        join.panels.select(col("panel").alias("light"), hot_panel)
    )
    partition_ids_df = join._multiply(
        skewed_tiles_df, lambda *_: [(TaskContext.get().partitionId(),)], "task int"
    )
    partition_counts = to_multiset(partition_ids_df.collect())
    assert max(partition_counts.values()) < 0.35 * partition_counts.total()
