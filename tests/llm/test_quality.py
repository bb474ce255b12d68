"""Tests for text quality metrics, rule learning and document classification."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    fit_decision_list,
)
from tallyhouse.llm.quality import apply_quality_rules, learn_quality_rules
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_edge_case_rows,
    prose,
    generate_overlapping_repeat_rows,
)

QUALITY_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
)


def compute_expected_quality_metrics(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    word_chars, n_symbols = sum(map(len, words)), sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed,
    )


@pytest.mark.parametrize(
    "rows",
    [
        generate_edge_case_rows()
        + generate_overlapping_repeat_rows(1)
        + [(1, "a <b>\n\n \n \na <b>\na <b> \n#$%&*|")],
        [],
    ],
)
def test_quality_metrics_match_reference_implementation(spark, rows):
    classified_df = apply_quality_rules(documents(spark, rows), DecisionList())
    expected = [
        (doc_id, "extra", *compute_expected_quality_metrics(text or ""))
        for doc_id, text in rows
    ]
    assert to_multiset(
        classified_df.select("doc_id", "block", *QUALITY_COLUMNS).collect()
    ) == to_multiset(expected)


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(1)

    def generate_dataset():
        features = {name: rng.random(4000) for name in ("x", "y", "z", "noise")}
        return features, (features["x"] > 0.7) & (features["y"] <= 0.4) | (
            features["z"] > 0.9
        )

    train_features, train_labels = generate_dataset()
    rules = fit_decision_list(
        train_features, train_labels ^ (rng.random(4000) < 0.03)
    ).rules
    test_features, test_labels = generate_dataset()
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules) in (2, 3, 4)


def test_first_match_returns_name_of_first_matching_rule(spark):
    above_three = Condition("x", True, 3)
    above_one = Condition("x", True, 1)
    rules = DecisionList(
        (Rule((above_three,)), Rule((above_one, Condition("x", False, 2))))
    )
    matches = spark.range(1, 5).select(rules.first_match({"x": col("id")})).collect()
    assert [row[0] for row in matches] == [None, "x > 1 and x <= 2", None, "x > 3"]


def test_rules_generalize_to_held_out_documents(spark, data_root):
    corpus_df, labels_df = (
        read_table(spark, data_root / "sf0.1", t) for t in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    rules = learn_quality_rules(corpus_df, labels_df.filter(~is_held_out))
    classified_df = apply_quality_rules(
        corpus_df.join(labels_df.filter(is_held_out), "doc_id"), rules
    )
    keep_rates_df = (
        classified_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.02


@pytest.mark.parametrize(
    "bad, rejected", [(range(10), range(10)), ([], []), (range(40), [])]
)
def test_rule_learning_handles_dirty_and_single_class_labels(spark, bad, rejected):
    rows = [(n, prose(n, 60).replace(" ", "## " if n < 10 else " ")) for n in range(40)]
    valid_labels = [(n, int(n not in bad)) for n in range(40)]
    labels_df = spark.createDataFrame(
        [*valid_labels, *valid_labels, (None, 0), (3, None), (999, 0)],
        "doc_id long, quality int",
    )
    corpus_df = documents(spark, [*rows, rows[20], (None, None)])
    classified_df = apply_quality_rules(
        corpus_df, learn_quality_rules(corpus_df, labels_df)
    )
    assert {row.doc_id for row in classified_df.collect() if row.rejected_by} == set(
        rejected
    )


def test_empty_training_set_produces_no_rules(spark):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    assert learn_quality_rules(documents(spark, []), labels_df) == DecisionList()
