"""Ordered threshold rules, learned by sequential covering and applied as one CASE expression.

Based on Cohen, "Fast effective rule induction" (ICML 1995): a rule is grown on two thirds of the
examples that no earlier rule covers, using FOIL's information gain, and pruned on the other third.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on arrays or Spark columns keyed by feature name."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of one or more conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features):
        """Evaluate the rule on arrays or Spark columns keyed by feature name."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Return the first matching rule as a string, or null if no rule matches."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def fit_decision_list(
    features: Features,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_covered: int = 3,
) -> DecisionList:
    """Add rules while each covers at least ``min_covered`` new positives at ``min_precision``.

    The result is deterministic for a given example order; ties go to the earlier feature.
    """
    rules = []
    while labels.sum() >= min_covered:
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        held_out = rank_in_class % 3 == 0
        conditions = _grow_rule(
            _select_examples(features, ~held_out), labels[~held_out]
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, held_out, min_precision)
        covered = rule.holds(features)
        precision_checks = (
            _meets_min_precision(labels[covered & mask], min_precision)
            for mask in (True, held_out)
        )
        if labels[covered].sum() < min_covered or not all(precision_checks):
            break
        rules.append(rule)
        features, labels = _select_examples(features, ~covered), labels[~covered]
    return DecisionList(tuple(rules))


def _select_examples(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _meets_min_precision(labels: np.ndarray, min_precision: float) -> bool:
    return labels.sum() >= min_precision * len(labels)


def _grow_rule(features: Features, labels: np.ndarray) -> list[Condition]:
    conditions = []
    while not labels.all():
        candidates = [
            split
            for name, values in features.items()
            for split in _candidate_splits(name, values, labels)
        ]
        if not candidates:
            break
        _, _, condition = max(candidates, key=lambda split: split[:2])
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = _select_examples(features, covered), labels[covered]
    return conditions


def _candidate_splits(name: str, values: np.ndarray, labels: np.ndarray):
    """Yield ``(gain, normalized gap, condition)`` for a feature's best split in each direction."""
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return
    count_below = np.cumsum(np.bincount(inverse_indices))[:-1]
    positives_below = np.cumsum(np.bincount(inverse_indices, labels))[:-1]
    counts_by_side = {
        False: (positives_below, count_below),
        True: (labels.sum() - positives_below, len(values) - count_below),
    }
    for above, (true_positives, num_covered) in counts_by_side.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / labels.mean()
        )
        best_index = gains.argmax()
        if gains[best_index] > 0:
            low, high = distinct[best_index : best_index + 2]
            gap = (high - low) / (distinct[-1] - distinct[0])
            yield gains[best_index], gap, Condition(name, above, float(low + high) / 2)


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    held_out: np.ndarray,
    min_precision: float,
) -> Rule:
    """Return the best rule prefix: meeting ``min_precision``, then top held-out score, then shortest."""

    def score_rule(rule: Rule) -> tuple[bool, int]:
        covered = rule.holds(features)
        held_out_labels = labels[covered & held_out]
        return (
            _meets_min_precision(labels[covered], min_precision),
            held_out_labels.sum() - (~held_out_labels).sum(),
        )

    return max(
        (Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))),
        key=score_rule,
    )
