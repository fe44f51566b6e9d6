"""Ordered rejection rules, learned by sequential covering with reduced-error pruning.

Follows Cohen, "Fast Effective Rule Induction" (1995): grow a conjunction on two thirds of the
examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, statistics: Statistics | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """Reject a row if all conditions hold."""

    conditions: tuple[Condition, ...]

    def holds(
        self, statistics: Statistics | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Evaluate the conjunction of all conditions on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` that returns the text of the first matching rule, or null."""
    if not rules:
        return lit(None).cast("string")
    cases = when(rules[0].holds(statistics), str(rules[0]))
    for rule in rules[1:]:
        cases = cases.when(rule.holds(statistics), str(rule))
    return cases


def learn_rules(
    statistics: Statistics,
    is_bad: np.ndarray,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that cover the examples flagged by ``is_bad``, returned in the order learned.

    Stops at the first rule that covers fewer than ``min_support`` bad examples, or whose precision
    is below ``min_precision`` overall or on the pruning set. Returns no rules unless both classes
    are present. Ties in gain go to the statistic listed first.
    """
    rules = []
    while is_bad.any() and not is_bad.all():
        prune_mask = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        conditions = _grow_rule(
            _select_rows(statistics, ~prune_mask), is_bad[~prune_mask]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_rows(statistics, prune_mask), is_bad[prune_mask]
        )
        covered = rule.holds(statistics)
        holdout_labels = is_bad[covered & prune_mask]
        if is_bad[covered].sum() < min_support or not len(holdout_labels):
            break
        if min(holdout_labels.mean(), is_bad[covered].mean()) < min_precision:
            break
        rules.append(rule)
        statistics = _select_rows(statistics, ~covered)
        is_bad = is_bad[~covered]
    return rules


def _grow_rule(statistics: Statistics, is_bad: np.ndarray) -> list[Condition]:
    """Greedily add the highest-gain condition until no good example is covered or no gain remains."""
    conditions = []
    while not is_bad.all():
        splits = [
            split
            for name in statistics
            for split in _find_best_splits(name, statistics[name], is_bad)
        ]
        gain, best_condition = max(
            splits, key=operator.itemgetter(0), default=(0, None)
        )
        if gain <= 0:
            break
        conditions.append(best_condition)
        covered = best_condition.holds(statistics)
        statistics, is_bad = _select_rows(statistics, covered), is_bad[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """Find the threshold with the highest FOIL information gain in each direction."""
    distinct, value_idx = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    total_below = np.cumsum(np.bincount(value_idx))[:-1]
    bad_below = np.cumsum(np.bincount(value_idx, is_bad))[:-1]
    split_counts = {
        True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
        False: (bad_below, total_below),
    }
    splits = []
    for above, (true_positives, total) in split_counts.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / total / is_bad.mean()
        )
        best_idx = int(np.argmax(gains))
        splits.append(
            (
                gains[best_idx],
                Condition(
                    name, above, _rounded_midpoint(*distinct[best_idx : best_idx + 2])
                ),
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition], statistics: Statistics, is_bad: np.ndarray
) -> Rule:
    """Drop conditions in reverse order whenever doing so does not lower the pruning set score."""

    def score_rule(rule_conditions: list[Condition]) -> int:
        # Rejecting a good document is assumed to cost twice as much as keeping a bad one.
        return int(
            np.where(
                is_bad[Rule(tuple(rule_conditions)).holds(statistics)], 1, -2
            ).sum()
        )

    for candidate in reversed(list(conditions)):
        pruned = [condition for condition in conditions if condition != candidate]
        if pruned and score_rule(pruned) >= score_rule(conditions):
            conditions = pruned
    return Rule(tuple(conditions))


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it well within the bounds."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    shortest = next(
        value for value in rounded if abs(value - midpoint) <= (high - low) / 4
    )
    return shortest if shortest < high else float(low)


def _select_rows(statistics: Statistics, mask: np.ndarray) -> Statistics:
    return {name: values[mask] for name, values in statistics.items()}
