"""Learning short, readable rules from labelled statistics, by sequential covering.

After Cohen, "Fast Effective Rule Induction" (1995): a rule is grown on two thirds of the rows until
it makes no mistakes, and pruned on the other third. The rows that it covers are then set aside and
the next rule is learned from the rest.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """That a statistic is above a threshold or, if not ``above``, at most that."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Apply the test to values of the statistic."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Conditions that must all hold."""

    conditions: tuple[Condition, ...]

    def covers(self, statistics: Statistics) -> np.ndarray:
        """Which rows meet the rule."""
        return reduce(
            and_, (test.holds(statistics[test.statistic]) for test in self.conditions)
        )

    def column(self) -> Column:
        """The rule as a predicate on columns that are named after the statistics."""
        return reduce(
            and_, (test.holds(col(test.statistic)) for test in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def compile_decision_list(rules: Sequence[Rule]) -> Column:
    """The list as one CASE expression: the text of the first rule that a row meets, or null."""
    cases = when(lit(False), lit(""))
    for rule in rules:
        cases = cases.when(rule.column(), str(rule))
    return cases


def learn_decision_list(
    statistics: Statistics,
    targets: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_conditions: int = 4,
) -> list[Rule]:
    """Rules that pick out the rows where ``targets`` is true, in the order learned.

    Learning ends with the first rule that covers fewer than ``min_support`` of the targets left, or
    whose rows are less than ``min_precision`` targets, in all or among those it was not grown on.
    """
    rules, left = [], np.ones(len(targets), bool)
    while (left & targets).any():
        held_back = _select_every_third(left & targets) | _select_every_third(
            left & ~targets
        )
        grown = _grow_rule(statistics, targets, left & ~held_back, max_conditions)
        if not grown:
            break
        prefixes = [Rule(grown[:size]) for size in range(1, len(grown) + 1)]
        rule = max(
            prefixes,
            key=lambda rule: _score_coverage(
                rule.covers(statistics) & held_back, targets
            ),
        )
        if targets[rule.covers(statistics) & left].mean() < min_precision:
            rule = Rule(grown)
        covered = rule.covers(statistics) & left
        is_precise = all(
            targets[rows].sum() >= min_precision * rows.sum()
            for rows in (covered, covered & held_back)
        )
        if not is_precise or targets[covered].sum() < min_support:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def _select_every_third(rows: np.ndarray) -> np.ndarray:
    return rows & (np.cumsum(rows) % 3 == 0)


def _score_coverage(covered: np.ndarray, targets: np.ndarray) -> int:
    return (covered & targets).sum() - (covered & ~targets).sum()


def _grow_rule(
    statistics: Statistics, targets: np.ndarray, rows: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    """Add the most informative condition until only targets are covered."""
    conditions = ()
    while (rows & ~targets).any() and len(conditions) < max_conditions:
        offers = [
            offer
            for name, values in statistics.items()
            for offer in _find_best_splits(name, values[rows], targets[rows])
        ]
        if not offers:
            break
        _, condition = max(offers, key=lambda offer: offer[0])
        conditions += (condition,)
        rows = rows & condition.holds(statistics[condition.statistic])
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[tuple[float, float], Condition]]:
    """The best threshold in each direction by FOIL's gain; of equals, the wider gap wins."""
    distinct, places = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return
    rows_below, hits_below = (
        np.cumsum(np.bincount(places, w))[:-1] for w in (None, targets)
    )
    for above in (True, False):
        rows = len(values) - rows_below if above else rows_below
        hits = targets.sum() - hits_below if above else hits_below
        gains = hits * np.log(np.maximum(hits, 1) / rows / targets.mean())
        low, high = distinct[gains.argmax() :][:2]
        if gains.max() > 0:
            rank = (gains.max(), (high - low) / values.std())
            yield rank, Condition(name, above, float((low + high) / 2))
