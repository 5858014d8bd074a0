"""Quality rules learned as a decision list, and applied as one Spark conditional expression.

Sequential covering (as in RIPPER): a rule for bad documents is a conjunction of thresholds. It grows
on two thirds of the examples, by the condition with the most information gain, until it covers no good
example; then conditions are pruned from its end while that does not lower its worth on the other
third. Examples that it covers are set aside and the next rule is learned, until a rule is no longer
precise enough. The first rule that fits a document decides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Condition:
    """``column`` lies above the threshold, or not above it."""

    column: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = F.col(self.column).cast("double")
        return value > self.threshold if self.above else value <= self.threshold

    def covers(self, values: np.ndarray) -> np.ndarray:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.column} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    precision: float

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _covered(conditions, rows: np.ndarray, names: list[str]) -> np.ndarray:
    found = np.ones(len(rows), bool)
    for condition in conditions:
        found &= condition.covers(rows[:, names.index(condition.column)])
    return found


def _best_condition(rows: np.ndarray, bad: np.ndarray, names: list[str], cuts: int) -> Condition | None:
    """The threshold with the most information gain for the bad examples."""
    start, best, chosen = np.log2(bad.mean()), 1e-9, None
    for number, name in enumerate(names):
        for cut in np.unique(np.quantile(rows[:, number], np.linspace(0, 1, cuts + 2)[1:-1])):
            for above in (True, False):
                condition = Condition(name, above, float(cut))
                inside = condition.covers(rows[:, number])
                hits = (bad & inside).sum()
                gain = hits * (np.log2(hits / inside.sum()) - start) if hits else 0
                if gain > best:
                    best, chosen = gain, condition
    return chosen


def learn(rows: np.ndarray, labels: np.ndarray, names: list[str], least_precision: float = 0.8, most_rules: int = 12, most_conditions: int = 4, cuts: int = 40, least_hits: int = 3) -> list[Rule]:
    """Learn ordered rules that cover examples labelled 0. Without such examples there are none."""
    order = np.random.default_rng(3).permutation(len(rows))
    rows, bad = rows[order], labels[order] < 0.5
    growing = np.arange(len(rows)) % 3 > 0
    rules: list[Rule] = []
    while len(rules) < most_rules and (growing & bad).any():
        conditions: list[Condition] = []
        inside = growing.copy()
        while len(conditions) < most_conditions and not bad[inside].all():
            condition = _best_condition(rows[inside], bad[inside], names, cuts)
            if condition is None:
                break
            conditions.append(condition)
            inside &= _covered([condition], rows, names)

        def worth(kept: list[Condition]) -> float:
            found = _covered(kept, rows, names) & ~growing
            return (2 * (bad & found).sum() - found.sum()) / max(1, found.sum())

        while len(conditions) > 1 and worth(conditions[:-1]) >= worth(conditions):
            conditions.pop()
        found = _covered(conditions, rows, names)
        precision = (bad & found).sum() / max(1, found.sum())
        if not conditions or precision < least_precision or (bad & found).sum() < least_hits:
            break
        rules.append(Rule(tuple(conditions), float(precision)))
        rows, bad, growing = rows[~found], bad[~found], growing[~found]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that fits a document, or 0: an ordered conditional."""
    decision = None
    for number, rule in enumerate(rules, 1):
        fits = F.lit(True)
        for condition in rule.conditions:
            fits = fits & condition.expression()
        decision = F.when(fits, number) if decision is None else decision.when(fits, number)
    return F.lit(0) if decision is None else decision.otherwise(0)
