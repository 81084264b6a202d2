"""Learn an ordered list of threshold rules by sequential covering, based on IREP and RIPPER (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from sightline.functions.columns import all_of

Examples = Mapping[str, np.ndarray]

MAX_CONDITIONS = 4
MAX_RULES = 32


@dataclass(frozen=True)
class Condition:
    """A predicate that checks whether a feature is strictly above, or strictly below, a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Any) -> Any:
        """Evaluate the condition on a mapping of feature names to arrays, or on a struct column."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule], features: Column) -> Column:
    """Build a ``CASE`` expression returning the text of the first rule matching the ``features`` struct, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(
            all_of(condition.holds(features) for condition in rule),
            " AND ".join(map(str, rule)),
        )
    return case_expr


def learn_rules(
    examples: Examples,
    is_positive: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that identify positive examples. Each is trained on the examples not covered by earlier rules.

    A rule is grown on two thirds of those examples and pruned on the rest. The list ends before the first rule that
    covers fewer than ``min_support`` positives, or falls below ``min_precision`` overall or on the holdout third.
    """
    rng = np.random.default_rng(seed)
    rules: list[Rule] = []
    remaining = np.ones(len(is_positive), bool)
    while len(rules) < MAX_RULES and (remaining & is_positive).any():
        holdout_mask = np.zeros(len(is_positive), bool)
        for class_mask in (is_positive, ~is_positive):
            holdout_mask[
                rng.permutation(np.flatnonzero(remaining & class_mask))[1::3]
            ] = True
        unpruned_rule = _grow_rule(examples, is_positive, remaining & ~holdout_mask)
        rule = _prune_rule(unpruned_rule, examples, is_positive, holdout_mask)
        holdout_labels = is_positive[_coverage_mask(rule, examples, holdout_mask)]
        rule = _refit_thresholds(rule, examples, is_positive, remaining)
        covered = _coverage_mask(rule, examples, remaining)
        covered_labels = is_positive[covered]
        if not rule or covered_labels.sum() < max(
            min_support, min_precision * len(covered_labels)
        ):
            break
        if holdout_labels.sum() < max(1, min_precision * len(holdout_labels)):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _coverage_mask(
    rule: Iterable[Condition], examples: Examples, mask: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [mask, *(condition.holds(examples) for condition in rule)]
    )


def _find_best_condition(
    candidates: Iterable[tuple[str, bool]],
    examples: Examples,
    is_positive: np.ndarray,
    mask: np.ndarray,
) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin between examples."""
    best_condition, best_score = None, (1e-9, 0.0)
    for feature, above in candidates:
        values = examples[feature][mask]
        order = np.argsort(-values if above else values, kind="stable")
        values = values[order]
        true_positives = np.cumsum(is_positive[mask][order])
        splits = np.flatnonzero((values[1:] != values[:-1]) & (true_positives[:-1] > 0))
        if len(splits):
            gains = true_positives[splits] * np.log(
                true_positives[splits] / (splits + 1) * len(values) / true_positives[-1]
            )
            split = splits[gains.argmax()]
            score = (gains.max(), abs(values[split] - values[split + 1]) / values.std())
            if score > best_score:
                best_condition = Condition(
                    feature, above, float(values[split : split + 2].mean())
                )
                best_score = score
    return best_condition


def _grow_rule(examples: Examples, is_positive: np.ndarray, mask: np.ndarray) -> Rule:
    candidates = [(feature, above) for feature in examples for above in (True, False)]
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and (
        condition := _find_best_condition(candidates, examples, is_positive, mask)
    ):
        rule = (*rule, condition)
        mask = mask & condition.holds(examples)
    return rule


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest prefix of ``rule`` with the highest Laplace-smoothed precision on the holdout examples."""

    def score_prefix(prefix: Rule) -> float:
        covered_labels = is_positive[_coverage_mask(prefix, examples, mask)]
        return (covered_labels.sum() + 1) / (len(covered_labels) + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )


def _refit_thresholds(
    rule: Rule, examples: Examples, is_positive: np.ndarray, mask: np.ndarray
) -> Rule:
    """Refit each threshold on all examples in ``mask``, keeping the rule's features and directions fixed."""
    conditions = list(rule)
    for index, condition in enumerate(rule):
        covered_by_others = _coverage_mask(
            conditions[:index] + conditions[index + 1 :], examples, mask
        )
        conditions[index] = (
            _find_best_condition(
                [(condition.statistic, condition.above)],
                examples,
                is_positive,
                covered_by_others,
            )
            or condition
        )
    return tuple(conditions)
