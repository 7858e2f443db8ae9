"""Threshold rules, always evaluated on raw, unscaled values. The last matching rule takes precedence."""

import logging
import math
import operator
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.columns import column

log = logging.getLogger(__name__)

COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
}


@dataclass(frozen=True)
class Rule:
    feature: str
    comparison: str
    threshold: float
    label: int | str = 1

    def applies_to(self, features: Collection[str]) -> bool:
        has_threshold = isinstance(self.threshold, int | float) and not math.isnan(
            self.threshold
        )
        return (
            self.feature in features
            and self.comparison in COMPARISONS
            and has_threshold
        )

    def matches(self) -> Column:
        """Build the rule's predicate. Null and NaN never match, although Spark orders NaN above every number."""
        value = column(self.feature)
        return COMPARISONS[self.comparison](value, F.lit(self.threshold)) & ~F.isnan(
            value
        )


def rules_from_settings(
    settings: Mapping[str, Mapping[str, Any]] | Sequence[Mapping[str, Any]],
) -> list[Rule]:
    """Parse rules from ``{"pm10": {">": 100, "label": 1}}`` or from a list of mappings with ``Rule`` fields."""
    if not isinstance(settings, Mapping):
        return [Rule(**fields) for fields in settings]
    return [
        Rule(feature, comparison, threshold, rule_settings.get("label", 1))
        for feature, rule_settings in settings.items()
        for comparison, threshold in rule_settings.items()
        if comparison != "label"
    ]


def filter_applicable_rules(
    rules: Iterable[Rule], features: Collection[str]
) -> list[Rule]:
    """Return the rules that can be evaluated on ``features``, skipping the rest with a warning."""
    rules = list(rules)
    skipped = [rule for rule in rules if not rule.applies_to(features)]
    if skipped:
        log.warning("Skipping unusable rules: %s", skipped)
    return [rule for rule in rules if rule.applies_to(features)]


def last_match(
    rules: Sequence[Rule], value_fn: Callable[[Rule], Any], default: Any = None
) -> Column:
    """Return ``value_fn(rule)`` for the last rule that matches the row, or ``default`` if none match."""
    case_expr = F.when(F.lit(False), None)
    for rule in reversed(rules):
        case_expr = case_expr.when(rule.matches(), value_fn(rule))
    return case_expr.otherwise(default)


def rule_label(rules: Sequence[Rule], default: int | str = 0) -> Column:
    return last_match(rules, lambda rule: rule.label, default)
