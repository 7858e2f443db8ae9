"""Model wrapper for threshold rules, so they can be evaluated, saved and served like any other classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sensorloom.functions.rules import (
    rule_label,
    rules_from_settings,
    filter_applicable_rules,
)
from sensorloom.models.base import PREDICTION, Model
from sensorloom.persistence import persistent
from sensorloom.preparation.prepared import Examples


@persistent
@dataclass(frozen=True)
class RuleClassifier(Model):
    """Applies rules to the raw columns rather than the scaled features, so thresholds are in the sensor's units."""

    rules: Mapping | Sequence
    default_label: int | str = 0

    predicts_raw_labels = True

    def predict(self, df: DataFrame) -> DataFrame:
        rules = filter_applicable_rules(rules_from_settings(self.rules), df.columns)
        return df.withColumn(PREDICTION, rule_label(rules, self.default_label))


def rule_classifier(
    examples: Examples, rules: Mapping | Sequence = (), default_label: int | str = 0
) -> RuleClassifier:
    """Build a classifier from predefined rules. No training is needed, so ``examples`` is unused."""
    return RuleClassifier(rules, default_label)
