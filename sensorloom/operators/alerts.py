"""Evaluate threshold rules against sensor readings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import column, columns
from sensorloom.functions.rules import (
    Rule,
    last_match,
    rule_label,
    filter_applicable_rules,
)
from sensorloom.operators.small_tables import collect_small

MAX_RULES = 10_000


def load_rule_sets(
    rules_df: DataFrame, features: Sequence[str]
) -> dict[str, list[Rule]]:
    """Load the applicable rules for each rule set, in ascending order of precedence. A rule set may be empty."""
    rule_sets: dict[str, list[Rule]] = {}
    for row in sorted(
        collect_small(rules_df, MAX_RULES, "rules"),
        key=lambda row: (row.rule_order, row.rule_id),
    ):
        label = 1 if row.rule_label is None else row.rule_label
        rule_sets.setdefault(row.rule_set, []).append(
            Rule(row.feature, row.comparison, row.threshold, label)
        )
    return {
        name: filter_applicable_rules(rules, features)
        for name, rules in rule_sets.items()
    }


def count_labels(
    df: DataFrame, rule_sets: Mapping[str, Sequence[Rule]], group_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_readings`` per ``rule_set``, group and ``label``, evaluating all sets in one scan without a join."""
    labels = F.array(
        *[F.struct(F.lit(name), rule_label(rules)) for name, rules in rule_sets.items()]
    )
    labelled_df = df.select(
        *columns(group_cols),
        F.inline(labels.cast("array<struct<rule_set string, label int>>")),
    )
    return labelled_df.groupBy("rule_set", *columns(group_cols), "label").agg(
        F.count("*").alias("n_readings")
    )


def fired_alerts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return rows that match a rule, with the feature (``fired_by``) and ``fired_value`` of the last matching rule."""
    rules = filter_applicable_rules(rules, df.columns)
    alert_cols = {
        "fired_by": last_match(rules, lambda rule: rule.feature).cast("string"),
        "fired_value": last_match(rules, lambda rule: column(rule.feature)).cast(
            "double"
        ),
    }
    return df.withColumns(alert_cols).filter(F.col("fired_by").isNotNull())
