"""Sanitize column names for database compatibility."""

from collections import defaultdict

from pyspark.sql import DataFrame

from sensorloom.validation import require_one_of

# Characters replaced under each naming rule.
NAMING_RULES = {
    "strict": {" ": "_", "[": "_", "]": "_", "%": "P", ".": "_"},
    "keep_dots": {" ": "_", "[": "_", "]": "_", "%": "P"},
    "unchanged": {},
}


def sanitize_columns(df: DataFrame, rule: str = "strict") -> DataFrame:
    """Rename columns using one of ``NAMING_RULES``. Raise ``ValueError`` on a case-insensitive name collision."""
    replacements = str.maketrans(
        NAMING_RULES[require_one_of(rule, NAMING_RULES, "naming rule")]
    )
    sanitized_names = [name.translate(replacements) for name in df.columns]
    originals_by_name = defaultdict(list)
    for old_name, new_name in zip(df.columns, sanitized_names):
        originals_by_name[new_name.lower()].append(old_name)
    collisions = [
        originals for originals in originals_by_name.values() if len(originals) > 1
    ]
    if collisions:
        raise ValueError(f"Columns would get the same name: {collisions}")
    return df.toDF(*sanitized_names)
