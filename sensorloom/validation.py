"""Validation helpers that fail fast with clear errors on missing or invalid settings."""

from collections.abc import Collection
from typing import TypeVar

Value = TypeVar("Value")


def require_non_empty(value: Value | None, description: str) -> Value:
    """Return ``value``, or raise ``ValueError`` if it is missing, empty or blank."""
    if not (value.strip() if isinstance(value, str) else value):
        raise ValueError(f"The {description} is missing")
    return value


def require_one_of(value: Value, choices: Collection, description: str) -> Value:
    """Return ``value``, or raise ``ValueError`` if it is not in ``choices``."""
    if value not in choices:
        raise ValueError(
            f"Unknown {description} {value!r}; choose from {', '.join(map(str, choices))}"
        )
    return value
