"""Helpers for loading settings files."""

import json
from collections.abc import Mapping
from typing import Any

import yaml
from pyspark.sql import SparkSession

from sensorloom.storage import Files
from sensorloom.validation import require_non_empty

Settings = Mapping[str, Any]


def load_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load a YAML or JSON settings file from any file system that Spark can read."""
    text = Files(spark).read(path)
    settings = json.loads(text) if path.endswith(".json") else yaml.safe_load(text)
    if not isinstance(settings, dict):
        raise ValueError(f"{path} does not hold a mapping of settings")
    return settings


def section(settings: Settings, name: str) -> Settings:
    """Return a required settings section, raising if it is missing or empty."""
    return require_non_empty(settings.get(name), f"{name} section")
