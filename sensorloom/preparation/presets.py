"""Registry of the built-in and custom preparation presets that job settings refer to by name."""

from collections.abc import Callable
from functools import partial
from typing import Any

from sensorloom.preparation.documents import DocumentPreparation
from sensorloom.preparation.prepared import Preparer
from sensorloom.preparation.recipes import Preparation
from sensorloom.validation import require_one_of

_PRESETS: dict[str, Callable[..., Preparer]] = {
    "plain": Preparation,
    "default": partial(Preparation, fill_text=True),
    "full": partial(
        Preparation, fill_text=True, detect_json=True, scale_target_on="all"
    ),
    "minimal": partial(
        Preparation, complete_rows_only=True, scale_on="train", scale_target_on=None
    ),
    "classes": partial(Preparation, task="classification"),
    "documents": DocumentPreparation,
}


def register_preparation(name: str, factory: Callable[..., Preparer]) -> None:
    """Register a custom preparation for use in job settings as ``preset: <name>``."""
    _PRESETS[name] = factory


def preparation(preset: str = "plain", **settings: Any) -> Preparer:
    """Instantiate the named preset, with ``settings`` overriding its defaults."""
    return _PRESETS[require_one_of(preset, _PRESETS, "preparation")](**settings)
