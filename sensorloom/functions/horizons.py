"""Parsing of forecast horizons such as '6h' and '1d'. The unit defaults to hours, and a day is 24 hours."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.columns import column

_HORIZON_PATTERN = r"([0-9]{1,4})([hd]?)"


@dataclass(frozen=True)
class Horizon:
    name: str
    hours: int


def parse_horizons(horizons: str | int | Iterable[str | int]) -> list[Horizon]:
    """Parse and deduplicate horizons from a list or a comma-separated string, preserving order."""
    entries = str(horizons).split(",") if isinstance(horizons, str | int) else horizons
    parsed = []
    for name in dict.fromkeys(
        filter(None, (str(entry).strip().lower() for entry in entries))
    ):
        match = re.fullmatch(_HORIZON_PATTERN, name)
        if not match or int(match[1]) == 0:
            raise ValueError(
                f"Invalid horizon {name!r}; write hours or days like '6h' or '1d'"
            )
        parsed.append(Horizon(name, int(match[1]) * (24 if match[2] == "d" else 1)))
    return parsed


def split_horizons(text: str | Column) -> Column:
    """Split on commas into trimmed entries with lowercase units. Empty and invalid entries keep their position."""
    return F.transform(
        F.split(F.translate(column(text), "HD", "hd"), ","), lambda entry: F.trim(entry)
    )


def horizon_hours(entry: Column) -> Column:
    """Convert a normalized horizon entry to hours, or null if it is invalid."""
    count = F.regexp_extract(entry, rf"\A{_HORIZON_PATTERN}\z", 1).try_cast("int")
    return F.when(count > 0, count * F.when(entry.endswith("d"), 24).otherwise(1))
