"""UTC timestamp helpers. Calendar arithmetic uses epoch microseconds, so it is independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from sensorloom.functions.columns import column
from sensorloom.validation import require_one_of

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

GRAINS = ("hour", "day", "week", "month")

# Epoch values above this threshold are interpreted as milliseconds, all others as seconds.
EPOCH_MILLIS_THRESHOLD = 30_000_000_000
EPOCH_UNITS = {"s": SECOND, "ms": 1000}

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
_GRAIN_LENGTHS = {"minute": MINUTE, "hour": HOUR, "day": DAY, "week": 7 * DAY}
_YEAR_10000 = 253_402_300_800 * SECOND
_FIRST_MONDAY = 4 * DAY
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"

# A datetime or an ISO 8601 string.
TimestampLike = str | dt.datetime


def instant(moment: str | dt.datetime) -> dt.datetime:
    """Convert an ISO string or datetime to a timezone-aware UTC datetime. Naive values are treated as UTC."""
    parsed = dt.datetime.fromisoformat(str(moment))
    return (
        parsed.replace(tzinfo=dt.UTC)
        if parsed.tzinfo is None
        else parsed.astimezone(dt.UTC)
    )


def epoch_micros(moment: str | dt.datetime) -> int:
    return (instant(moment) - _EPOCH) // dt.timedelta(microseconds=1)


def get_max_timestamp(df: DataFrame, name: str) -> dt.datetime | None:
    """Return a column's latest timestamp in UTC, or None if it has no valid timestamps."""
    micros = df.agg(F.unix_micros(F.max(as_timestamp(df, name)))).first()[0]
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)


def _floor(micros: Column, interval: int, origin: int = 0) -> Column:
    return micros - F.pmod(micros - origin if origin else micros, F.lit(interval))


def utc_date(time: str | Column) -> Column:
    return F.date_from_unix_date(
        (_floor(F.unix_micros(column(time)), DAY) / DAY).cast("int")
    )


def day_start(date: Column) -> Column:
    """Return the timestamp of midnight UTC on ``date``."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * DAY)


def bucket_start(time: str | Column, grain: str) -> Column:
    """Truncate ``time`` to the start of its UTC minute, hour, day, week (starting Monday) or month."""
    if require_one_of(grain, [*_GRAIN_LENGTHS, "month"], "time grain") == "month":
        return day_start(F.trunc(utc_date(time), "month"))
    origin = _FIRST_MONDAY if grain == "week" else 0
    return F.timestamp_micros(
        _floor(F.unix_micros(column(time)), _GRAIN_LENGTHS[grain], origin)
    )


def add_time_buckets(time: str | Column, grain: str, count: Column) -> Column:
    """Truncate ``time`` to the start of its bucket and advance it by ``count`` buckets."""
    start = bucket_start(time, grain)
    if grain == "month":
        return day_start(F.add_months(utc_date(start), count))
    return F.timestamp_micros(
        F.unix_micros(start) + count.cast("long") * _GRAIN_LENGTHS[grain]
    )


def add_hours(time: str | Column, hours: int | Column) -> Column:
    return F.timestamp_micros(
        F.unix_micros(column(time)) + F.lit(hours).cast("long") * HOUR
    )


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR


def _format_timestamp(time: str | Column, separator: str, n_fields: int) -> Column:
    """Format as the UTC date followed by the first ``n_fields`` of hour, minute, second and millisecond."""
    micros = F.pmod(F.unix_micros(column(time)), F.lit(DAY))
    parts = [utc_date(time).cast("string")]
    field_specs = [
        (separator, HOUR, 24, 2),
        (":", MINUTE, 60, 2),
        (":", SECOND, 60, 2),
        (".", 1000, 1000, 3),
    ]
    for delimiter, unit, modulus, width in field_specs[:n_fields]:
        parts += [
            F.lit(delimiter),
            F.lpad((F.floor(micros / unit) % modulus).cast("string"), width, "0"),
        ]
    return F.concat(*parts)


def minute_text(time: str | Column) -> Column:
    """Format a timestamp in UTC with minute precision, e.g. '2025-03-01 08:15'."""
    return _format_timestamp(time, " ", 2)


def format_iso(time: str | Column, milliseconds: bool = False) -> Column:
    """Format a timestamp as ISO 8601, e.g. '2025-03-01T08:15:00Z' or '2025-03-01T08:15:00.000Z'."""
    return F.concat(_format_timestamp(time, "T", 4 if milliseconds else 3), F.lit("Z"))


def from_epoch(epoch: Column, unit: str | None = None) -> Column:
    """Convert an epoch value to a timestamp, or null beyond year 9999.

    ``unit`` is 's' or 'ms'. By default it is inferred from the value's magnitude.
    """
    value = epoch.cast("double")
    factor = (
        F.lit(EPOCH_UNITS[unit])
        if unit
        else F.when(value > EPOCH_MILLIS_THRESHOLD, 1000).otherwise(SECOND)
    )
    integer_part = F.floor(value)
    micros = integer_part * factor + F.rint((value - integer_part) * factor).cast(
        "long"
    )
    return F.when(F.abs(value * factor) < _YEAR_10000, F.timestamp_micros(micros))


def from_iso(text: Column) -> Column:
    """Parse a timestamp like '2025-03-01T08:15:00', with 'T' or a space and optional fractional seconds and offset.

    Strings without an offset are treated as UTC. Other formats and invalid dates yield null.
    """
    text_with_offset = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN + r"(Z|[+-]\d{2}:\d{2})\z"), text
    )
    return text_with_offset.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def as_timestamp(df: DataFrame, name: str, epoch_unit: str | None = None) -> Column:
    """Convert a column of timestamps, dates, epoch values or ISO strings to a timestamp column."""
    value = column(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, TimestampType):
        return value
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_micros(
            F.timestamp_diff("microsecond", F.expr("timestamp_ntz '1970-01-01'"), value)
        )
    if isinstance(data_type, DateType):
        return day_start(value)
    if isinstance(data_type, NumericType):
        return from_epoch(value, epoch_unit)
    if isinstance(data_type, StringType):
        return from_iso(
            F.when(
                F.length(value) == 10, F.concat(value, F.lit("T00:00:00"))
            ).otherwise(value)
        )
    raise ValueError(
        f"No usable time column: {name!r} holds {data_type.simpleString()}"
    )


def advanced(df: DataFrame, name: str, hours: int | Column) -> Column:
    """Add ``hours`` to a time column. Epoch values stay numeric and keep their unit; other types become timestamps."""
    if not isinstance(df.schema[name].dataType, NumericType):
        return add_hours(as_timestamp(df, name), hours)
    units_per_hour = F.when(column(name) > EPOCH_MILLIS_THRESHOLD, 3_600_000).otherwise(
        3600
    )
    return column(name) + F.lit(hours).cast("long") * units_per_hour
