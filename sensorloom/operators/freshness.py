"""Data freshness checks. Pass ``now`` for reproducible results; it defaults to the current time."""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.columns import columns
from sensorloom.functions.times import as_timestamp, hours_between, instant

log = logging.getLogger(__name__)

STALE_AFTER_HOURS = 2.0

ReferenceTime = str | dt.datetime | None


def with_staleness(df: DataFrame, now: ReferenceTime = None) -> DataFrame:
    """Add ``lag_hours`` from ``latest_time`` to ``now``, and a ``stale`` flag for lags over ``STALE_AFTER_HOURS``."""
    lag_hours = hours_between(
        F.col("latest_time"), F.lit(instant(now)) if now else F.current_timestamp()
    )
    return df.withColumns(
        {"lag_hours": lag_hours, "stale": lag_hours > STALE_AFTER_HOURS}
    )


def freshness(
    df: DataFrame, timestamp: Column, now: ReferenceTime = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_timed`` (rows with a non-null timestamp), ``latest_time`` and staleness per group."""
    grouped = df.select(*columns(by), timestamp.alias("_time")).groupBy(*columns(by))
    stats_df = grouped.agg(
        F.count("*").alias("n_rows"),
        F.count("_time").alias("n_timed"),
        F.max("_time").alias("latest_time"),
    )
    return with_staleness(stats_df, now)


def warn_if_stale(
    df: DataFrame, time_col: str, now: ReferenceTime = None
) -> float | None:
    """Log a warning if forecasts would start from stale data, and return the age of the latest row in hours."""
    stats = freshness(df, as_timestamp(df, time_col), now).first()
    if stats.stale:
        log.warning(
            "The newest row is %.1f hours old, so forecasts start in the past",
            stats.lag_hours,
        )
    return stats.lag_hours
