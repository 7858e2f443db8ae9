"""Incrementally maintained tables: time-grain averages, freshness per sender and the latest row per key.

The averages and latest-row tables are keyed by time over the full history and must include a row regardless of
which micro-batch delivers it. No watermark could expire that state, so each micro-batch is reduced and upserted into
the affected table partitions instead of accumulating in executor memory.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.columns import column, columns
from sensorloom.functions.times import add_hours, as_timestamp, bucket_start
from sensorloom.operators.explore import GrainAverage
from sensorloom.operators.freshness import with_staleness
from sensorloom.operators.ordering import last_per_key
from sensorloom.operators.series import Series
from sensorloom.preparation.cleaning import drop_incomplete
from sensorloom.sources.versioned import Progress, VersionedTable
from sensorloom.streaming.output import StreamOutput

AVERAGES = "averages"
SET_ASIDE = "set_aside"
FRESHNESS = "freshness"
CURRENT = "current"

LATE_AFTER_HOURS = 2


def is_on_time(
    time: str, arrival: str, late_after_hours: int = LATE_AFTER_HOURS
) -> Column:
    """Return whether a reading has an event time and arrived at most ``late_after_hours`` after it.

    Unlike a watermark, this does not depend on micro-batch boundaries.
    """
    return F.coalesce(
        column(arrival) <= add_hours(time, late_after_hours), F.lit(False)
    )


def _partition_expression(
    output: StreamOutput,
    table_name: str,
    time: str,
    key: Sequence[str],
    grain: str,
    key_buckets: int,
) -> Column:
    """Build a partition ID from the time period and the key's hash bucket.

    The partitioning scheme is fixed on the first run so that existing rows can still be located.
    """
    grain, num_buckets = output.first_choice(
        f"{table_name}-parts", f"{grain} {key_buckets}"
    ).split()
    hash_bucket = F.pmod(F.xxhash64(F.lit(0), *columns(key)), F.lit(int(num_buckets)))
    return F.unix_seconds(bucket_start(time, grain)) * int(num_buckets) + hash_bucket


def keep_averages(
    readings: DataFrame,
    output: StreamOutput,
    series: Series,
    arrival: str,
    measures: Sequence[str],
    grain: str = "hour",
    part_grain: str = "day",
    key_buckets: int = 1,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> list[StreamingQuery]:
    """Maintain one row per series and time bucket in ``AVERAGES``.

    Readings that arrive late or have no event time are appended to ``SET_ASIDE``.

    The table is partitioned by ``part_grain``, which should roughly match the time span of one micro-batch, and by
    ``key_buckets`` hash buckets of the series key. An out-of-order row rewrites only its own partition.
    """
    aggregator = GrainAverage(measures)
    on_time = is_on_time(series.time, arrival, late_after_hours)
    partition_expr = _partition_expression(
        output, AVERAGES, "bucket_start", series.by, part_grain, key_buckets
    )

    def merge_aggregates(partial_aggs_df: DataFrame) -> DataFrame:
        return aggregator.with_means(
            aggregator.merge(partial_aggs_df, [*series.by, "bucket_start"])
        )

    def upsert_batch(
        batch_df: DataFrame, table: VersionedTable, progress: Progress
    ) -> None:
        partial_aggs_df = aggregator.start(batch_df, series.time, grain, series.by)
        table.merge(partial_aggs_df, partition_expr, merge_aggregates, progress)

    return [
        output.update(readings.filter(on_time), AVERAGES, upsert_batch),
        output.append(readings.filter(~on_time), SET_ASIDE),
    ]


def keep_freshness(
    readings: DataFrame,
    output: StreamOutput,
    series: Series,
    now: str | dt.datetime | None = None,
) -> list[StreamingQuery]:
    """Maintain one row per series in ``FRESHNESS``, with ``n_readings``, ``latest_time``, ``lag_hours`` and ``stale``.

    ``now`` defaults to the micro-batch time. Lag also grows for inactive senders, so every batch rewrites all rows.
    """
    latest_df = readings.groupBy(*columns(series.by)).agg(
        F.count("*").alias("n_readings"),
        F.max(as_timestamp(readings, series.time, series.epoch_unit)).alias(
            "latest_time"
        ),
    )
    return [output.keep_whole(with_staleness(latest_df, now), FRESHNESS)]


def keep_newest(
    rows: DataFrame,
    output: StreamOutput,
    key: Sequence[str],
    time: str,
    order: Sequence[str],
    part_grain: str = "day",
    key_buckets: int = 1,
) -> list[StreamingQuery]:
    """Upsert the latest row per ``key`` and ``time`` into ``CURRENT``, ranked by ``order`` regardless of arrival."""
    partition_expr = _partition_expression(
        output, CURRENT, time, key, part_grain, key_buckets
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return last_per_key(df, [*key, time], order)

    def upsert_batch(
        batch_df: DataFrame, table: VersionedTable, progress: Progress
    ) -> None:
        table.merge(batch_df, partition_expr, deduplicate, progress)

    return [output.update(drop_incomplete(rows, [*key, time]), CURRENT, upsert_batch)]
