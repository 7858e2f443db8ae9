"""SparkSession setup for the CLI, and helpers that work with any session."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DUPLICATE_JSON_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

DEFAULTS = {
    DUPLICATE_JSON_KEYS_SETTING: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

CONCURRENT_JOBS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_session(
    app_name: str = "sensorloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster size come from ``spark-submit`` or ``settings``.

    The library also works with any caller-provided session, regardless of its time zone.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, as ``get_session`` does, unless the session already sets this option.

    Without this, Spark treats a JSON object with duplicate keys as malformed.
    """
    if spark.conf.get(DUPLICATE_JSON_KEYS_SETTING, None) is None:
        spark.conf.set(DUPLICATE_JSON_KEYS_SETTING, "true")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Estimate a task count for shuffles not tuned by AQE: enough for all cores, capped at the shuffle partitions."""
    desired_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )
    return min(desired_tasks, get_shuffle_partitions(spark))


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently, for independent Spark jobs such as fitting several models.

    An iterative fit leaves the cluster idle between iterations, so concurrent fits improve utilization.
    """
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
