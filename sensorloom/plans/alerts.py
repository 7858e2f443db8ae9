"""Scheduled incremental alerting: each run labels the readings that arrived since the previous run."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorloom.functions.times import as_timestamp, epoch_micros, get_max_timestamp
from sensorloom.models.rules import RuleClassifier
from sensorloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_ARRIVAL_WATERMARK_KEY = "arrived_before_micros"


def append_new_alerts(
    readings: DataFrame,
    arrival_col: str,
    rules: RuleClassifier,
    table: VersionedTable,
    until: str | dt.datetime | None = None,
) -> int | None:
    """Label and append the readings that arrived since the last run and, if given, before ``until``.

    The watermark is committed atomically with the rows, so reruns and retries after a crash add no duplicates.
    Returns the ``run_number`` assigned to the rows, or None if there was nothing to process.
    """
    if until is None:
        latest_arrival = get_max_timestamp(readings, arrival_col)
        watermark = None if latest_arrival is None else epoch_micros(latest_arrival) + 1
    else:
        watermark = epoch_micros(until)
    version = table.version()
    if watermark is None or version.has_seen((_ARRIVAL_WATERMARK_KEY, watermark)):
        log.info("All readings up to %s are labelled already", until or "now")
        return None

    arrival_time = as_timestamp(readings, arrival_col)
    new_readings = readings.filter(arrival_time < F.timestamp_micros(F.lit(watermark)))
    if _ARRIVAL_WATERMARK_KEY in version.progress:
        new_readings = new_readings.filter(
            arrival_time
            >= F.timestamp_micros(F.lit(version.progress[_ARRIVAL_WATERMARK_KEY]))
        )
    run_number = version.number + 1
    table.append(
        rules.predict(new_readings).withColumn("run_number", F.lit(run_number)),
        (_ARRIVAL_WATERMARK_KEY, watermark),
    )
    return run_number
