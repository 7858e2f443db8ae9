"""Streaming jobs configured by the ``feed``, ``output`` and ``stream`` sections of a settings file."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.rules import rules_from_settings
from sensorloom.operators.series import Series
from sensorloom.plans.scoring import Scorer
from sensorloom.plans.settings import Settings, section
from sensorloom.sources.connect import read_source
from sensorloom.streaming import alerts, forecast_errors, ingest, summaries
from sensorloom.streaming.feeds import read_feed
from sensorloom.streaming.output import StreamOutput
from sensorloom.tracking import RunHistory
from sensorloom.validation import require_one_of


def start_stream(spark: SparkSession, settings: Settings) -> list[StreamingQuery]:
    """Start the job selected by the ``stream`` section's ``type``, or resume it from its checkpoint."""
    stream_kwargs = dict(section(settings, "stream"))
    start_fn = STREAM_TYPES[
        require_one_of(stream_kwargs.pop("type", None), STREAM_TYPES, "stream type")
    ]
    feed = read_feed(spark, **section(settings, "feed"))
    output = StreamOutput(spark, **section(settings, "output"))
    return start_fn(feed, output, **stream_kwargs)


def _load_scorer(
    spark: SparkSession,
    history: str,
    experiment: str | None = None,
    run_id: str | None = None,
) -> Scorer:
    return Scorer.load(RunHistory(spark, history), experiment, run_id)


def _start_rule_alerts(
    feed: DataFrame,
    output: StreamOutput,
    rules: Settings,
    senders: Settings,
    sender_key: Sequence[str],
) -> list[StreamingQuery]:
    senders_df = read_source(output.spark, **senders)
    return alerts.raise_rule_alerts(
        feed, output, rules_from_settings(rules), senders_df, sender_key
    )


def _start_anomaly_alerts(
    feed: DataFrame, output: StreamOutput, model: Settings, **more: Any
) -> list[StreamingQuery]:
    return alerts.raise_anomaly_alerts(
        feed, output, _load_scorer(output.spark, **model).predictor, **more
    )


def _start_predictions(
    feed: DataFrame, output: StreamOutput, model: Settings
) -> list[StreamingQuery]:
    return alerts.score_feed(feed, output, _load_scorer(output.spark, **model))


def _start_averages(
    feed: DataFrame, output: StreamOutput, series: Settings, **more: Any
) -> list[StreamingQuery]:
    return summaries.keep_averages(feed, output, Series(**series), **more)


def _start_freshness(
    feed: DataFrame, output: StreamOutput, series: Settings, **more: Any
) -> list[StreamingQuery]:
    return summaries.keep_freshness(feed, output, Series(**series), **more)


def _start_document_ingestion(
    feed: DataFrame, output: StreamOutput, **layout: Any
) -> list[StreamingQuery]:
    return ingest.ingest_documents(feed, output, ingest.DocumentLayout(**layout))


def _start_forecast_errors(
    feed: DataFrame,
    output: StreamOutput,
    measurements: Settings,
    value: str,
    series: Settings,
    **more: Any
) -> list[StreamingQuery]:
    actuals_df = read_feed(output.spark, **measurements).withColumnRenamed(
        value, "actual"
    )
    return forecast_errors.join_forecasts_with_actuals(
        feed, actuals_df, output, Series(**series), **more
    )


STREAM_TYPES = {
    "rule_alerts": _start_rule_alerts,
    "anomaly_alerts": _start_anomaly_alerts,
    "predictions": _start_predictions,
    "averages": _start_averages,
    "freshness": _start_freshness,
    "newest": summaries.keep_newest,
    "documents": _start_document_ingestion,
    "forecast_errors": _start_forecast_errors,
}
