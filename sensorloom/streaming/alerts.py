"""Alerts and predictions on streaming readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.columns import columns
from sensorloom.functions.rules import Rule
from sensorloom.models.outliers import ThresholdModel
from sensorloom.models.predictor import Predictor
from sensorloom.operators.alerts import fired_alerts
from sensorloom.operators.partitioning import lookup_join
from sensorloom.plans.scoring import Scorer
from sensorloom.preparation.cleaning import drop_incomplete
from sensorloom.streaming.output import StreamOutput

ALERTS, PREDICTIONS = "alerts", "predictions"

# Scores must exceed the threshold by this margin, so rounding error never flags the row that defined the threshold.
SCORE_MARGIN = 1e-6


def raise_rule_alerts(
    readings: DataFrame,
    output: StreamOutput,
    rules: Sequence[Rule],
    senders: DataFrame,
    sender_key: Sequence[str],
) -> list[StreamingQuery]:
    """Append readings that match a rule to ``ALERTS``, enriched from the static ``senders`` lookup table."""
    return [
        output.append(
            lookup_join(fired_alerts(readings, rules), senders, sender_key), ALERTS
        )
    ]


def raise_anomaly_alerts(
    readings: DataFrame,
    output: StreamOutput,
    predictor: Predictor,
    key: str,
    keep: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Score readings with no missing features and append the anomalies to ``ALERTS``, deduplicated by ``key``.

    Duplicates can arrive arbitrarily late, so deduplication state never expires, but it holds only the alerted keys.
    """
    model = predictor.models[0]
    if not isinstance(model, ThresholdModel):
        raise ValueError(
            f"{predictor.model_name} gives no score with a threshold; use score_feed instead"
        )
    complete_df = drop_incomplete(readings, predictor.preparation.encoder.names)
    scored_df = predictor.preparation.transform(complete_df).select(
        *columns([key, *keep]), model.score().alias("score")
    )
    anomalies_df = scored_df.filter(F.col("score") > model.threshold + SCORE_MARGIN)
    return [output.append(anomalies_df.dropDuplicates([key]), ALERTS)]


def score_feed(
    readings: DataFrame, output: StreamOutput, scorer: Scorer
) -> list[StreamingQuery]:
    """Score every reading and append it to ``PREDICTIONS``. Predictions match those from batch scoring."""
    if not all(model.works_on_streams for model in scorer.predictor.models):
        raise ValueError(
            f"{scorer.predictor.model_name} needs several passes to predict; score it in batches instead"
        )
    return [output.append(scorer.score(readings), PREDICTIONS)]
