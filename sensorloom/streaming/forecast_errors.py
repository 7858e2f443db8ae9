"""Compute forecast errors with a stream-stream join of forecasts and measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorloom.functions.numeric import is_finite
from sensorloom.operators.partitioning import salted_join
from sensorloom.operators.series import Series
from sensorloom.streaming.output import StreamOutput

ERRORS_TABLE = "errors"


def join_forecasts_with_actuals(
    forecasts: DataFrame,
    measurements: DataFrame,
    output: StreamOutput,
    series: Series,
    watermark_delay: str | None = None,
    num_salts: int = 4,
) -> list[StreamingQuery]:
    """Join finite ``prediction`` and ``actual`` values on series and time, and append the result to ``ERRORS_TABLE``.

    Both sides stay in the state store indefinitely unless ``watermark_delay``, such as '7 days', bounds the state at
    the cost of dropping later matches. State is partitioned by series and time to avoid skew from a high-volume
    series, and salted into ``num_salts`` buckets per timestamp in case a stalled sensor clock creates a hot key.
    """
    predictions_df = forecasts.filter(is_finite("prediction"))
    actuals_df = measurements.filter(is_finite("actual"))
    if watermark_delay:
        predictions_df = predictions_df.withWatermark(series.time, watermark_delay)
        actuals_df = actuals_df.withWatermark(series.time, watermark_delay)
    joined_df = salted_join(
        actuals_df, predictions_df, [*series.by, series.time], F.lit(num_salts), "inner"
    )
    return [
        output.append(
            joined_df.withColumn(
                "forecast_error", F.col("prediction") - F.col("actual")
            ),
            ERRORS_TABLE,
        )
    ]
