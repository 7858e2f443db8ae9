-- The last forecast made per station, time and horizon.
SELECT station_id, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, forecast_horizon, prediction, run_id,
       prediction_time AT TIME ZONE 'UTC' AS prediction_time
FROM saved_forecasts
WHERE dateissuedutc IS NOT NULL AND forecast_horizon IS NOT NULL AND isfinite(prediction)
QUALIFY row_number() OVER (
    PARTITION BY station_id, dateissuedutc, forecast_horizon
    ORDER BY prediction_time DESC, prediction DESC, run_id DESC NULLS LAST
) = 1
