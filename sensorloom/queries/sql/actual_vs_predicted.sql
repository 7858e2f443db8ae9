-- Forecasts and measurements on one timeline.
WITH readings AS (
    SELECT *, epoch_us(dateissuedutc) // 1000 AS ms, CASE WHEN isfinite(pm10) THEN pm10 ELSE 0 END AS actual
    FROM air_readings
    WHERE dateissuedutc IS NOT NULL
), forecasts AS (
    SELECT *, epoch_us(dateissuedutc) // 1000 AS ms FROM saved_forecasts WHERE dateissuedutc IS NOT NULL
), latest AS (
    SELECT station_id, ms, reading_id, actual FROM readings
    QUALIFY row_number() OVER (PARTITION BY station_id, ms ORDER BY received_at DESC, reading_id DESC) = 1
)
SELECT station_id, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, reading_id, run_id, forecast_horizon, actual,
       CASE WHEN isfinite(prediction) THEN prediction ELSE 0 END AS predicted, reading_id IS NULL AS is_forecast
FROM forecasts LEFT JOIN latest USING (station_id, ms)
UNION ALL
SELECT station_id, dateissuedutc AT TIME ZONE 'UTC', reading_id, NULL, NULL, actual, NULL, false
FROM readings ANTI JOIN forecasts USING (station_id, ms)
