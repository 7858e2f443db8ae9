-- Errors of saved forecasts per run and horizon.
WITH latest AS (
    SELECT station_id, dateissuedutc, pm10 FROM air_readings
    QUALIFY row_number() OVER (PARTITION BY station_id, dateissuedutc ORDER BY received_at DESC, reading_id DESC) = 1
), pairs AS (
    SELECT coalesce(run_id, 'Unknown') AS run_id, coalesce(forecast_horizon, 'Unknown') AS forecast_horizon,
           pm10, prediction - pm10 AS miss
    FROM saved_forecasts JOIN latest USING (station_id, dateissuedutc)
    WHERE isfinite(prediction) AND isfinite(pm10)
)
SELECT run_id, forecast_horizon, count(*) AS n_pairs, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN min(pm10) < max(pm10) THEN 1 - mse / var_pop(pm10) END AS r2
FROM pairs
GROUP BY run_id, forecast_horizon
