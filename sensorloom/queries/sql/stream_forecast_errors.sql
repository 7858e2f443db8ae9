-- Every pair of a forecast and a timely reading of its moment.
SELECT station_id, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, reading_id, run_id, forecast_horizon, prediction,
       pm10 AS actual, prediction - pm10 AS forecast_error
FROM saved_forecasts JOIN air_readings USING (station_id, dateissuedutc)
WHERE isfinite(prediction) AND isfinite(pm10) AND received_at <= air_readings.dateissuedutc + INTERVAL 2 HOUR
