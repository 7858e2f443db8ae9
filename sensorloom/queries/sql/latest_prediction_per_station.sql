-- Each station's most recently saved prediction.
SELECT station_id, prediction_time AT TIME ZONE 'UTC' AS prediction_time,
       dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc, prediction, run_id, forecast_horizon,
       count(*) OVER (PARTITION BY station_id) AS n_saved
FROM (SELECT * REPLACE (CASE WHEN isfinite(prediction) THEN prediction END AS prediction) FROM saved_forecasts)
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY prediction_time DESC, dateissuedutc DESC NULLS LAST, prediction DESC NULLS LAST,
             run_id DESC NULLS LAST, forecast_horizon DESC NULLS LAST
) = 1
