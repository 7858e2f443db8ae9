-- Readings and alerts per daily run and station.
SELECT CASE WHEN received_at < TIMESTAMPTZ '2025-03-30 14:30:00+00' THEN 1
            WHEN received_at < TIMESTAMPTZ '2025-03-31 14:30:00+00' THEN 2 ELSE 3 END AS run_number,
       station_id, count(*) AS n_readings,
       count(*) FILTER ((pm10 > 100 AND NOT isnan(pm10)) OR (co2 > 1000 AND NOT isnan(co2))) AS n_alerts
FROM air_readings
GROUP BY ALL
