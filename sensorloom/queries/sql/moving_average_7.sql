-- A trailing seven-point average per station.
SELECT reading_id, station_id, dateissuedutc AT TIME ZONE 'UTC' AS dateissuedutc,
       (count(pm2_5) FILTER (isfinite(pm2_5)) OVER frame)::INT AS n_values,
       avg(pm2_5) FILTER (isfinite(pm2_5)) OVER frame AS ma7
FROM air_readings
WHERE dateissuedutc IS NOT NULL
WINDOW frame AS (PARTITION BY station_id ORDER BY dateissuedutc, reading_id ROWS 6 PRECEDING)
