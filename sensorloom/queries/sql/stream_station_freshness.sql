-- Each station's newest measurement and its age.
SELECT station_id, count(*) AS n_readings, max(dateissuedutc) AT TIME ZONE 'UTC' AS latest_time,
       (epoch_us(TIMESTAMP '2025-04-01') - epoch_us(latest_time)) / 3600e6 AS lag_hours, lag_hours > 2 AS stale
FROM air_readings
GROUP BY station_id
