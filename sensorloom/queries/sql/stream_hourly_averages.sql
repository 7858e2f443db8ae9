-- Hourly means of the readings that arrived in time.
SELECT station_id, date_trunc('hour', dateissuedutc AT TIME ZONE 'UTC') AS hour_start, count(*) AS n_readings,
       floor(avg(pm10) FILTER (isfinite(pm10) AND pm10 <> 0) * 1000 + 0.5000001) / 1000 AS pm10,
       floor(avg(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 <> 0) * 1000 + 0.5000001) / 1000 AS pm2_5
FROM air_readings
WHERE received_at <= dateissuedutc + INTERVAL 2 HOUR
GROUP BY ALL
