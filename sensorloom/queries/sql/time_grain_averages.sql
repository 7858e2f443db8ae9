-- Each station's means at four grains, every grain computed from the readings themselves.
SELECT grain, station_id, date_trunc(grain, dateissuedutc AT TIME ZONE 'UTC') AS bucket_start,
       floor(avg(pm10) FILTER (isfinite(pm10) AND pm10 <> 0) * 1000 + 0.5000001) / 1000 AS pm10,
       floor(avg(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 <> 0) * 1000 + 0.5000001) / 1000 AS pm2_5,
       floor(avg(co2) FILTER (isfinite(co2) AND co2 <> 0) * 1000 + 0.5000001) / 1000 AS co2,
       floor(avg(humidity) FILTER (isfinite(humidity) AND humidity <> 0) * 1000 + 0.5000001) / 1000 AS humidity
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM air_readings)
WHERE dateissuedutc IS NOT NULL
GROUP BY ALL
