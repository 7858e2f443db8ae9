-- Correlations of the network's hourly means with hourly fine dust.
WITH hours AS (
    SELECT date_trunc('hour', dateissuedutc AT TIME ZONE 'UTC') AS hour_start,
           floor(avg(pm10) FILTER (isfinite(pm10) AND pm10 <> 0) * 1000 + 0.5000001) / 1000 AS pm10,
           floor(avg(pm2_5) FILTER (isfinite(pm2_5) AND pm2_5 <> 0) * 1000 + 0.5000001) / 1000 AS pm2_5,
           floor(avg(co2) FILTER (isfinite(co2) AND co2 <> 0) * 1000 + 0.5000001) / 1000 AS co2,
           floor(avg(temperature) FILTER (isfinite(temperature) AND temperature <> 0) * 1000 + 0.5000001) / 1000 AS temperature,
           floor(avg(humidity) FILTER (isfinite(humidity) AND humidity <> 0) * 1000 + 0.5000001) / 1000 AS humidity
    FROM air_readings
    WHERE (dateissuedutc AT TIME ZONE 'UTC')::DATE BETWEEN '2025-02-01' AND '2025-03-31'
    GROUP BY hour_start
), pairs AS (
    SELECT coalesce(pm2_5, 0) AS x, unnest(['pm10', 'co2', 'temperature', 'humidity']) AS target,
           unnest([coalesce(pm10, 0), coalesce(co2, 0), coalesce(temperature, 0), coalesce(humidity, 0)]) AS y
    FROM hours
)
SELECT target, count(*) AS n_hours, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ELSE 0 END AS r
FROM pairs
GROUP BY target
