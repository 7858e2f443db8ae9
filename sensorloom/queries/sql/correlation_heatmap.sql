-- Correlations with fine dust, overall and per district, gaps as 0.
WITH filled AS (
    SELECT coalesce(nullif(district, ''), 'Unknown') AS district,
           CASE WHEN isfinite(pm10) THEN pm10 ELSE 0 END AS pm10,
           CASE WHEN isfinite(pm2_5) THEN pm2_5 ELSE 0 END AS pm2_5,
           CASE WHEN isfinite(co2) THEN co2 ELSE 0 END AS co2,
           CASE WHEN isfinite(temperature) THEN temperature ELSE 0 END AS temperature,
           CASE WHEN isfinite(humidity) THEN humidity ELSE 0 END AS humidity
    FROM air_readings LEFT JOIN stations USING (station_id)
)
SELECT CASE WHEN district IS NULL THEN 'all' ELSE 'district' END AS scope, coalesce(district, 'Global') AS group_name,
       count(*) AS n_readings,
       CASE WHEN min(pm2_5) < max(pm2_5) AND min(pm10) < max(pm10)
            THEN corr(pm2_5, pm10) ELSE 0 END AS r_pm10,
       CASE WHEN min(pm2_5) < max(pm2_5) AND min(co2) < max(co2)
            THEN corr(pm2_5, co2) ELSE 0 END AS r_co2,
       CASE WHEN min(pm2_5) < max(pm2_5) AND min(temperature) < max(temperature)
            THEN corr(pm2_5, temperature) ELSE 0 END AS r_temperature,
       CASE WHEN min(pm2_5) < max(pm2_5) AND min(humidity) < max(humidity)
            THEN corr(pm2_5, humidity) ELSE 0 END AS r_humidity
FROM filled
GROUP BY ROLLUP (district)
