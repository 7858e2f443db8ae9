-- Correlations with fine dust within each minute, gaps as 0.
WITH filled AS (
    SELECT coalesce(strftime(dateissuedutc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'), 'Unknown') AS group_name,
           CASE WHEN isfinite(pm10) THEN pm10 ELSE 0 END AS pm10,
           CASE WHEN isfinite(pm2_5) THEN pm2_5 ELSE 0 END AS pm2_5,
           CASE WHEN isfinite(co2) THEN co2 ELSE 0 END AS co2
    FROM air_readings
)
SELECT group_name, count(*) AS n_readings,
       CASE WHEN min(pm2_5) < max(pm2_5) AND min(pm10) < max(pm10)
            THEN corr(pm2_5, pm10) ELSE 0 END AS r_pm10,
       CASE WHEN min(pm2_5) < max(pm2_5) AND min(co2) < max(co2)
            THEN corr(pm2_5, co2) ELSE 0 END AS r_co2
FROM filled
GROUP BY group_name
