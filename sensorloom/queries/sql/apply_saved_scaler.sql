-- New readings, standardized by the statistics of older ones.
WITH filled AS (
    SELECT reading_id, coalesce(dateissuedutc < TIMESTAMPTZ '2025-03-16 00:00:00+00', false) AS is_old,
           CASE WHEN isfinite(pm10) THEN pm10 ELSE 0 END AS pm10,
           CASE WHEN isfinite(pm2_5) THEN pm2_5 ELSE 0 END AS pm2_5,
           CASE WHEN isfinite(co2) THEN co2 ELSE 0 END AS co2,
           CASE WHEN isfinite(temperature) THEN temperature ELSE 0 END AS temperature,
           CASE WHEN isfinite(humidity) THEN humidity ELSE 0 END AS humidity
    FROM air_readings
)
SELECT reading_id,
       (pm10 - avg(pm10) FILTER (is_old) OVER ())
           / coalesce(nullif(stddev_pop(pm10) FILTER (is_old) OVER (), 0), 1) AS z_pm10,
       (pm2_5 - avg(pm2_5) FILTER (is_old) OVER ())
           / coalesce(nullif(stddev_pop(pm2_5) FILTER (is_old) OVER (), 0), 1) AS z_pm2_5,
       (co2 - avg(co2) FILTER (is_old) OVER ())
           / coalesce(nullif(stddev_pop(co2) FILTER (is_old) OVER (), 0), 1) AS z_co2,
       (temperature - avg(temperature) FILTER (is_old) OVER ())
           / coalesce(nullif(stddev_pop(temperature) FILTER (is_old) OVER (), 0), 1) AS z_temperature,
       (humidity - avg(humidity) FILTER (is_old) OVER ())
           / coalesce(nullif(stddev_pop(humidity) FILTER (is_old) OVER (), 0), 1) AS z_humidity
FROM filled
QUALIFY NOT is_old
