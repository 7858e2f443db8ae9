-- The first 5,000 readings with gaps filled.
SELECT (row_number() OVER (ORDER BY dateissuedutc NULLS LAST, reading_id))::INT AS line_number, reading_id,
       coalesce(strftime(dateissuedutc AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ'), '0') AS issued,
       CASE WHEN pm10 IS NULL OR isnan(pm10) THEN 0 WHEN isfinite(pm10) THEN pm10 END AS pm10,
       CASE WHEN pm2_5 IS NULL OR isnan(pm2_5) THEN 0 WHEN isfinite(pm2_5) THEN pm2_5 END AS pm2_5,
       CASE WHEN co2 IS NULL OR isnan(co2) THEN 0 WHEN isfinite(co2) THEN co2 END AS co2,
       coalesce(aqi_level, '0') AS aqi_level, count(*) OVER () AS total_rows
FROM air_readings
QUALIFY line_number <= 5000
