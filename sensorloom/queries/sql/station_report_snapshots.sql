-- Each station's 50 newest readings, formatted for print.
SELECT station_id,
       (row_number() OVER (PARTITION BY station_id ORDER BY dateissuedutc DESC, reading_id DESC))::INT AS line_number,
       reading_id, strftime(dateissuedutc AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS issued,
       CASE WHEN length(station_name) > 50 THEN left(station_name, 47) || '...' ELSE station_name END AS station_name,
       CASE WHEN isfinite(pm10) THEN pm10 ELSE 0 END AS pm10,
       CASE WHEN isfinite(pm2_5) THEN pm2_5 ELSE 0 END AS pm2_5
FROM air_readings LEFT JOIN stations USING (station_id)
WHERE dateissuedutc IS NOT NULL
QUALIFY line_number <= 50
